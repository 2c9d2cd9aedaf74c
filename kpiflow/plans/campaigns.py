"""Campaign report: revenue and acquisition cost per campaign, ledger and ROI.

Membership is the de-duplicated player-to-campaign bridge restricted to active
campaigns; a player in several campaigns counts fully in each. Revenue joins
player-days (not raw rows) to membership, and cost is pre-aggregated per
player before it meets the bridge, so neither join fans out raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.operators.compare import compare_periods
from kpiflow.operators.periods import period_spans
from kpiflow.operators.rollup import rollup_sums
from kpiflow.sources.sinks import materialize

CAMPAIGN_KEYS = ["campaign_id", "market", "device"]
SUM_DECIMAL = "decimal(38,4)"


def campaign_attribution(links: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct ``(party_id, campaign_id)`` of active campaigns with their market and device."""
    active = campaigns.where(F.col("active") == 1).select(
        "campaign_id", F.col("country_omega").alias("market"), F.col("device_omega").alias("device")
    )
    return links.select("party_id", "campaign_id").distinct().join(active, "campaign_id", "inner").select(
        "party_id", "campaign_id", "market", "device"
    )


def campaign_daily_revenue(activity: DataFrame, attribution: DataFrame) -> DataFrame:
    """NGR per activity date and active campaign over all history (nulls as 0)."""
    pdays = activity.groupBy("party_id", F.col("activity_date").alias("date")).agg(F.sum("total_ngr").alias("ngr"))
    j = pdays.join(attribution, "party_id", "inner")
    return j.groupBy("date", *CAMPAIGN_KEYS).agg(
        F.sum(F.coalesce(F.col("ngr"), F.lit(0))).cast(SUM_DECIMAL).alias("ngr")
    ).select("date", *CAMPAIGN_KEYS, "ngr")


def player_acquisition_cost(costs: DataFrame) -> DataFrame:
    """Total CPA per player: null costs skipped, 0 if all are null; refunds count."""
    return costs.groupBy("party_id").agg(F.coalesce(F.sum("cpa"), F.lit(0)).cast(SUM_DECIMAL).alias("cpa"))


def campaign_registration_cost(players: DataFrame, attribution: DataFrame, costs: DataFrame) -> DataFrame:
    """Each member player's total CPA booked on the registration date, per campaign."""
    per_player = player_acquisition_cost(costs)
    members = attribution.join(players.select("party_id", F.to_date("reg_date").alias("date")), "party_id", "inner")
    j = members.join(per_player, "party_id", "left")
    return j.groupBy("date", *CAMPAIGN_KEYS).agg(
        F.sum(F.coalesce(F.col("cpa"), F.lit(0))).cast(SUM_DECIMAL).alias("cost")
    ).select("date", *CAMPAIGN_KEYS, "cost")


def funded_campaigns(registration_cost: DataFrame) -> DataFrame:
    """Campaigns whose total acquisition cost is above zero, with that total."""
    totals = registration_cost.groupBy("campaign_id").agg(F.sum("cost").cast(SUM_DECIMAL).alias("total_cost"))
    return totals.where(F.col("total_cost") > 0)


def campaign_ledger(revenue: DataFrame, registration_cost: DataFrame, funded: DataFrame) -> DataFrame:
    """Daily cost and NGR of funded campaigns on dates of either side, zero-filled."""
    keys = ["date", *CAMPAIGN_KEYS]
    r = revenue.select(*keys, F.col("ngr").cast("double").alias("ngr"), F.lit(0.0).alias("cost"))
    c = registration_cost.select(*keys, F.lit(0.0).alias("ngr"), F.col("cost").cast("double").alias("cost"))
    both = r.unionByName(c).join(funded.select("campaign_id"), "campaign_id", "left_semi")
    return both.groupBy(*keys).agg(F.sum("cost").alias("cost"), F.sum("ngr").alias("ngr")).select(*keys, "cost", "ngr")


def cumulative_roi_wide(ledger: DataFrame) -> DataFrame:
    """Running COST, NGR and ROI per campaign and ledger day, rounded after accumulating.

    ROI = cumulative NGR / cumulative cost x 100, and 0 while cumulative cost
    is not above 0. The running sums are kept as decimals (the ledger's money
    has four decimals), so they are exact and a value ending in .5 rounds to
    even as the amounts say, whatever order the rows were added in.
    """
    w = Window.partitionBy("campaign_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = ledger.select(
        "date",
        *CAMPAIGN_KEYS,
        F.sum(F.col("cost").cast(SUM_DECIMAL)).over(w).alias("cum_cost"),
        F.sum(F.col("ngr").cast(SUM_DECIMAL)).over(w).alias("cum_ngr"),
    )
    roi = F.when(F.col("cum_cost") > 0, F.bround(F.col("cum_ngr") * F.lit(100) / F.col("cum_cost"), 0)).otherwise(F.lit(0))
    wide = cum.select(
        "date",
        *CAMPAIGN_KEYS,
        F.bround(F.col("cum_cost"), 0).cast("double").alias("COST"),
        F.bround(F.col("cum_ngr"), 0).cast("double").alias("NGR"),
        roi.cast("double").alias("ROI"),
    )
    return materialize(wide)


def campaign_cumulative_roi(roi_wide: DataFrame) -> DataFrame:
    """Long rows ``(date, campaign_id, market, device, metric, value)`` of COST, NGR and ROI."""
    return roi_wide.unpivot(["date", *CAMPAIGN_KEYS], ["COST", "NGR", "ROI"], "metric", "value").select(
        "date", "campaign_id", "market", "device", "metric", "value"
    )


def campaign_rollup_series(roi_wide: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Weekly, monthly and month-to-date sums of the daily (cumulative) COST and NGR values."""
    sums = rollup_sums(roi_wide, CAMPAIGN_KEYS, ["COST", "NGR"], cfg.as_of)
    long = sums.unpivot(["grain", "date", *CAMPAIGN_KEYS], ["COST", "NGR"], "metric", "value")
    return long.select("grain", "date", "campaign_id", "market", "device", "metric", "value")


def campaign_period_changes(spark: SparkSession, roi_wide: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Period comparison of the summed daily ROI per market, campaign and device."""
    series = roi_wide.select("date", *CAMPAIGN_KEYS, F.lit("ROI").alias("metric"), F.col("ROI").alias("value"))
    out = compare_periods(series, spark, period_spans(cfg.as_of), ["market", "campaign_id", "device"], how="full")
    return out.select(
        "period", "market", "metric", "campaign_id", "device", "value", "previous", "diff_absolute", "diff_percentage"
    )


def campaign_market_summary(ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Cost, NGR and return on investment per campaign market and device up to the run date.

    Adds the ledger of every funded campaign from its first day to ``as_of``
    (cost booked later is left out) and gives ``roi`` = NGR / cost x 100 to
    two digits, null unless cost is above 0. Spellings that differ in case or
    outer spaces are one market or device; null ones form their own groups.
    Sums are exact decimals.
    """
    upto = ledger.where(F.col("date") <= F.lit(cfg.as_of))
    g = upto.groupBy(F.upper(F.trim("market")).alias("market"), F.lower(F.trim("device")).alias("device")).agg(
        F.count_distinct("campaign_id").cast("long").alias("campaigns"),
        F.sum(F.col("cost").cast(SUM_DECIMAL)).alias("cost"),
        F.sum(F.col("ngr").cast(SUM_DECIMAL)).alias("ngr"),
    )
    roi = F.when(F.col("cost") > 0, F.bround(F.col("ngr") * F.lit(100) / F.col("cost"), 2))
    return g.select(
        "market",
        "device",
        "campaigns",
        F.col("cost").cast("double").alias("cost"),
        F.col("ngr").cast("double").alias("ngr"),
        roi.cast("double").alias("roi"),
    )
