"""Tenure report: the headline KPIs split by months since first deposit.

Activity is reduced to player-days first and then joined to the tenure table
on player **and exact day** (a shuffle join on both keys; no as-of logic).
Repeated tenure rows each join, so their number of copies multiplies the
day's money, while distinct-player counts stay distinct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.functions.numeric import margin, round_half_even
from kpiflow.operators.compare import compare_periods
from kpiflow.operators.markets import per_market, with_markets
from kpiflow.operators.measures import MONEY_COLUMNS, market_totals, player_days, sums_by_markets, totals_by_market
from kpiflow.operators.periods import anchor_date, period_spans
from kpiflow.operators.reshape import to_long
from kpiflow.operators.rollup import rollup_sums, with_buckets
from kpiflow.operators.tenure import band_copies, rows_per_band, tenure_multiplicity
from kpiflow.sources.sinks import materialize
from kpiflow.sources.tables import scan_activity_window

BAND_KEYS = ["market", "tenure_band"]
TENURE_ADDITIVE = ["DEPs", "STAKE", "GGR", "NGR", "RMPs", "FTDs"]
CHANGE_METRICS = ["DEPs", "RMPs", "NGR", "STAKE", "Retention", "Margin"]


def banded_player_days(activity: DataFrame, tenure: DataFrame, start: dt.date, end: dt.date, keys: list[str]) -> DataFrame:
    """Player-days joined to their tenure rows: one row per player, day and ``keys`` of the tenure rows."""
    pdays = player_days(scan_activity_window(activity, start, end))
    t = tenure_multiplicity(tenure.where(F.col("activity_date").between(F.lit(start), F.lit(end))), keys)
    j = pdays.join(t, ["party_id", "date"], "inner")
    money = [(F.col(c) * F.col("copies")).alias(c) for c in MONEY_COLUMNS.values()]
    return j.select(
        "party_id", "date", *keys, *money, "has_rmp", "has_ftd", "rmp_rows", "ftd_rows", "rows"
    )


def daily_sums(activity: DataFrame, players: DataFrame, tenure: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Sums per day of the players with the same markets and the same tenure rows.

    ``band_rows`` has their number of tenure rows in each band; it is null without any. The
    daily tables of the headline and the tenure report are both sums of these
    rows, so a run that needs both reduces the activity once.
    """
    pdays = player_days(scan_activity_window(activity, cfg.series_start, cfg.as_of))
    rows = tenure.where(F.col("activity_date").between(F.lit(cfg.series_start), F.lit(cfg.as_of)))
    banded = pdays.join(rows_per_band(rows), ["party_id", "date"], "left")
    return materialize(sums_by_markets(banded, players, cfg, ["date", "band_rows"]))


def tenure_daily_wide(
    activity: DataFrame,
    players: DataFrame,
    tenure: DataFrame,
    cfg: ReportConfig,
    start: dt.date | None = None,
    end: dt.date | None = None,
    compat: bool = False,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Daily KPIs per market and tenure band, one column per metric, rounded.

    Margin is the band's GGR over its STAKE; with ``compat=True`` it is the sum
    of the per-month margins inside the band, as the historical report had it.
    ``sums`` reuses the computed :func:`daily_sums` of the same days.
    """
    start, end = start or cfg.series_start, end or cfg.as_of
    if sums is None:
        per_band = banded_player_days(activity, tenure, start, end, ["tenure_band"])
        t = totals_by_market(per_band, players, cfg, ["date", "tenure_band"])
    else:
        per_band = sums.select("*", F.inline(band_copies(F.col("band_rows")))).where("copies > 0")
        money = {c: F.col(c) * F.col("copies") for c in MONEY_COLUMNS.values()}
        t = market_totals(per_market(per_band.withColumns(money)), ["date", *BAND_KEYS])
    m = margin(F.col("ggr"), F.col("stake"), 1)
    if compat:
        banded = banded_player_days(activity, tenure, start, end, ["tenure_band", "ftd_since_months"])
        per_month = with_markets(banded, players, cfg).groupBy("date", *BAND_KEYS, "ftd_since_months").agg(
            F.coalesce(F.sum("ggr"), F.lit(0)).alias("ggr_m"), F.coalesce(F.sum("stake"), F.lit(0)).alias("stake_m")
        )
        month_margins = per_month.groupBy("date", *BAND_KEYS).agg(
            F.sum(margin(F.col("ggr_m"), F.col("stake_m"), None)).alias("margin_sum")
        )
        t = t.join(month_margins, ["date", *BAND_KEYS], "left")
        m = round_half_even(F.col("margin_sum"), 1)
    labels = {"deposits": "DEPs", "stake": "STAKE", "ggr": "GGR", "ngr": "NGR", "rmps": "RMPs", "ftds": "FTDs"}
    return materialize(t.select(
        "date",
        *BAND_KEYS,
        *[round_half_even(F.col(c).cast("double"), 0).alias(lbl) for c, lbl in labels.items()],
        m.alias("Margin"),
        round_half_even(F.col("net"), 0).alias("NET"),
    ))


def tenure_daily_kpis(daily_wide: DataFrame) -> DataFrame:
    """Long daily rows ``(date, market, tenure_band, metric, value)`` with NET."""
    return to_long(daily_wide, ["date", *BAND_KEYS], {m: m for m in TENURE_ADDITIVE + ["Margin", "NET"]})


def tenure_daily_retention(daily_wide: DataFrame) -> DataFrame:
    """``100 x (RMPs - FTDs) / RMPs of the previous observed day`` per market and band.

    The previous row by date is used however far back it is; the first row or
    a zero base gives 0.
    """
    w = Window.partitionBy(*BAND_KEYS).orderBy("date")
    prev = F.lag("RMPs").over(w)
    value = F.coalesce(
        round_half_even(F.when(prev != 0, (F.col("RMPs") - F.coalesce(F.col("FTDs"), F.lit(0.0))) * 100.0 / prev), 2),
        F.lit(0.0),
    )
    return daily_wide.select("date", *BAND_KEYS, F.lit("Retention").alias("metric"), value.alias("value"))


def tenure_rollup_series(daily_wide: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Weekly, monthly and month-to-date band series (no NET)."""
    sums = rollup_sums(daily_wide, BAND_KEYS, TENURE_ADDITIVE, cfg.as_of)
    wide = sums.withColumn("Margin", margin(F.col("GGR"), F.col("STAKE"), 1))
    return to_long(wide, ["grain", "date", *BAND_KEYS], {m: m for m in TENURE_ADDITIVE + ["Margin"]})


def tenure_period_retention(daily_wide: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Bucket retention from closing player counts.

    close = RMPs on the last date present in the bucket; value = 100 x
    (close - bucket FTDs) / close of the previous bucket present; null for the
    first bucket or a zero previous close.
    """
    tagged = with_buckets(daily_wide, cfg.as_of)
    buckets = tagged.groupBy("grain", F.col("bucket").alias("date"), *BAND_KEYS).agg(
        F.max_by("RMPs", "date").alias("close"), F.sum("FTDs").alias("ftds")
    )
    w = Window.partitionBy("grain", *BAND_KEYS).orderBy("date")
    prev = F.lag("close").over(w)
    value = round_half_even(F.when(prev != 0, (F.col("close") - F.col("ftds")) * 100.0 / prev), 2)
    return buckets.select("grain", "date", *BAND_KEYS, F.lit("Retention").alias("metric"), value.alias("value"))


def tenure_period_changes(spark: SparkSession, daily_wide: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Period comparison of band KPIs and daily retention (Margin and Retention are summed)."""
    kpis = to_long(daily_wide, ["date", *BAND_KEYS], {m: m for m in ("DEPs", "RMPs", "NGR", "STAKE", "Margin")})
    series = kpis.unionByName(tenure_daily_retention(daily_wide))
    spans = period_spans(anchor_date(daily_wide, cfg))
    out = compare_periods(series, spark, spans, BAND_KEYS, how="full")
    return out.select("period", "market", "tenure_band", "metric", "value", "previous", "diff_absolute", "diff_percentage")
