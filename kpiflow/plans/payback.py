"""How fast the revenue of newly registered players pays back what they cost.

Players are grouped into cohorts by month of registration and market. Revenue is
first reduced to player and month, so the join with the players is small, and
then laid on a full grid of cohort and age, in which months without
activity have a row too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpiflow.config import ReportConfig
from kpiflow.functions.numeric import ratio_pct, round_half_even
from kpiflow.operators.markets import market_array_expr
from kpiflow.sources.tables import scan_activity_window

AMOUNT = "decimal(38,4)"


def acquisition_payback(players: DataFrame, activity: DataFrame, costs: DataFrame, cfg: ReportConfig, first_month: dt.date) -> DataFrame:
    """Size, cost, revenue so far and return of each cohort and market at every age in months.

    Cohorts run from ``first_month`` to the report date. A cohort's revenue starts
    with its first day. ``payback_age`` is the age at which revenue first covers the cost.
    """
    as_of = F.lit(cfg.as_of)
    registered = players.withColumn("day", F.to_date("reg_date")).where(F.col("day").between(F.lit(first_month), as_of))
    cohort = registered.select(
        "party_id", F.trunc("day", "month").alias("cohort_month"), market_array_expr(F.col("country"), F.col("brand_id"), cfg).alias("markets")
    )
    spent = costs.groupBy("party_id").agg(F.sum("cpa").alias("cpa"))
    keys = ["cohort_month", "market"]
    sizes = (
        cohort.join(spent, "party_id", "left")
        .select("cohort_month", F.explode("markets").alias("market"), "cpa")
        .groupBy(*keys)
        .agg(F.count("*").alias("players"), F.coalesce(F.sum("cpa"), F.lit(0)).cast(AMOUNT).alias("cost"))
    )
    months = (
        scan_activity_window(activity, first_month, cfg.as_of)
        .groupBy("party_id", F.trunc("activity_date", "month").alias("month"))
        .agg(F.sum("total_ngr").alias("ngr"))
    )
    earned = (
        months.join(cohort, "party_id")
        .where(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month", "markets")
        .agg(F.sum("ngr").alias("ngr"))
        .select("cohort_month", "month", "ngr", F.explode("markets").alias("market"))
        .groupBy(*keys, "month")
        .agg(F.sum("ngr").alias("ngr"))
    )
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort_month", F.trunc(as_of, "month"), F.expr("interval 1 month"))))
    ages = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(F.coalesce("ngr", F.lit(0))).over(ages).cast(AMOUNT)
    rows = grid.join(earned, [*keys, "month"], "left").select(
        *keys, F.months_between("month", "cohort_month").cast("int").alias("age"), "players", "cost", cum.alias("cum_ngr")
    )
    costly, paid = F.col("cost") > 0, F.col("cum_ngr") >= F.col("cost")
    roi = F.when(costly, round_half_even(ratio_pct(F.col("cum_ngr"), F.col("cost")), 0)).otherwise(F.lit(0.0))
    return rows.select("*", roi.alias("roi"), F.min(F.when(costly & paid, F.col("age"))).over(Window.partitionBy(*keys)).alias("payback_age"))
