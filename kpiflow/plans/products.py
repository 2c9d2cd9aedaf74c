"""Product report: stake, GGR, players and margin per game category.

Bookkeeping categories (loyalty, cashback, manual bonus) and rows without a
category are filtered before the reduction to player-category-days, so the
filter is pushed to the scan. Category values are kept as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.functions.numeric import margin, round_half_even
from kpiflow.operators.compare import compare_periods
from kpiflow.operators.measures import player_days, totals_by_market
from kpiflow.operators.periods import anchor_date, period_spans
from kpiflow.operators.reshape import to_long
from kpiflow.operators.rollup import rollup_sums
from kpiflow.sources.sinks import materialize
from kpiflow.sources.tables import scan_activity_window

PRODUCT_KEYS = ["market", "game_category"]
PRODUCT_ADDITIVE = ["STAKE", "GGR", "RMPs"]


def product_activity(activity: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Activity rows of real products only."""
    return activity.where(F.col("game_category").isNotNull() & ~F.col("game_category").isin(*cfg.excluded_categories))


def product_daily_wide(
    activity: DataFrame, players: DataFrame, cfg: ReportConfig, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Daily STAKE, GGR, distinct RMPs (rounded) and Margin per market and category."""
    start, end = start or cfg.series_start, end or cfg.as_of
    rows = product_activity(scan_activity_window(activity, start, end), cfg)
    pdays = player_days(rows, keys=("game_category",))
    t = totals_by_market(pdays, players, cfg, ["date", "game_category"], money=("stake", "ggr"))
    return materialize(t.select(
        "date",
        *PRODUCT_KEYS,
        round_half_even(F.col("stake"), 0).alias("STAKE"),
        round_half_even(F.col("ggr"), 0).alias("GGR"),
        round_half_even(F.col("rmps").cast("double"), 0).alias("RMPs"),
        margin(F.col("ggr"), F.col("stake"), 1).alias("Margin"),
    ))


def product_daily_kpis(daily_wide: DataFrame) -> DataFrame:
    return to_long(daily_wide, ["date", *PRODUCT_KEYS], {m: m for m in PRODUCT_ADDITIVE + ["Margin"]})


def product_rollup_series(daily_wide: DataFrame, cfg: ReportConfig) -> DataFrame:
    sums = rollup_sums(daily_wide, PRODUCT_KEYS, PRODUCT_ADDITIVE, cfg.as_of)
    wide = sums.withColumn("Margin", margin(F.col("GGR"), F.col("STAKE"), 1))
    return to_long(wide, ["grain", "date", *PRODUCT_KEYS], {m: m for m in PRODUCT_ADDITIVE + ["Margin"]})


def product_period_changes(spark: SparkSession, daily_wide: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Period comparison of GGR and RMPs per market and category."""
    series = to_long(daily_wide, ["date", *PRODUCT_KEYS], {"GGR": "GGR", "RMPs": "RMPs"})
    out = compare_periods(series, spark, period_spans(anchor_date(daily_wide, cfg)), PRODUCT_KEYS, how="full")
    return out.select("period", "market", "metric", "game_category", "value", "previous", "diff_absolute", "diff_percentage")
