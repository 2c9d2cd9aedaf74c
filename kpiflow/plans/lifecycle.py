"""Lifecycle report: new, retained and reactivated players per month.

Distinct counts do not add up across days, so the monthly counts read
player-level rows: the fact is reduced to one row per player and month (flags
OR-ed over the month) before markets are attached and players are counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.operators.compare import compare_periods
from kpiflow.operators.markets import per_market, with_market_arrays
from kpiflow.operators.measures import flag_set
from kpiflow.operators.periods import anchor_date, month_lag_spans, period_spans
from kpiflow.sources.tables import scan_activity_window

LIFECYCLE_METRICS = {"has_ftd": "FTDs", "has_retained": "RETAINED", "has_reactivated": "REACTIVATED"}


def lifecycle_monthly(
    activity: DataFrame,
    players: DataFrame,
    cfg: ReportConfig,
    start: dt.date | None = None,
    end: dt.date | None = None,
    compat: bool = False,
) -> DataFrame:
    """``(date, market, metric, value)``: distinct flagged players per month start.

    ``compat=True`` reproduces the historical labelling slip: players of
    ``Others`` are counted under ``ALL`` a second time and ``Others`` is absent.
    """
    start, end = start or cfg.lifecycle_start, end or cfg.as_of
    rows = scan_activity_window(activity, start, end)
    months = rows.groupBy("party_id", F.trunc("activity_date", "month").alias("date")).agg(
        F.max(flag_set("ftd")).alias("has_ftd"),
        F.max(flag_set("retained")).alias("has_retained"),
        F.max(flag_set("reactivated")).alias("has_reactivated"),
    )
    together = with_market_arrays(months, players, cfg).groupBy("markets", "date").agg(*[F.sum(c).alias(c) for c in LIFECYCLE_METRICS])
    tagged = per_market(together)
    if compat:
        tagged = tagged.withColumn("market", F.when(F.col("market") == "Others", F.lit("ALL")).otherwise(F.col("market")))
    counts = tagged.groupBy("date", "market").agg(
        *[F.sum(c).cast("double").alias(lbl) for c, lbl in LIFECYCLE_METRICS.items()]
    )
    return counts.unpivot(["date", "market"], list(LIFECYCLE_METRICS.values()), "metric", "value")


def latest_month(monthly: DataFrame, cfg: ReportConfig) -> dt.date:
    """The latest month of the monthly table, or that of a given report date."""
    return anchor_date(monthly, cfg).replace(day=1)


def lifecycle_period_changes(spark: SparkSession, monthly: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The four day-based periods applied to month-start dates, anchored at the latest month.

    This keeps the historical report's reading: ``Yesterday`` and ``7 days``
    rarely have a previous value and ``MTD`` equals month over month.
    """
    spans = period_spans(latest_month(monthly, cfg))
    out = compare_periods(monthly, spark, spans, ["market"], how="full")
    return out.select("period", "market", "metric", "value", "previous", "diff_absolute", "diff_percentage")


def lifecycle_month_over_month(spark: SparkSession, monthly: DataFrame, cfg: ReportConfig, lags=None) -> DataFrame:
    """The latest month (even if partial) against 1 and 3 calendar months earlier."""
    lags = lags or {"MoM": 1, "3MoM": 3}
    spans = month_lag_spans(latest_month(monthly, cfg), lags)
    out = compare_periods(monthly, spark, spans, ["market"], how="full")
    return out.select("period", "market", "metric", "value", "previous", "diff_absolute", "diff_percentage")
