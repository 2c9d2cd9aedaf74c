"""Keep the stored KPI series up to date after each nightly load.

Only the days that the new load has rows for are summed up again from the
activity table, however far back they lie. Weekly, monthly and month-to-date values then
follow from the stored days. What differs from the stored series is published,
date by date; everything else stays as it was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.operators.reshape import to_long
from kpiflow.plans import headline
from kpiflow.plans.quality import known_at
from kpiflow.sources.sinks import materialize, name_current, read_family, stage_run_dates, write_family

GRAINS = ("day", "week", "month", "mtd")
KEYS = ["grain", "date", "market", "metric"]
SERIES = "grain string, date date, market string, metric string, value double"
#: The only run date of the table that says how far the stored series reach.
ALL_TIME = dt.date(2000, 1, 1)
METRICS = [*headline.ADDITIVE_DAILY, "Margin"]


def stored_series(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The series as last published: ``grain``, ``date``, ``market``, ``metric`` and ``value``."""
    series = spark.createDataFrame([], SERIES)
    for grain in GRAINS:
        try:
            rows = read_family(spark, root, f"{store}/{grain}")
        except AnalysisException:  # nothing stored yet
            continue
        series = series.unionByName(rows.select("grain", F.col("run_date").alias("date"), "market", "metric", "value"))
    return series


def last_refresh(spark: SparkSession, root: str, store: str) -> tuple[dt.date, dt.datetime] | None:
    """Report date and load cutoff that the stored series stand for."""
    try:
        return tuple(read_family(spark, root, f"{store}/state").select("as_of", "cutoff").first())
    except AnalysisException:
        return None


def refresh_series(
    spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, cutoff: dt.datetime, root: str, store: str, rebuild: bool = False
) -> DataFrame:
    """Bring the series up to ``cfg.as_of`` with the rows loaded by ``cutoff``; returns what changed.

    A changed row has its new ``value`` and its ``old_value``; where one of the two runs
    has no row, that side is null. With ``rebuild``, all days are summed up again.
    An update that fails leaves the series as they were, and the next one makes up for it.
    """
    seen = None if rebuild else last_refresh(spark, root, store)
    known = known_at(activity, cutoff).where(F.col("activity_date").between(F.lit(cfg.series_start), F.lit(cfg.as_of)))
    old = materialize(stored_series(spark, root, store))
    kept = old.where("grain = 'day'")
    if seen:
        is_new = (F.col("loaded_at") > F.lit(str(seen[1])).cast("timestamp_ntz")) | (F.col("activity_date") > F.lit(seen[0]))
        days = [r[0] for r in known.where(is_new).select("activity_date").distinct().collect()]  # one row for each day
        known, kept = known.where(F.col("activity_date").isin(days)), kept.where(~F.col("date").isin(days))
    else:
        kept = kept.limit(0)
    summed = to_long(headline.daily_kpis_wide(known, players, cfg, cfg.series_start, cfg.as_of), ["date", "market"], {m: m for m in METRICS})
    daily = materialize(kept.select("date", "market", "metric", "value").unionByName(summed.select("date", "market", "metric", "value")))
    wide = daily.groupBy("date", "market").agg(*(F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in METRICS))
    rollups = headline.kpi_rollup_series(wide, cfg).select(*KEYS, "value")
    new = materialize(daily.select(F.lit("day").alias("grain"), "date", "market", "metric", "value").unionByName(rollups))
    both = new.withColumn("is_new", F.lit(True)).join(old.withColumnRenamed("value", "old_value"), KEYS, "full")
    changed = materialize(both.where(~F.col("value").eqNullSafe(F.col("old_value"))).select(*KEYS, "value", "old_value"))
    _publish(new, changed, root, store)
    state = spark.createDataFrame([(cfg.as_of, cutoff)], "as_of date, cutoff timestamp_ntz")
    write_family(state, root, f"{store}/state", ALL_TIME, ())
    return changed


def _publish(series: DataFrame, changed: DataFrame, root: str, store: str) -> None:
    """Write the dates with a changed value; all grains are on storage before the first one becomes current."""
    dates: dict[str, list[dt.date]] = {}
    for grain, date in changed.select("grain", "date").distinct().collect():  # a row for each date and grain
        dates.setdefault(grain, []).append(date)
    staged = []
    for grain, days in dates.items():
        rows = series.where((F.col("grain") == grain) & F.col("date").isin(days)).withColumnRenamed("date", "run_date")
        staged.append((f"{store}/{grain}", days, stage_run_dates(rows, root, f"{store}/{grain}", ()), rows.schema))
    for family, days, write, schema in staged:
        name_current(series.sparkSession, root, family, days, write, schema)
