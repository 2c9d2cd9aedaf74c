"""The nightly run: every report family, the insights and the dashboard tables.

Stages run in dependency order and each one publishes its tables for the run
date before the next starts. A small run log (one row per finished stage and
run date) makes the run restartable: after a failure, running the same date on the
same sources skips the stages already finished and redoes the rest, which
replace any half-written output. A finished run starts afresh when repeated.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.plans import insights, jobs, tenure
from kpiflow.sources.sinks import family_path, read_family

STAGES = ("main", "tenure", "campaign", "product", "lifecycle", "insights", "dashboard")
RUN_LOG = "_run-log"


@dataclass(frozen=True)
class Sources:
    """The source tables of one run, already typed (see :mod:`kpiflow.sources.tables`)."""

    activity: DataFrame
    players: DataFrame
    tenure: DataFrame
    links: DataFrame
    campaigns: DataFrame
    costs: DataFrame


def source_state(src: Sources) -> str:
    """Changes when one of the source tables is another one or has other rows.

    The activity table only grows, so its row count and latest load stand for its rows.
    """
    files = src.activity.select(F.input_file_name().alias("f"), "loaded_at").groupBy("f").agg(F.count("*").alias("n"), F.max("loaded_at").alias("last"))
    found = [*files.agg(F.min("f"), F.max("f"), F.coalesce(F.sum("n"), F.lit(0)), F.max("last")).first()]
    for table in (src.players, src.tenure, src.links, src.campaigns, src.costs):
        found += table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
    return "|".join(map(str, found))


def open_attempt(spark: SparkSession, root: str, run_date: dt.date, state: str) -> tuple[int, set[str]]:
    """The attempt to go on with and its finished stages (a few rows of run metadata).

    An attempt that was cut short is resumed if the sources are still the same.
    After a finished one, or on other sources, a new attempt does all stages.
    """
    try:
        rows = read_family(spark, root, RUN_LOG, run_date).select("attempt", "state", "stage").collect()
    except AnalysisException:
        rows = []
    last = max((r["attempt"] for r in rows), default=0)
    own = [r for r in rows if r["attempt"] == last]
    done = {r["stage"] for r in own}
    if own and done != set(STAGES) and {r["state"] for r in own} == {state}:
        return last, done
    return last + 1, set()


def mark_finished(spark: SparkSession, root: str, run_date: dt.date, attempt: int, state: str, stage: str) -> None:
    row = spark.createDataFrame([(attempt, state, stage)], "attempt int, state string, stage string").withColumn("finished_at", F.current_timestamp())
    row.withColumn("run_date", F.lit(run_date)).write.mode("append").partitionBy("run_date").parquet(family_path(root, RUN_LOG))


def daily_report_run(spark: SparkSession, src: Sources, cfg: ReportConfig, root: str) -> DataFrame:
    """Run (or resume) the nightly run for ``cfg.as_of``; returns the dashboard scorecards."""
    run = cfg.as_of
    state = source_state(src)
    attempt, done = open_attempt(spark, root, run, state)

    def stage(name, fn):
        if name not in done:
            fn()
            mark_finished(spark, root, run, attempt, state, name)

    @functools.cache
    def sums():
        return tenure.daily_sums(src.activity, src.players, src.tenure, cfg)

    stage("main", lambda: jobs.main_report_job(spark, src.activity, src.players, cfg, root, sums()))
    stage("tenure", lambda: jobs.tenure_report_job(spark, src.activity, src.players, src.tenure, cfg, root, sums()))
    stage(
        "campaign",
        lambda: jobs.campaign_report_job(spark, src.activity, src.players, src.links, src.campaigns, src.costs, cfg, root),
    )
    stage("product", lambda: jobs.product_report_job(spark, src.activity, src.players, cfg, root))
    stage("lifecycle", lambda: jobs.lifecycle_report_job(spark, src.activity, src.players, cfg, root))

    def run_insights():
        changes = read_family(spark, root, "summary-differences", run).select(*jobs.CHANGE_COLUMNS)
        tenure_changes = read_family(spark, root, "summary-groups", run).select(
            "period", "market", "tenure_band", "metric", "value", "previous", "diff_absolute", "diff_percentage"
        )
        bullets = insights.insight_bullets(spark, changes, tenure_changes, cfg)
        jobs.write_family(bullets, root, "insight-bullets", run, ("market",))
        jobs.write_insights_document(read_family(spark, root, "insight-bullets", run), root, run)

    stage("insights", run_insights)

    def run_dashboard():
        targets = read_family(spark, root, "summary-targets", run)
        changes = read_family(spark, root, "summary-differences", run)
        series = read_family(spark, root, "main-series", run)
        doc_path = f"{family_path(root, 'insights')}/run_date={run.isoformat()}"
        docs = spark.read.text(doc_path).select(
            F.lit(doc_path).alias("file_path"), F.current_timestamp().cast("timestamp_ntz").alias("modified_at"), F.col("value").alias("body")
        )
        jobs.dashboard_tables_job(spark, targets, changes, series, docs, cfg, root)

    stage("dashboard", run_dashboard)
    return read_family(spark, root, "dashboard-scorecards", run).drop("run_date")
