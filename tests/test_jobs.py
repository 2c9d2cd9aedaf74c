"""Behaviour of the publishing jobs, the stream and the sources beyond the rows they return."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from kpiflow import runs
from kpiflow.plans import nightly
from kpiflow.config import ReportConfig
from kpiflow.sources.report_files import conform_report_files, skipped_report_files
from kpiflow.sources.sinks import read_family
from kpiflow.sources.tables import SchemaMismatch, conform_source, read_table


@pytest.fixture()
def fresh_root(spark, tmp_path):
    """A new report folder for one test; the session setting is restored afterwards."""
    old = spark.conf.get("spark.kpiflow.outputDir")
    spark.conf.set("spark.kpiflow.outputDir", str(tmp_path / "reports"))
    yield str(tmp_path / "reports")
    spark.conf.set("spark.kpiflow.outputDir", old)


def test_scan_fails_without_a_required_column(spark, sf0001):
    activity = spark.read.parquet(os.path.join(sf0001, "player_activity.parquet")).drop("total_ngr")
    with pytest.raises(SchemaMismatch):
        conform_source(activity, "player_activity")


def test_scan_keeps_repeated_rows(spark, odd):
    rows = runs.scan_activity_window(spark, odd)
    assert rows.count() > rows.distinct().count()


def test_rerun_replaces_the_run_date(spark, sf0001, fresh_root):
    first = runs.main_report_job(spark, sf0001).count()
    second = runs.main_report_job(spark, sf0001).count()
    stored = read_family(spark, fresh_root, "summary-differences", dt.date(2025, 10, 21))
    assert first == second == stored.count()
    targets = read_family(spark, fresh_root, "summary-targets", dt.date(2025, 10, 21))
    assert targets.count() == runs.summary_targets(spark, sf0001).count()
    series = read_family(spark, fresh_root, "main-series", dt.date(2025, 10, 21))
    assert {r["grain"] for r in series.select("grain").distinct().collect()} == {"day", "week", "month", "mtd"}


def test_insights_job_writes_one_document_and_lists_skipped_files(spark, sf0001, fresh_root):
    runs.insights_job(spark, sf0001)
    bullets = runs.insights_job(spark, sf0001)
    docs = glob.glob(os.path.join(fresh_root, "insights", "run_date=2025-10-21", "*.txt"))
    assert len(docs) == 1
    skipped = read_family(spark, fresh_root, "skipped-report-files", dt.date(2025, 10, 21))
    lines = read_table(spark, sf0001, "report_lines")
    conformed_files = {r[0] for r in conform_report_files(lines).select("file_path").distinct().collect()}
    skipped_files = {r[0] for r in skipped.select("file_path").collect()}
    assert skipped_files and not (skipped_files & conformed_files)
    counts = bullets.groupBy("market", "period").agg(F.count("*").alias("n"), F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    assert counts.where("n != 4 or lo != 1 or hi != 4").count() == 0


def test_skipped_files_are_empty_or_header_only(spark, sf0001):
    lines = read_table(spark, sf0001, "report_lines")
    reasons = {r[0] for r in skipped_report_files(lines).select("reason").distinct().collect()}
    assert reasons <= {"empty", "header only"}


def test_scorecards_have_eight_ordered_cards(spark, sf0001):
    cards = runs.scorecards(spark, sf0001)
    per_group = cards.groupBy("market", "period").agg(F.sort_array(F.collect_list("card_order")).alias("o"))
    assert per_group.where(F.col("o") != F.sequence(F.lit(1), F.lit(8))).count() == 0


def test_approximate_players_within_tolerance(spark, sf001):
    approx = runs.approx_period_players(spark, sf001)
    exact = runs.period_retention(spark, sf001).where("metric = 'RMPs'").select("period", "market", F.col("value").alias("exact"))
    j = approx.join(exact, ["period", "market"])
    bad = j.where((F.col("exact") > 1000) & (F.abs(F.col("rmps") - F.col("exact")) > 0.05 * F.col("exact")))
    bad = bad.unionByName(j.where((F.col("exact") <= 1000) & (F.col("rmps") != F.col("exact"))))
    assert j.count() > 0 and bad.count() == 0


@pytest.mark.parametrize(
    "job, summary, series, series_keys",
    [
        ("tenure_report_job", "summary-groups", "groups-series", {"grain", "metric", "market"}),
        ("product_report_job", "summary-product", "product-series", {"grain", "metric", "market"}),
        ("campaign_report_job", "summary-running", "running-series", {"grain", "metric", "market"}),
        ("lifecycle_report_job", "summary-retention", "retention-monthly", {"metric", "market"}),
    ],
)
def test_report_jobs_replace_their_run_date(spark, sf0001, fresh_root, job, summary, series, series_keys):
    run = dt.date(2025, 10, 21)
    first = getattr(runs, job)(spark, sf0001).count()
    series_rows = read_family(spark, fresh_root, series, run).count()
    second = getattr(runs, job)(spark, sf0001).count()
    assert first == second == read_family(spark, fresh_root, summary, run).count()
    assert read_family(spark, fresh_root, series, run).count() == series_rows > 0
    folder = glob.glob(os.path.join(fresh_root, series, "write=*", "run_date=2025-10-21"))[0]
    first_level = {name.split("=")[0] for name in os.listdir(folder) if "=" in name}
    assert first_level <= series_keys and first_level


def test_nightly_run_starts_afresh_when_finished_and_resumes_when_cut_short(spark, sf0001, fresh_root):
    cards = runs.daily_report_run(spark, sf0001).count()
    log = read_family(spark, fresh_root, "_run-log", dt.date(2025, 10, 21))
    stages = {r.stage for r in log.select("stage").collect()}
    assert stages == {"main", "tenure", "campaign", "product", "lifecycle", "insights", "dashboard"}
    assert runs.daily_report_run(spark, sf0001).count() == cards
    log = read_family(spark, fresh_root, "_run-log", dt.date(2025, 10, 21))
    assert {(r["attempt"], r["n"]) for r in log.groupBy("attempt").agg(F.count("*").alias("n")).collect()} == {(1, 7), (2, 7)}
    state = log.first()["state"]
    assert nightly.open_attempt(spark, fresh_root, dt.date(2025, 10, 21), state) == (3, set())
    nightly.mark_finished(spark, fresh_root, dt.date(2025, 10, 21), 3, state, "main")
    assert nightly.open_attempt(spark, fresh_root, dt.date(2025, 10, 21), state) == (3, {"main"})
    assert nightly.open_attempt(spark, fresh_root, dt.date(2025, 10, 21), "other rows") == (4, set())


def test_csv_export_of_report_families(spark, sf0001, fresh_root):
    spark.conf.set("spark.kpiflow.csvExports", "true")
    try:
        changes = runs.main_report_job(spark, sf0001)
    finally:
        spark.conf.set("spark.kpiflow.csvExports", "false")
    folder = os.path.join(fresh_root, "csv", "summary-differences", "run_date=2025-10-21", "market=ALL")
    files = glob.glob(os.path.join(folder, "*.csv"))
    assert files
    lines = [line.rstrip("\n") for f in files for line in open(f, encoding="utf-8")]
    headers = {line for line in lines if line.startswith("period,")}
    assert headers == {"period,metric,value,previous,diff_absolute,diff_percentage"}
    assert len(lines) - len(files) == changes.where("market = 'ALL'").count()
    assert glob.glob(os.path.join(fresh_root, "csv", "main-series", "run_date=2025-10-21", "grain=week", "metric=DEPs", "market=ALL", "*.csv"))


def test_single_reports_publish_what_they_return(spark, sf0001, fresh_root):
    root, day = fresh_root, runs.HISTORY_END
    for report, family in ((runs.summary_targets, "summary-targets"), (runs.kpi_rollup_series, "kpi-rollups")):
        rows = report(spark, sf0001)
        again = report(spark, sf0001)
        stored = read_family(spark, root, family, day).select(rows.columns)
        assert rows.count() > 0 and again.count() == stored.count()
        assert stored.exceptAll(again).isEmpty()
    docs = {r.market: json.loads(r.doc) for r in runs.insights_json_documents(spark, sf0001).collect()}
    files = spark.read.text(f"{root}/insights/run_date={day}").collect()
    assert len(files) == 1 and json.loads(files[0].value) == docs


def test_backfill_repeats_only_sums_for_each_market(spark, capsys):
    """Players' rows are added up before their markets are listed, so the many rows are not repeated for each market."""
    from kpiflow.operators.measures import player_days
    from kpiflow.plans.backfill import daily_changes
    from kpiflow.sources.tables import SOURCE_SCHEMAS

    activity, players = (spark.createDataFrame([], SOURCE_SCHEMAS[name]) for name in ("player_activity", "players"))
    daily_changes(player_days(activity), players, ReportConfig()).explain(True)
    plan = capsys.readouterr().out.split("== Analyzed Logical Plan ==")[1].split("== Optimized Logical Plan ==")[0]
    steps = [line for line in plan.splitlines() if "Generate explode(" in line]  # the last step comes first
    assert ["markets" in steps[0], "events" in steps[1]] == [True, True]
