"""Report files, reruns, cards and notes on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiflow import runs
from kpiflow.config import ReportConfig
from kpiflow.plans import headline, insights, products, quality
from kpiflow.sources.report_files import conform_report_files, skipped_report_files
from kpiflow.sources.sinks import read_family, write_family

CHANGES = "period string, market string, metric string, value double, previous double, diff_absolute double, diff_percentage double"


def report_lines(spark, files):
    rows = [(path, dt.datetime(2025, 1, 2), n, line.encode()) for path, lines in files.items() for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp_ntz, line_no int, raw binary")


def test_wide_report_files_and_quoted_fields(spark):
    wide = [",".join([*(f"x{i}" for i in range(58)), "metric", "value"]), ",".join([*["0"] * 58, '"a ""b"", c"', "7.5"])]
    lines = report_lines(spark, {"daily/2025-01-02_summary-groups-AE-1.csv": wide, "daily/notes-1.csv": wide, "daily/2025-01-02_summary-groups-BH-1.csv": ["metric"]})
    row = conform_report_files(lines).collect()
    assert [(r["metric"], r["value"], r["market"]) for r in row] == [('a "b", c', 7.5, "AE")]
    skipped = {r["file_path"]: r["reason"] for r in skipped_report_files(lines).collect()}
    assert skipped == {"daily/notes-1.csv": "file name", "daily/2025-01-02_summary-groups-BH-1.csv": "header only"}


def test_rerun_leaves_no_rows_of_markets_that_are_gone(spark, tmp_path):
    day, other = dt.date(2025, 1, 2), dt.date(2025, 1, 1)
    rows = spark.createDataFrame([("AE", 1), ("BH", 2)], "market string, value int")
    for date, part in ((other, rows), (day, rows), (day, rows.where("market = 'AE'"))):
        write_family(part, str(tmp_path), "family", date)
    assert [r["market"] for r in read_family(spark, str(tmp_path), "family", day).collect()] == ["AE"]
    assert read_family(spark, str(tmp_path), "family", other).count() == 2
    assert sorted((str(r["run_date"]), r["market"]) for r in read_family(spark, str(tmp_path), "family").collect()) == [
        ("2025-01-01", "AE"), ("2025-01-01", "BH"), ("2025-01-02", "AE")
    ]


def test_failed_write_leaves_the_last_report_readable(spark, tmp_path):
    day, rows = dt.date(2025, 1, 2), spark.createDataFrame([("AE", 1), ("BH", 0)], "market string, value int")
    write_family(rows, str(tmp_path), "family", day)
    breaks_halfway = rows.withColumn("value", F.when(F.col("value") == 0, F.raise_error("made to fail")).otherwise(7).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        write_family(breaks_halfway, str(tmp_path), "family", day)
    assert {r["market"]: r["value"] for r in read_family(spark, str(tmp_path), "family", day).collect()} == {"AE": 1, "BH": 0}


def test_a_run_date_may_have_no_rows(spark, tmp_path):
    day, rows = dt.date(2025, 1, 2), spark.createDataFrame([("AE", 1)], "market string, value int")
    write_family(rows, str(tmp_path), "family", day)
    write_family(rows.limit(0), str(tmp_path), "family", day)
    empty = read_family(spark, str(tmp_path), "family", day)
    assert empty.count() == 0 and empty.columns == ["market", "value", "run_date"]
    assert read_family(spark, str(tmp_path), "family").count() == 0


def test_no_note_on_the_fifth_anomaly(spark):
    metrics = ["DEPs", "STAKE", "GGR", "NGR", "RMPs", "Margin"]
    changes = spark.createDataFrame([("7 days", "AE", m, 2.0, 1.0, 1.0, 90.0 - i) for i, m in enumerate(metrics)], CHANGES)
    anomalies = spark.createDataFrame([("7 days", "AE", m, i + 1) for i, m in enumerate(metrics[:5])], "period string, market string, metric string, rank int")
    assert [r["metric"] for r in insights.describe_quiet_metrics(changes, anomalies, ReportConfig(as_of=dt.date(2025, 1, 2))).collect()] == ["Margin"]


def test_job_follows_its_source_folder(spark, sf0001, sf001, tmp_path):
    before = spark.conf.get("spark.kpiflow.outputDir")
    spark.conf.set("spark.kpiflow.outputDir", str(tmp_path))
    try:
        alone = runs.campaign_report_job(spark, sf0001).count()
        runs.campaign_report_job(spark, sf001).count()
        assert runs.campaign_report_job(spark, sf0001).count() == alone
    finally:
        spark.conf.set("spark.kpiflow.outputDir", before)


def test_report_numbers_and_labels_are_read_strictly(spark):
    """Cells made up for the test: type letters and near misses of known labels."""
    cells = ["1d,Deposit", "2f,deps", " -1.5e2 ,Deposits", "NaN,stake", ".5,GGR", "1 000,NGR", "Infinity,x"]
    lines = report_lines(spark, {"daily/2025-01-02_summary-groups-AE-1.csv": ["value,kpi", *cells]})
    rows = sorted(conform_report_files(lines).collect(), key=lambda r: r["line_no"])
    assert [r["value"] for r in rows] == [None, None, -150.0, None, 0.5, None, None]
    assert [r["metric"] for r in rows] == ["Deposit", "DEPs", "DEPs", "STAKE", "GGR", "NGR", "x"]


def test_comparisons_end_at_the_latest_date_unless_one_is_given(spark):
    daily = spark.createDataFrame(
        [("AE", "Slots", dt.date(2025, 1, 4), 8.0, 2.0), ("AE", "Slots", dt.date(2025, 1, 5), 10.0, 3.0)],
        "market string, game_category string, date date, GGR double, RMPs double",
    )
    for given, expected in ((False, (10.0, 8.0)), (True, None)):
        cfg = ReportConfig(as_of=dt.date(2025, 1, 7), as_of_given=given)
        rows = products.product_period_changes(spark, daily, cfg).where("period = 'Yesterday' and metric = 'GGR'").collect()
        assert [(r["value"], r["previous"]) for r in rows] == ([expected] if expected else [])


def test_no_previous_retention_without_previous_rows(spark):
    """Players three days ago but none two days ago: nothing was measured, so there is nothing to compare with."""
    retention = spark.createDataFrame([("Yesterday", "AE", "Retention", 50.0)], "period string, market string, metric string, value double")
    daily = spark.createDataFrame([("AE", dt.date(2025, 1, 5), 4.0, 1.0)], "market string, date date, RMPs double, FTDs double")
    row = headline.retention_period_changes(spark, retention, daily, ReportConfig(as_of=dt.date(2025, 1, 7))).first()
    assert (row["value"], row["previous"], row["diff_percentage"]) == (50.0, None, None)


def test_load_cutoff_does_not_move_with_the_session_time_zone(spark):
    rows = spark.createDataFrame([(dt.datetime(2025, 1, 2, h),) for h in (5, 6, 7)], "loaded_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert quality.known_at(rows, dt.datetime(2025, 1, 2, 6)).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
