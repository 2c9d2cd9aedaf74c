"""Campaign spend, causes of a move, month-end outlook and report folders, on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows, spark_rows
from kpiflow import runs
from kpiflow.config import ReportConfig
from kpiflow.plans import causes, headline, outlook, spend
from kpiflow.plans.sql import reference_sql
from kpiflow.sources.report_folder import read_report_folder, write_report_files
from kpiflow.sources.sinks import output_root, read_family

CFG = ReportConfig(as_of=dt.date(2025, 6, 30))


@pytest.mark.parametrize("name", ["campaign_spend_job", "move_causes"])
def test_odd_tables_match_reference_sql(spark, odd, name):
    rows = getattr(runs, name)(spark, odd)
    keys = [f.name for f in rows.schema.fields if f.dataType.simpleString() != "double"]
    assert_same_rows(spark_rows(rows), duckdb_rows(odd, reference_sql(name)), keys)


def test_revenue_goes_to_the_campaign_that_paid_last(spark):
    """Campaign 1 pays, then 2 twice on a day with a tie, then refunds; 3 is inactive and 4 never spends."""
    at = dt.datetime
    bookings = spark.createDataFrame(
        [
            (1, at(2025, 6, 2, 9), 7, 1, Decimal(10)),
            (2, at(2025, 6, 5, 23), 7, 1, Decimal(1)),
            (3, at(2025, 6, 5, 23), 7, 2, Decimal(20)),
            (4, at(2025, 6, 6), 7, 1, Decimal(-3)),
            (5, at(2025, 6, 7), 7, 3, Decimal(50)),
            (6, at(2025, 6, 3), None, 2, Decimal(5)),
            (7, at(2025, 6, 8), 8, 4, None),
            (8, at(2025, 7, 1), 7, 1, Decimal(99)),
        ],
        "booking_id long, booked_at timestamp_ntz, party_id long, campaign_id long, amount decimal(19,4)",
    )
    dim = spark.createDataFrame([(1, 1, "AE", None), (2, 1, None, "mobile"), (3, 0, "AE", None), (4, 1, "AE", None)], "campaign_id long, active int, country_omega string, device_omega string")
    activity = spark.createDataFrame(
        [(7, dt.date(2025, 6, d), Decimal(n) if n else None) for d, n in ((1, 100), (2, 2), (4, 3), (4, 3), (5, 30), (9, None))] + [(8, dt.date(2025, 6, 9), Decimal(4))],
        "party_id long, activity_date date, total_ngr decimal(19,4)",
    )
    rows = spend.campaign_spend(bookings, dim, activity, CFG).collect()
    found = {(r["campaign_id"], r["date"].day): (int(r["spend"]), int(r["ngr"]), r["roi"]) for r in rows}
    assert found == {
        (1, 2): (10, 2, 20.0), (1, 4): (0, 6, 80.0), (1, 5): (1, 0, 73.0), (1, 6): (-3, 0, 100.0),
        (2, 3): (5, 0, 0.0), (2, 5): (20, 30, 120.0), (2, 9): (0, 0, 120.0),
    }


def test_cause_of_two_dimensions_is_found(spark):
    """Deposits rise by 100, of which 90 come from slots players in AE; a rise elsewhere is cancelled out."""
    players = spark.createDataFrame([(1, "AE", 1), (2, "QA", 1), (3, None, None)], "party_id long, country string, brand_id int")
    day, before = dt.date(2025, 6, 30), dt.date(2025, 6, 29)
    moves = [(1, day, "Slots", 90), (1, before, "Poker", 40), (1, day, "Poker", 40), (2, before, "Slots", 70), (2, day, "Slots", 5), (3, day, "Slots", 75)]
    activity = spark.createDataFrame(
        [(p, d, c, Decimal(a), None, None, None) for p, d, c, a in moves],
        "party_id long, activity_date date, game_category string, deposit_amount decimal(19,4), total_stake decimal(19,4), total_ggr decimal(19,4), total_ngr decimal(19,4)",
    )
    tenure_rows = spark.createDataFrame([(1, day, 3), (1, day, 0), (1, before, -1)], "party_id long, activity_date date, ftd_since_months int")
    rows = causes.move_causes(spark, activity, players, tenure_rows, CFG).where("period = 'Yesterday'").collect()
    found = {tuple(r[d] for d in causes.DIMENSIONS): (int(r["diff_absolute"]), r["share_of_change"]) for r in rows}
    assert found[("AE", "1", "[FTDs]", "Slots")] == (90, 0.9)
    assert found[("unknown", "unknown", "unknown", "Slots")] == (75, 0.75)
    assert {r["metric"] for r in rows} == {"DEPs"} and (None,) * 4 not in found
    assert causes.move_causes(spark, activity.limit(0), players, tenure_rows, CFG).count() == 0


def test_outlook_keeps_its_range(spark, data_root):
    """On a longer history, forecasts of whole months are close and their range holds most results."""
    rows = runs.month_end_outlook_job(spark, f"{data_root}/sf0.1").toPandas()
    assert ((rows["low"] <= rows["expected"]) & (rows["expected"] <= rows["high"])).all()
    day = rows["as_of"].map(lambda d: d.day)
    deposits = rows[(rows["market"] == "ALL") & (rows["metric"] == "DEPs") & rows["month_total"].notna() & day.between(5, 25)]
    came = deposits["month_total"].astype(float)
    assert ((deposits["expected"] - came).abs() / came).mean() <= 0.04
    assert 0.5 <= ((deposits["low"] <= came) & (came <= deposits["high"])).mean() <= 0.95


def test_outlook_ignores_later_days(spark, sf0001):
    activity, players, day = runs.load_activity(spark, sf0001), runs.load_players(spark, sf0001), dt.date(2025, 5, 12)
    known = activity.where(F.col("activity_date") <= F.lit(day))
    late, early = (outlook.month_end_outlook(a, players, ReportConfig(), day, day) for a in (activity, known))
    assert early.where("month_total is not null").count() == 0
    assert_same_rows(spark_rows(early.drop("month_total")), spark_rows(late.drop("month_total")), ["as_of", "market", "metric"])
    shares = headline.market_target_shares(spark, activity, players, ReportConfig(as_of=day))
    expected = {r["market"]: r["dep_share"] * 4_000_000 * 31 / 30 for r in shares.collect()}
    targets = {r["market"]: r["target"] for r in late.where("metric = 'DEPs' and market <> 'ALL'").collect()}
    assert targets == pytest.approx({m: expected[m] for m in targets})


def test_outlook_without_activity(spark, sf0001):
    activity, players = runs.load_activity(spark, sf0001).limit(0), runs.load_players(spark, sf0001)
    assert outlook.month_end_outlook(activity, players, ReportConfig(), dt.date(2025, 5, 1), dt.date(2025, 5, 3)).count() == 0


def test_report_folder_equals_its_tables(spark, sf0001):
    rows = runs.report_csv_job(spark, sf0001)
    targets = runs.summary_targets(spark, sf0001)
    back = rows.where("family = 'summary-targets'")
    assert_same_rows(spark_rows(back.select(targets.columns)), spark_rows(targets), ["period", "market", "metric"], rel=0, abs_=0)
    weekly = runs.kpi_rollup_series(spark, sf0001).where("grain = 'week'").select("date", "market", "metric", "value")
    back = rows.where("family = 'main-weekly'")
    assert_same_rows(spark_rows(back.select(weekly.columns)), spark_rows(weekly), ["date", "market", "metric"], rel=0, abs_=0)
    folder = read_family(spark, output_root(spark), "report-folders", dt.date(2025, 10, 21)).first()["folder"]
    names = {f.name for f in Path(folder).iterdir() if not f.name.startswith(".")}
    assert names == {r["file_name"] for r in rows.select("file_name").distinct().collect()}
    assert {"2025-10-21_ai-summary-groups_ALL.csv", "2025-10-21_ai-main-MTD_Margin_ALL.csv"} <= names


def test_report_folder_with_odd_files(spark, tmp_path):
    folder = tmp_path / "reports"
    data = spark.createDataFrame([("7 days", 'A "b", c', "DEPs", 1e7 / 3, None), ("MTD", "AE", "NGR", None, -0.1)], "period string, market string, metric string, value double, target double")
    name = F.when(F.col("market") == "AE", "2025-01-02_ai-summary-targets_AE.csv").otherwise("2025-01-02_ai-summary-targets_x=y z.csv")
    write_report_files(data, str(folder), name)
    with pytest.raises(FileExistsError):
        write_report_files(data, str(folder), name)
    (folder / "2025-01-02_ai-main-daily_DEPs_é.csv").write_bytes("Date,Market,METRIC,VALUE\r\n2025-01-01,Réunion,DEPs,1d\r\n".encode("latin-1"))
    (folder / "2025-01-02_ai-main-daily_DEPs_BH.csv").write_bytes(b"")
    (folder / "2025-01-02_ai-main-daily_DEPs_QA.csv").write_text("Date,Market,METRIC,VALUE\n")
    (folder / "notes.csv").write_text("a,b\n1,2\n")
    write_report_files(data.where("market = 'AE'"), str(folder), F.lit("2025-01-02_ai-summary-targets_KW.csv"))
    (folder / "2025-01-02_ai-summary-targets_KW.csv").write_text("deliberately changed, so that its checksum is wrong")
    rows, skipped = read_report_folder(spark, str(folder))
    found = {r["market"]: (r["period"], r["metric"], r["value"], r["target"], r["date"]) for r in rows.collect()}
    assert found == {
        'A "b", c': ("7 days", "DEPs", 1e7 / 3, None, None),
        "AE": ("MTD", "NGR", None, -0.1, None),
        "Réunion": (None, "DEPs", None, None, dt.date(2025, 1, 1)),
    }
    assert {r["file_name"].rsplit("_")[-1]: r["reason"] for r in skipped.collect()} == {
        "BH.csv": "empty", "QA.csv": "empty", "notes.csv": "file name", "KW.csv": "unreadable"
    }
