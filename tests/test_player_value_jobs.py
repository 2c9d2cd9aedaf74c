"""Backfill, payback and lapse jobs: laws that hold on any rows, and small cases made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from kpiflow import runs
from kpiflow.config import ReportConfig
from kpiflow.plans import backfill, lapse, payback
from kpiflow.sources.sinks import output_root, read_family
from kpiflow.sources.tables import read_table

KEYS = ["period", "market", "metric"]


def on_day(rows, day):
    return spark_rows(rows.where(F.col("as_of") == F.lit(day)).drop("as_of"))


@pytest.fixture()
def report_date(spark):
    """Sets the report date for one test."""
    yield lambda day: spark.conf.set("spark.kpiflow.asOf", str(day))
    spark.conf.unset("spark.kpiflow.asOf")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_backfilled_days_equal_their_own_report(spark, request, report_date, folder):
    folder = request.getfixturevalue(folder)
    rows = runs.report_backfill_job(spark, folder, dt.date(2025, 2, 20), dt.date(2025, 4, 2))
    for day in (dt.date(2025, 2, 28), dt.date(2025, 3, 31)):
        report_date(day)
        assert_same_rows(on_day(rows, day), spark_rows(runs.summary_targets(spark, folder)), KEYS)


def test_backfill_ignores_its_range_and_later_days(spark, sf0001):
    activity, players = runs.load_activity(spark, sf0001), runs.load_players(spark, sf0001)
    day = dt.date(2025, 5, 31)
    long = backfill.targets_by_day(spark, activity, players, ReportConfig(), dt.date(2025, 5, 1), dt.date(2025, 6, 30))
    short = backfill.targets_by_day(spark, activity.where(F.col("activity_date") <= F.lit(day)), players, ReportConfig(), day, day)
    assert_same_rows(on_day(short, day), on_day(long, day), KEYS)


def test_backfill_replaces_its_days_only(spark, sf0001):
    first = runs.report_backfill_job(spark, sf0001, dt.date(2025, 1, 1), dt.date(2025, 1, 3)).count()
    again = runs.report_backfill_job(spark, sf0001, dt.date(2025, 1, 3), dt.date(2025, 1, 4))
    stored = read_family(spark, output_root(spark), "summary-targets").where("run_date between '2025-01-01' and '2025-01-04'")
    assert stored.count() == first + again.where("as_of = '2025-01-04'").count()


def test_payback_of_one_cohort(spark):
    """Two players of June: one costs 30 and earns late, the other has no cost and no activity."""
    players = spark.createDataFrame(
        [(1, " ae", 1, dt.datetime(2025, 6, 30, 23)), (2, None, 2, dt.datetime(2025, 6, 1)), (3, "AE", 1, dt.datetime(2025, 9, 5))],
        "party_id long, country string, brand_id int, reg_date timestamp_ntz",
    )
    activity = spark.createDataFrame(
        [(1, dt.date(2025, 5, 31), Decimal(99)), (1, dt.date(2025, 6, 2), Decimal(5)), (1, dt.date(2025, 8, 31), Decimal(25)), (1, dt.date(2025, 9, 4), Decimal(50))],
        "party_id long, activity_date date, total_ngr decimal(19,4)",
    )
    costs = spark.createDataFrame([(1, Decimal(40)), (1, Decimal(-10)), (1, None)], "party_id long, cpa decimal(19,4)")
    rows = payback.acquisition_payback(players, activity, costs, ReportConfig(as_of=dt.date(2025, 9, 3)), dt.date(2025, 6, 1))
    found = {(r["market"], r["age"]): (r["players"], int(r["cost"]), int(r["cum_ngr"]), r["roi"], r["payback_age"]) for r in rows.collect()}
    assert {age: row for (market, age), row in found.items() if market == "ALL"} == {
        0: (2, 30, 5, 17.0, 2), 1: (2, 30, 5, 17.0, 2), 2: (2, 30, 30, 100.0, 2), 3: (2, 30, 30, 100.0, 2)
    }
    assert {market for market, _ in found} == {"ALL", "AE", "GCC"} and found["AE", 0][0] == 1


def test_lapse_scores_ignore_later_rows(spark, sf001):
    day = dt.date(2025, 8, 15)
    activity, tenure = runs.load_activity(spark, sf001), read_table(spark, sf001, "player_tenure")
    scores = {r["party_id"]: (r["score"], r["lapsed"]) for r in lapse.lapse_risk(spark, activity, tenure, day).collect()}
    known = [d.where(F.col("activity_date") <= F.lit(day)) for d in (activity, tenure)]
    early = {r["party_id"]: (r["score"], r["lapsed"]) for r in lapse.lapse_risk(spark, *known, day).collect()}
    assert {p: s for p, (s, _) in scores.items()} == {p: s for p, (s, _) in early.items()}
    assert {lapsed for _, lapsed in scores.values()} == {True, False} and {lapsed for _, lapsed in early.values()} == {None}


def test_lapse_scores_tell_who_stays(spark, sf001):
    rows = runs.lapse_risk_job(spark, sf001).toPandas()
    lapsed = rows["lapsed"].astype(bool)
    ranks, n = rows["score"].rank(), int(lapsed.sum())
    assert (ranks[lapsed].sum() - n * (n + 1) / 2) / (n * (len(rows) - n)) >= 0.65
    assert abs(rows["score"].mean() - lapsed.mean()) <= 0.05
    assert len(rows) == rows["party_id"].nunique() and rows["score"].between(0, 1).all()


def test_lapse_scores_without_history(spark, sf0001):
    activity, tenure = runs.load_activity(spark, sf0001), read_table(spark, sf0001, "player_tenure")
    first = dt.date(2024, 9, 2)
    rows = lapse.lapse_risk(spark, activity, tenure, first).collect()
    assert rows and {r["score"] for r in rows} == {lapse.NOTHING_KNOWN}
    assert lapse.lapse_risk(spark, activity.limit(0), tenure, first).count() == 0
