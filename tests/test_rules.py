"""Hand-built cases for the calendar, markets, bands, ranking, sentences and serving rules.

All rows below are made up for the tests; several are deliberately odd (dirty
country codes, null figures, ties, negative bases).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.operators.markets import market_membership
from kpiflow.operators.periods import period_spans
from kpiflow.operators.tenure import tenure_bands
from kpiflow.plans import insights

CFG = ReportConfig(as_of=dt.date(2025, 10, 21))
DRILLED = (
    "market string, period string, rank int, metric string, child_market string, tenure_band string, "
    "child_value double, child_previous double, child_diff_absolute double, child_diff_percentage double, "
    "value double, previous double, diff_absolute double, diff_percentage double"
)
CHANGES = "period string, market string, metric string, value double, previous double, diff_absolute double, diff_percentage double"


def spans_of(as_of):
    return {(p, s): (a, b) for p, s, a, b in period_spans(as_of)}


def test_month_to_date_previous_is_capped_at_month_end():
    spans = spans_of(dt.date(2025, 3, 31))
    assert spans[("MTD", "current")] == (dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    assert spans[("MTD", "previous")] == (dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    assert spans[("MTD", "before")] == (dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    assert spans[("30 days", "previous")] == (dt.date(2025, 1, 31), dt.date(2025, 3, 1))


def test_trailing_periods():
    spans = spans_of(dt.date(2025, 10, 21))
    assert spans[("Yesterday", "previous")] == (dt.date(2025, 10, 20), dt.date(2025, 10, 20))
    assert spans[("7 days", "current")] == (dt.date(2025, 10, 15), dt.date(2025, 10, 21))
    assert spans[("30 days", "before")] == (dt.date(2025, 7, 24), dt.date(2025, 8, 22))


def test_market_membership_of_dirty_countries(spark):
    players = spark.createDataFrame(
        [(1, " ae", 1), (2, "Sa ", 6), (3, None, 6), (4, None, 1), (5, "eg", 1), (6, "FR", None), (7, "", 2)],
        "party_id long, country string, brand_id int",
    )
    got = {(r.party_id, r.market) for r in market_membership(players, CFG).collect()}
    assert got == {
        (1, "ALL"), (1, "AE"), (1, "GCC"),
        (2, "ALL"), (2, "SA"), (2, "BET"),
        (3, "ALL"), (3, "BET"),
        (4, "ALL"),
        (5, "ALL"), (5, "EG"),
        (6, "ALL"), (6, "Others"),
        (7, "ALL"), (7, "Others"),
    }


def test_tenure_band_edges(spark):
    rows = [(1, dt.date(2025, 1, 1), m) for m in (-1, None, 0, 1, 3, 4, 12, 13, 24, 25, 300)]
    rows.append(rows[2])
    tenure = spark.createDataFrame(rows, "party_id long, activity_date date, ftd_since_months int")
    got = {r.ftd_since_months: r.tenure_band for r in tenure_bands(tenure).collect()}
    assert got == {0: "[FTDs]", 1: "[1-3]", 3: "[1-3]", 4: "[4-12]", 12: "[4-12]", 13: "[13-24]", 24: "[13-24]", 25: "[> 25]", 300: "[> 25]"}
    assert tenure_bands(tenure).count() == 9


def test_anomaly_ranking_threshold_and_order(spark):
    changes = spark.createDataFrame(
        [
            ("7 days", "AE", "DEPs", 1.0, 1.0, 5.0, 24.99),
            ("7 days", "AE", "NGR", 1.0, 1.0, 5.0, 25.0),
            ("7 days", "AE", "GGR", 1.0, 1.0, -5.0, -40.0),
            ("7 days", "AE", "STAKE", 1.0, None, None, None),
            ("7 days", "AE", "FTDs", 1.0, 1.0, -2.0, 25.0),
        ],
        CHANGES,
    )
    got = [(r["rank"], r.metric) for r in insights.rank_anomalies(changes, CFG).orderBy("rank").collect()]
    assert got == [(1, "GGR"), (2, "NGR"), (3, "FTDs")]


def test_drill_down_picks_band_then_child(spark):
    anomalies = spark.createDataFrame(
        [("ALL", "7 days", 1, "NGR", 10.0, 5.0, 5.0, 100.0)],
        "market string, period string, rank int, metric string, value double, previous double, diff_absolute double, diff_percentage double",
    )
    tenure = spark.createDataFrame(
        [
            ("7 days", "AE", "[1-3]", "NGR", 1.0, 1.0, 1.0, 30.0),
            ("7 days", "AE", "[4-12]", "NGR", 1.0, 1.0, 1.0, 10.0),
            ("7 days", "QA", "[1-3]", "NGR", 1.0, 1.0, 1.0, -50.0),
            ("7 days", "QA", "[4-12]", "NGR", 1.0, 1.0, 1.0, -80.0),
        ],
        "period string, market string, tenure_band string, metric string, value double, previous double, diff_absolute double, diff_percentage double",
    )
    row = insights.drill_down(spark, anomalies, tenure).first()
    assert (row.child_market, row.tenure_band, row.child_diff_percentage) == ("QA", "[1-3]", -50.0)


@pytest.mark.parametrize(
    "market, child, band, metric, figures, expected",
    [
        ("ALL", None, None, "FTDs", (60, 80, -20, -25.0), "General FTDs decreased -20 (25%), to a total of 60, mainly driven by the overall mix of segments."),
        ("ALL", "BH", "[> 25]", "NGR", (300, 200, 100, 50.0), "In BH, the NGR increased $100 (50%), to a total of $300, mainly driven by the segment of users that have made their first deposit more than two years ago."),
        ("BET", "NZ", "[1-3]", "NGR", (-90, -100, 10, -10.0), "In NZ, the NGR decreased $10 (10%), to a total of $-90, mainly driven by the segment of users that have made their first deposit between one and three months ago."),
        ("ALL", "Others", "[> 25]", "DEPs", (75, 50, 25, 50.0), "In the other countries, the Deposits increased $25 (50%), to a total of $75, mainly driven by the segment of users that have made their first deposit more than two years ago."),
        ("BH", "BH", "[> 25]", "Margin", (None, 5, None, None), "In BH, the Margin decreased 0%, mainly driven by the segment of users that have made their first deposit more than two years ago."),
        ("AE", "AE", "[FTDs]", "NGR", (5, 0, 5, None), "In AE, the NGR increased $5 (∞%), to a total of $5, mainly driven by new players."),
    ],
)
def test_anomaly_sentences(spark, market, child, band, metric, figures, expected):
    f = [None if x is None else float(x) for x in figures]
    drilled_fig = f if child else [None] * 4
    row = (market, "7 days", 1, metric, child, band, *drilled_fig, *f)
    df = spark.createDataFrame([row], DRILLED)
    assert insights.describe_anomalies(df).first().text == expected


def test_quiet_metric_notes(spark):
    changes = spark.createDataFrame(
        [
            ("7 days", "ALL", "NGR", 334327.0, 321468.0, 12859.0, 4.0),
            ("7 days", "AE", "RMPs", 2908.0, 3249.0, -341.0, -10.5),
        ],
        CHANGES,
    )
    empty = insights.rank_anomalies(changes.limit(0), CFG)
    notes = {r.market: (r.title, r.text) for r in insights.describe_quiet_metrics(changes, empty, CFG).collect()}
    assert notes["ALL"] == ("NGR stability", "General NGR remained relatively stable at $334,327 (4% vs previous), with no major segment shifts.")
    assert notes["AE"] == ("RMPs trend", "In AE, the RMPs showed a mild decrease of -341 (10%) to 2,908, with the overall mix of segments.")


def test_bullets_fill_four_slots(spark):
    rows = [("7 days", "AE", m, 100.0, 10.0, 90.0, 900.0 - i) for i, m in enumerate(("DEPs", "NGR", "GGR", "STAKE", "FTDs"))]
    rows.append(("7 days", "QA", "NGR", 100.0, 99.0, 1.0, 1.01))
    changes = spark.createDataFrame(rows, CHANGES)
    tenure = spark.createDataFrame([], "period string, market string, tenure_band string, metric string, value double, previous double, diff_absolute double, diff_percentage double")
    got = insights.insight_bullets(spark, changes, tenure, CFG).orderBy("market", "slot").collect()
    ae = [(r.slot, r.title) for r in got if r.market == "AE"]
    qa = [(r.slot, r.title) for r in got if r.market == "QA"]
    assert ae == [(1, "Deposits anomaly"), (2, "NGR anomaly"), (3, "GGR anomaly"), (4, "STAKE anomaly")]
    assert qa == [(1, "NGR stability"), (2, "Retention stability"), (3, "Retention stability"), (4, "Retention stability")]
