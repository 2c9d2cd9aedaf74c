"""Insight bullets from change tables to finished text, with every expected bullet written out.

All figures are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from kpiflow.config import ReportConfig
from kpiflow.plans import insights

CFG = ReportConfig(as_of=dt.date(2025, 10, 21))
FIGURES = "metric string, value double, previous double, diff_absolute double, diff_percentage double"
CHANGES = [
    # A composite market: one anomaly that a child market explains, one that no child has rows for.
    ("MTD", "GCC", "DEPs", 4200.0, 2800.0, 1400.0, 50.0),
    ("MTD", "GCC", "FTDs", 7.0, 14.0, -7.0, -50.0),
    ("MTD", "GCC", "Margin", 6.2, 6.0, 0.2, 3.33),
    ("MTD", "GCC", "STAKE", 88000.0, 80000.0, 8000.0, 10.0),
    ("MTD", "GCC", "Retention", 71.0, 60.0, 11.0, 18.33),
    # A country with six large moves: the fifth is an anomaly without a bullet.
    *[("7 days", "KW", m, 10.0 + p, 10.0, p, 10 * p) for m, p in
      (("GGR", 9.0), ("NGR", 8.0), ("RMPs", 7.0), ("STAKE", 6.0), ("FTDs", 5.0), ("DEPs", 4.0))],
    # A market that was not there before.
    ("Yesterday", "NZ", "NGR", -1234.5, None, None, None),
]
TENURE_CHANGES = [
    ("MTD", "KW", "[4-12]", "DEPs", 900.0, 300.0, 600.0, 200.0),
    ("MTD", "KW", "[13-24]", "DEPs", 10.0, 9.0, 1.0, 11.11),
    ("MTD", "QA", "[1-3]", "DEPs", 50.0, 40.0, 10.0, 25.0),
]
BULLETS = {
    ("GCC", "MTD"): [
        ("Deposits", "anomaly", "In KW, the Deposits increased $600 (200%), to a total of $900, mainly driven by the segment of "
                                "users that have made their first deposit between four and twelve months ago."),
        ("FTDs", "anomaly", "General FTDs decreased -7 (50%), to a total of 7, mainly driven by the overall mix of segments."),
        ("Retention", "trend", "General Retention showed a mild increase of 11% (18%) to 71%, with the overall mix of segments."),
        ("Margin", "stability", "General Margin remained relatively stable at 6% (3% vs previous), with no major segment shifts."),
    ],
    ("KW", "7 days"): [
        ("GGR", "anomaly", "In KW, the GGR increased $9 (90%), to a total of $19, mainly driven by the overall mix of segments."),
        ("NGR", "anomaly", "In KW, the NGR increased $8 (80%), to a total of $18, mainly driven by the overall mix of segments."),
        ("RMPs", "anomaly", "In KW, the RMPs increased 7 (70%), to a total of 17, mainly driven by the overall mix of segments."),
        ("STAKE", "anomaly", "In KW, the STAKE increased $6 (60%), to a total of $16, mainly driven by the overall mix of segments."),
    ],
    ("NZ", "Yesterday"): [
        ("NGR", "trend", "In NZ, the NGR showed a mild decrease (0%) to $-1,234, with the overall mix of segments."),
        *[("Retention", "stability", "General Retention remained relatively stable, with no major segment shifts.")] * 3,
    ],
}


@pytest.fixture(scope="module")
def bullets(spark):
    changes = spark.createDataFrame(CHANGES, f"period string, market string, {FIGURES}")
    tenure = spark.createDataFrame(TENURE_CHANGES, f"period string, market string, tenure_band string, {FIGURES}")
    return insights.insight_bullets(spark, changes, tenure, CFG)


def test_bullets_read_as_written_out(bullets):
    got = {}
    for r in bullets.orderBy("market", "period", "slot").collect():
        got.setdefault((r.market, r.period), []).append((r.slot, r.metric, r.title, r.text))
    expected = {
        group: [(slot, metric, f"{metric} {kind}", text) for slot, (metric, kind, text) in enumerate(notes, start=1)]
        for group, notes in BULLETS.items()
    }
    assert got == expected


def test_json_documents_nest_the_bullets(bullets):
    docs = {r.market: json.loads(r.doc) for r in insights.insights_json_documents(bullets).collect()}
    assert docs.keys() == {"GCC", "KW", "NZ"}
    assert docs["KW"]["7 days"]["bullets"][3] == {"metric": "STAKE", "title": "STAKE anomaly", "text": BULLETS["KW", "7 days"][3][2]}
    assert [b["metric"] for b in docs["GCC"]["MTD"]["bullets"]] == ["Deposits", "FTDs", "Retention", "Margin"]
