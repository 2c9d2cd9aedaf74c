"""Activity is reduced to narrow rows before versions or markets repeat them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kpiflow.config import ReportConfig
from kpiflow.operators.markets import with_markets
from kpiflow.operators.measures import market_totals, player_days, totals_by_market
from kpiflow.plans import headline, tenure
from kpiflow.plans.movements import kpi_restatements

ACTIVITY = (
    "party_id long, activity_date date, deposit_amount decimal(19,4), withdrawal_amount decimal(19,4), total_stake decimal(19,4), "
    "total_ggr decimal(19,4), total_ngr decimal(19,4), rmp int, ftd int, retained int, reactivated int, loaded_at timestamp_ntz"
)


@pytest.fixture()
def activity(spark):
    """Made-up rows: player 1 has one row in time and one late, player 2 a late one only."""
    day, one = dt.date(2025, 3, 1), Decimal(1)
    in_time, late = dt.datetime(2025, 3, 2, 6), dt.datetime(2025, 3, 2, 7)
    rows = [(1, in_time, 1), (1, late, 1), (2, late, 1), (2, late, 0)]
    return spark.createDataFrame([(p, day, one, one, one, one, one, rmp, 0, 0, 0, at) for p, at, rmp in rows], ACTIVITY)


@pytest.fixture()
def players(spark):
    return spark.createDataFrame([(1, "AE", 1), (2, "EG", 1)], "party_id long, country string, brand_id int")


def below(df, node: str) -> list[str]:
    """The parts of the optimized plan that feed each node whose line contains ``node``."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(x) - len(x.lstrip(" :+-")) for x in lines]
    found = []
    for n, line in enumerate(lines):
        if node in line:
            end = next((m for m in range(n + 1, len(lines)) if depth[m] <= depth[n]), len(lines))
            found.append("\n".join(lines[n + 1 : end]))
    return found


def test_restated_days_do_not_double_the_activity(activity, players):
    found = kpi_restatements(activity, players, ReportConfig())
    reductions = below(found, "Aggregate [party_id")
    assert reductions and not any("Generate" in part for part in reductions)
    values = {(r["market"], r["metric"]): (r["value"], r["first_value"]) for r in found.collect()}
    assert values["ALL", "DEPs"] == (4.0, 1.0)
    assert values["ALL", "RMPs"] == (2.0, 1.0)  # player 1 counts once, though both rows have the flag
    assert values["EG", "RMPs"] == (1.0, None)


def test_players_of_the_same_markets_are_added_up_first(activity, players):
    days = player_days(activity)
    found = totals_by_market(days, players, ReportConfig(), ["date"])
    repeated = below(found, "Generate explode")
    assert repeated and all("Aggregate [markets" in part for part in repeated)
    plain = market_totals(with_markets(days, players, ReportConfig()), ["date", "market"])
    assert sorted(found.collect()) == sorted(plain.select(found.columns).collect())


def test_headline_and_tenure_share_one_reduction(spark, activity, players):
    day = dt.date(2025, 3, 1)
    # Made-up rows: player 1 is in two bands, in one of them with repeated rows; player 2 in none.
    months = spark.createDataFrame([(1, day, 0), (1, day, 2), (1, day, 2), (1, day, 3), (2, day, -1)], "party_id long, activity_date date, ftd_since_months int")
    cfg = ReportConfig(as_of=day)
    sums = tenure.daily_sums(activity, players, months, cfg)
    no_activity = activity.limit(0)
    shared = headline.daily_kpis_wide(no_activity, players, cfg, day, day, sums)
    assert {r["market"]: (r["DEPs"], r["RMPs"]) for r in shared.collect()}["ALL"] == (4.0, 2.0)
    assert sorted(shared.collect()) == sorted(headline.daily_kpis_wide(activity, players, cfg, day, day).collect())
    banded = tenure.tenure_daily_wide(no_activity, players, months, cfg, sums=sums)
    assert {r["tenure_band"]: (r["DEPs"], r["RMPs"]) for r in banded.where("market = 'ALL'").collect()} == {"[FTDs]": (2.0, 1.0), "[1-3]": (6.0, 1.0)}
    assert sorted(banded.collect()) == sorted(tenure.tenure_daily_wide(activity, players, months, cfg).collect())
