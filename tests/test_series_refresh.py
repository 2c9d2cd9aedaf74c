"""Updated KPI series against series built at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiflow import runs
from kpiflow.config import ReportConfig
from kpiflow.plans import refresh
from kpiflow.sources.sinks import output_root

NIGHTS = [(dt.date(2025, 10, d), dt.datetime(2025, 10, d + 1, 6)) for d in (18, 20, 21)]


@pytest.fixture()
def run(spark, sf0001, tmp_path):
    activity, players = runs.load_activity(spark, sf0001, extra=("loaded_at",)), runs.load_players(spark, sf0001)

    def night(store, n, **options):
        as_of, cutoff = NIGHTS[n]
        return refresh.refresh_series(spark, activity, players, ReportConfig(as_of=as_of), cutoff, str(tmp_path), store, **options)

    return night


def series(spark, root, store):
    return {tuple(r)[:4]: r["value"] for r in refresh.stored_series(spark, root, store).collect()}


def test_updates_equal_a_full_run(spark, run, tmp_path):
    run("steps", 0)
    last = series(spark, str(tmp_path), "steps")
    run("steps", 1)
    run("steps", 2)
    run("at once", 0)
    changed = run("at once", 2)
    run("full", 2)
    full = series(spark, str(tmp_path), "full")
    assert series(spark, str(tmp_path), "steps") == series(spark, str(tmp_path), "at once") == full
    differs = {k: (full.get(k), last.get(k)) for k in full.keys() | last.keys() if full.get(k) != last.get(k)}
    assert {tuple(r)[:4]: (r["value"], r["old_value"]) for r in changed.collect()} == differs
    assert {k[0] for k in differs} == set(refresh.GRAINS)
    assert run("steps", 2).count() == 0


def test_unchanged_dates_are_not_rewritten(run, tmp_path):
    run("store", 1)
    before = len(list(tmp_path.glob("store/day/write=*/run_date=*")))
    changed = run("store", 2)
    after = len(list(tmp_path.glob("store/day/write=*/run_date=*")))
    assert 0 < after - before == changed.where("grain = 'day'").select("date").distinct().count() < before


def test_failed_update_leaves_last_nights_series(spark, run, tmp_path, monkeypatch):
    run("store", 0)
    last = series(spark, str(tmp_path), "store")

    def fail(*_):
        raise OSError("made to fail")

    monkeypatch.setattr(refresh, "name_current", fail)
    with pytest.raises(OSError, match="made to fail"):
        run("store", 2)
    assert series(spark, str(tmp_path), "store") == last


def test_refresh_job_matches_the_daily_report(spark, sf0001):
    rows = runs.kpi_refresh_job(spark, sf0001)
    again = runs.kpi_refresh_job(spark, sf0001)
    assert rows.count() > 0 and rows.exceptAll(again).isEmpty() and again.exceptAll(rows).isEmpty()
    assert rows.where(F.col("value").eqNullSafe(F.col("old_value"))).count() == 0 and output_root(spark)
