"""Stored daily audiences against exact counts."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from kpiflow import runs
from kpiflow.config import ReportConfig
from kpiflow.plans import reach

EXACT = """
WITH pl AS (SELECT party_id, upper(trim(country)) AS cc, brand_id FROM '{0}/players.parquet'),
act AS (SELECT DISTINCT party_id, activity_date, game_category FROM '{0}/player_activity.parquet' WHERE rmp = 1),
cats AS (
    SELECT party_id, activity_date, NULL AS game_category FROM act
    UNION SELECT * FROM act WHERE game_category NOT IN ('Loyalty', 'CASHBACK', 'OTHER MAN BONUS')
),
tagged AS (
    SELECT 'ALL' AS market, c.* FROM cats c
    UNION ALL SELECT CASE WHEN cc IN ('AE','BH','EG','JO','KW','QA','SA','NZ') THEN cc ELSE 'Others' END, c.* FROM cats c JOIN pl USING (party_id) WHERE cc IS NOT NULL
    UNION ALL SELECT 'GCC', c.* FROM cats c JOIN pl USING (party_id) WHERE brand_id = 1 AND cc IS NOT NULL AND cc <> 'EG'
    UNION ALL SELECT 'BET', c.* FROM cats c JOIN pl USING (party_id) WHERE brand_id = 6
)
SELECT as_of, market, game_category, days, count(DISTINCT party_id) AS players
FROM tagged, (VALUES (7), (30), (90), (365)) d(days), (VALUES (DATE '2024-10-01'), (DATE '2025-04-30'), (DATE '2025-10-21')) a(as_of)
WHERE activity_date BETWEEN as_of - days + 1 AND as_of GROUP BY ALL
"""


def test_reach_equals_exact_counts(spark, sf001):
    """No group of this table has more players than a sketch holds exactly."""
    rows = runs.audience_reach_job(spark, sf001).where("as_of in ('2024-10-01', '2025-04-30', '2025-10-21')")
    assert {tuple(r) for r in rows.collect()} == set(duckdb.sql(EXACT.format(sf001)).fetchall())


def test_spans_are_made_of_few_blocks():
    for first, last in ((0, 0), (5, 11), (8, 15), (1001, 1365)):
        blocks = reach.span_blocks(first, last)
        days = sorted(day for size, number in blocks for day in range(number << size, (number + 1) << size))
        assert days == list(range(first, last + 1)) and len(blocks) <= 2 * (last - first + 1).bit_length()


def test_only_days_with_new_rows_are_summed_up_again(spark, tmp_path):
    """Players and days made up for the test; a late row of the first day arrives before the second run."""
    schema = "party_id long, activity_date date, game_category string, rmp int, loaded_at timestamp_ntz"
    players = spark.createDataFrame([(1, "AE", 2)], "party_id long, country string, brand_id int")
    first, second, loaded = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.datetime(2025, 1, 3)
    rows = [(1, first, "Slots", 1, loaded), (2, second, None, 1, loaded), (3, second, "Slots", None, loaded)]
    reach.refreshed_summaries(spark, spark.createDataFrame(rows, schema), players, ReportConfig(), str(tmp_path), "a")
    rows.append((4, first, "Slots", 1, loaded + dt.timedelta(days=1)))
    found = reach.refreshed_summaries(spark, spark.createDataFrame(rows, schema), players, ReportConfig(), str(tmp_path), "a")
    counts = {(r["date"], r["market"], r["game_category"]): r["n"] for r in found.withColumn("n", F.theta_sketch_estimate("players")).collect()}
    assert counts == {(first, "ALL", None): 2, (first, "ALL", "Slots"): 2, (first, "AE", None): 1, (first, "AE", "Slots"): 1, (second, "ALL", None): 1, (second, "ALL", "Slots"): 0}
    folders = [sorted(p.name for p in w.glob("run_date=*")) for w in tmp_path.glob("audience-*/write=*")]
    assert sorted(folders) == [["run_date=2025-01-01"], ["run_date=2025-01-01", "run_date=2025-01-02"]]


def test_spans_are_merged_where_the_sketches_of_a_group_meet(spark, capsys):
    """Sketches are large, so each day's is sent to another task once, not once for each block and span that holds it."""
    days = spark.range(40).selectExpr("date_add(date'2025-01-01', int(id)) date", "'ALL' market", "string(null) game_category", "id party")
    summaries = days.groupBy("date", "market", "game_category").agg(F.theta_sketch_agg("party", 12).alias("players")).localCheckpoint()
    found = reach.audience_reach(spark, summaries, dt.date(2025, 2, 8), dt.date(2025, 2, 9), spans=(7, 30))
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert {(r["as_of"].day, r["days"], r["players"]) for r in found.collect()} == {(8, 7, 7), (8, 30, 30), (9, 7, 7), (9, 30, 30)}
