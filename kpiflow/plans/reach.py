"""How many different players each market and game category reached, for any span of days.

Each day's players are stored once as a sketch per market and category. Sketches
can be merged, so the players of any span follow from those of its days without
the activity table. A sketch holds up to 4,096 players exactly; beyond that, the
estimate is off by about 1.6 % (one standard deviation).

For many overlapping spans, the days are first merged into blocks of 1, 2, 4, 8
... days. A span is then put together from at most two blocks of each size.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.operators.markets import per_market, with_market_arrays
from kpiflow.operators.measures import flag_set
from kpiflow.operators.periods import join_periods, period_spans
from kpiflow.sources.sinks import read_family, write_run_dates

#: Binary logarithm of the number of players that a sketch holds exactly.
SKETCH_SIZE = 12
FIRST_DAY = dt.date(2000, 1, 1)
GROUP = ["market", "game_category"]


def daily_audience(activity: DataFrame, players: DataFrame, cfg: ReportConfig) -> DataFrame:
    """A sketch of the real-money players per day, market and category.

    Rows without a category stand for all of a market's activity, whatever its category.
    """
    seen = activity.groupBy("party_id", "activity_date", "game_category").agg(F.max(flag_set("rmp")).alias("has_rmp"))
    # With all rows of a day in one task, sketches are complete where they are made, and no partial ones are sent around.
    by_day = with_market_arrays(seen, players, cfg).repartition("activity_date")
    is_product = F.col("game_category").isNotNull() & ~F.col("game_category").isin(*cfg.excluded_categories)
    whole = F.lit(None).cast("string")
    categories = F.when(is_product, F.array(whole, "game_category")).otherwise(F.array(whole))
    return (
        per_market(by_day)
        .select("activity_date", "market", "party_id", "has_rmp", F.explode(categories).alias("game_category"))
        .groupBy("activity_date", *GROUP)
        .agg(F.theta_sketch_agg(F.when(F.col("has_rmp") == 1, F.col("party_id")), SKETCH_SIZE).alias("players"))
    )


def refreshed_summaries(spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, root: str, source: str) -> DataFrame:
    """The stored daily sketches, after adding the days that are new or have new rows.

    ``source`` names the activity table, so that each one has summaries of its own.
    A day is summed up again if its number of rows or its latest load has
    changed; players stay in the markets they were in when it was.
    """
    family = f"audience-{hashlib.sha1(source.encode()).hexdigest()[:16]}"
    state = activity.groupBy("activity_date").agg(F.count("*").alias("day_rows"), F.max("loaded_at").alias("day_loaded_at"))
    try:
        known = read_family(spark, root, family).select(F.col("run_date").alias("activity_date"), "day_rows", "day_loaded_at").distinct()
        changed = state.join(known, state.columns, "left_anti")
    except AnalysisException:  # nothing stored yet
        changed = state
    days = [r["activity_date"] for r in changed.collect()]  # one row for each day
    if days:
        new = daily_audience(activity.where(F.col("activity_date").isin(days)), players, cfg)
        rows = new.join(F.broadcast(spark.createDataFrame(changed.toPandas(), state.schema)), "activity_date")
        write_run_dates(rows.withColumnRenamed("activity_date", "run_date"), root, family, days, ())
    return read_family(spark, root, family).withColumnRenamed("run_date", "date").select("date", *GROUP, "players")


def span_blocks(first: int, last: int) -> list[tuple[int, int]]:
    """The (size, number) of blocks that make up the days ``first`` to ``last``; a block has 2 ** size days."""
    found, size = [], 0
    while first <= last:
        if first & 1:
            found.append((size, first))
            first += 1
        if not last & 1:
            found.append((size, last))
            last -= 1
        first, last, size = first >> 1, last >> 1, size + 1
    return found


def audience_reach(spark: SparkSession, summaries: DataFrame, start: dt.date, end: dt.date, spans: tuple[int, ...] = (7, 30, 90, 365)) -> DataFrame:
    """Players reached in the last ``days`` days, for each day from ``start`` to ``end``."""
    near = summaries.where(F.col("date").between(F.lit(start - dt.timedelta(days=max(spans) - 1)), F.lit(end)))
    number = F.datediff("date", F.lit(FIRST_DAY))
    sizes = F.explode(F.sequence(F.lit(0), F.lit(max(spans).bit_length() - 1))).alias("size")
    # All sketches of a market and category meet in one task once; blocks and spans are merged there.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a given number, so that Spark keeps these small partitions apart: each grows when merged
    blocks = (
        near.repartition(tasks, *GROUP)
        .select(*GROUP, "players", number.alias("day"), sizes)
        .groupBy(*GROUP, "size", F.expr("shiftright(day, size)").alias("number"))
        .agg(F.theta_union_agg("players", SKETCH_SIZE).alias("players"))
    )
    wanted = [
        (start + dt.timedelta(days=n), days, size, number)
        for n in range((end - start).days + 1)
        for day in [(start - FIRST_DAY).days + n]
        for days in spans
        for size, number in span_blocks(day - days + 1, day)
    ]
    calendar = spark.createDataFrame(wanted, "as_of date, days int, size int, number int")  # a few rows for each day and span
    merged = blocks.join(F.broadcast(calendar), ["size", "number"]).groupBy("as_of", *GROUP, "days").agg(F.theta_union_agg("players", SKETCH_SIZE).alias("players"))
    return merged.withColumn("players", F.theta_sketch_estimate("players")).where(F.col("players") > 0).select("as_of", *GROUP, "days", "players")


def period_players(spark: SparkSession, summaries: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Different real-money players per reporting period and market with activity in it."""
    spans = [s for s in period_spans(cfg.as_of) if s[1] == "current"]
    labelled = join_periods(summaries.where("game_category is null"), spark, spans, sides=("current",))
    merged = labelled.groupBy("period", "market").agg(F.theta_union_agg("players", SKETCH_SIZE).alias("players"))
    return merged.select("period", "market", F.theta_sketch_estimate("players").alias("rmps"))
