"""Load checks and point-in-time KPIs.

These jobs look at the nightly load itself: how dirty each load day was, and what
a past run could have known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.plans import headline
from kpiflow.sources.tables import SOURCE_SCHEMAS

AMOUNTS = ("deposit_amount", "withdrawal_amount", "total_stake", "total_ggr", "total_ngr")
FLAGS = ("rmp", "ftd", "retained", "reactivated")


def activity_load_checks(activity: DataFrame, players: DataFrame) -> DataFrame:
    """Per load day: rows, exact repeats, late rows, unknown players and null fields.

    Equal rows are first counted together, which tells the repeats, and then
    summed up per player, so the house account is one row per day before the
    player lookup. The fact is read once.
    """
    columns = SOURCE_SCHEMAS["player_activity"].fieldNames()
    load_date, copies = F.to_date("loaded_at"), F.col("count")
    any_null_amount = F.greatest(*[F.col(c).isNull().cast("int") for c in AMOUNTS])
    any_null_flag = F.greatest(*[F.col(c).isNull().cast("int") for c in FLAGS])
    late = (F.datediff(load_date, F.col("activity_date")) > 1).cast("int")
    per_player = activity.groupBy(*columns).count().groupBy(load_date.alias("load_date"), "party_id").agg(
        F.sum(copies).alias("rows"),
        F.sum(copies - 1).alias("repeated"),
        F.sum(late * copies).alias("late"),
        F.sum(any_null_amount * copies).alias("null_amount"),
        F.sum(any_null_flag * copies).alias("null_flag"),
    )
    known = players.select("party_id", F.lit(True).alias("is_known"))
    unknown = F.when(F.col("is_known").isNull(), F.col("rows")).otherwise(0)
    counts = {c: F.col(c) for c in ("rows", "repeated", "late")} | {"unknown_player": unknown, "null_amount": F.col("null_amount"), "null_flag": F.col("null_flag")}
    return per_player.join(known, "party_id", "left").groupBy("load_date").agg(*(F.sum(c).cast("long").alias(name) for name, c in counts.items()))


def known_at(activity: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Activity rows a run could see at ``cutoff`` (loaded at or before it)."""
    return activity.where(F.col("loaded_at") <= F.lit(str(cutoff)).cast("timestamp_ntz"))  # loaded_at has no time zone


def kpis_as_known_at(spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, cutoff: dt.datetime | None = None) -> DataFrame:
    """Period KPIs from the rows loaded by ``cutoff`` (default: anchor + the usual load lag)."""
    cutoff = cutoff or dt.datetime.combine(cfg.as_of, dt.time()) + cfg.known_at_lag
    return headline.period_kpis(spark, known_at(activity, cutoff), players, cfg)
