"""Calendar roll-ups of daily series: Monday weeks, months and month-to-date.

Each daily row is tagged with its bucket in every grain by a narrow
``explode`` (at most three copies, the month-to-date copy only for days up to
the anchor's day of month), so all grains come out of a single aggregation.
Buckets are dated at their first day; partial buckets stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAINS = ("week", "month", "mtd")


def with_buckets(df: DataFrame, as_of: dt.date, date_col: str = "date", grains=GRAINS) -> DataFrame:
    """Add ``grain`` and ``bucket`` (the bucket's first day), one row per grain the day is in."""
    d = F.col(date_col)
    opts = {
        "week": F.struct(F.lit("week").alias("grain"), F.trunc(d, "week").alias("bucket")),
        "month": F.struct(F.lit("month").alias("grain"), F.trunc(d, "month").alias("bucket")),
        "mtd": F.when(
            F.dayofmonth(d) <= F.lit(as_of.day),
            F.struct(F.lit("mtd").alias("grain"), F.trunc(d, "month").alias("bucket")),
        ),
    }
    tagged = df.withColumn("_b", F.explode(F.array_compact(F.array(*[opts[g] for g in grains]))))
    return tagged.select("*", "_b.grain", "_b.bucket").drop("_b")


def rollup_sums(
    df: DataFrame, keys: list[str], columns: list[str], as_of: dt.date, date_col: str = "date", grains=GRAINS
) -> DataFrame:
    """Sum ``columns`` of a wide daily table per grain, bucket date and ``keys``.

    The bucket date comes out under ``date_col``.
    """
    tagged = with_buckets(df, as_of, date_col, grains)
    return tagged.groupBy("grain", F.col("bucket").alias(date_col), *keys).agg(*[F.sum(c).alias(c) for c in columns])
