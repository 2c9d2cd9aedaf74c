"""Wide-to-long reshaping and the rounding applied to published series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.functions.numeric import round_half_even


def to_long(df: DataFrame, keys: list[str], metrics: dict[str, str], value_col: str = "value") -> DataFrame:
    """Unpivot the ``metrics`` columns (column -> metric label) into ``metric, value``."""
    renamed = df.select(*keys, *[F.col(c).cast("double").alias(label) for c, label in metrics.items()])
    return renamed.unpivot(keys, list(metrics.values()), "metric", value_col)


def to_long_multi(df: DataFrame, keys: list[str], metrics: list[str], parts: list[str]) -> DataFrame:
    """Unpivot column groups ``<metric>__<part>`` into one row per metric with columns ``parts``."""
    structs = [
        F.struct(F.lit(m).alias("metric"), *[F.col(f"{m}__{p}").cast("double").alias(p) for p in parts])
        for m in metrics
    ]
    return df.select(*keys, F.inline(F.array(*structs)))


def round_metrics(df: DataFrame, exempt: tuple[str, ...] = ("Margin",), value_col: str = "value") -> DataFrame:
    """Round every metric but the exempt ones half to even, to whole units."""
    v = F.col(value_col)
    return df.withColumn(value_col, F.when(F.col("metric").isin(*exempt), v).otherwise(round_half_even(v, 0)))
