"""Period-over-period comparison of daily series.

One range join against the broadcast calendar labels each daily row with the
spans it falls in; one aggregation then sums the current and the previous span
side by side (``sum(when(side = ...))``), so there is no self-join of the
series. A side without rows stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions.numeric import diff_columns
from kpiflow.operators.periods import join_periods

EXACT_SUM_TYPE = "decimal(38,6)"


def compare_periods(
    df: DataFrame,
    spark: SparkSession,
    spans,
    keys: list[str],
    how: str = "full",
    date_col: str = "date",
    value_col: str = "value",
) -> DataFrame:
    """Compare long series ``(keys, metric, date, value)`` across periods.

    Returns ``period, keys, metric, value, previous, diff_absolute,
    diff_percentage``. ``how='full'`` keeps groups present in either span,
    ``how='left'`` only those present in the current span.
    """
    labelled = join_periods(df, spark, spans, date_col, sides=("current", "previous"))
    cur = F.col("side") == "current"
    prev = F.col("side") == "previous"
    # Daily values carry at most a few decimals; summing them as decimals keeps the
    # period totals exact, so they do not depend on the order rows are added in.
    v = F.col(value_col).cast(EXACT_SUM_TYPE)
    g = labelled.groupBy("period", *keys, "metric").agg(
        F.sum(F.when(cur, v)).cast("double").alias("value"),
        F.sum(F.when(prev, v)).cast("double").alias("previous"),
        F.count(F.when(cur, F.lit(1))).alias("_n_current"),
    )
    if how == "left":
        g = g.where(F.col("_n_current") > 0)
    return g.select("period", *keys, "metric", "value", "previous", *diff_columns(F.col("value"), F.col("previous")))
