"""Tenure bands: months since a player's first deposit, bucketed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.config import TENURE_BANDS


def band_expr(months: Column, bands=TENURE_BANDS) -> Column:
    """Band label of ``months``; null (the row is dropped later) when negative or null."""
    expr = None
    for label, lo, hi in bands:
        cond = months >= lo if hi is None else months.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_order_expr(band: Column, bands=TENURE_BANDS) -> Column:
    """Position of a band label in band order (1-based), null if unknown."""
    pos = F.array_position(F.array(*[F.lit(b[0]) for b in bands]), band)
    return F.when(pos > 0, pos.cast("int"))


def tenure_bands(tenure: DataFrame) -> DataFrame:
    """Distinct tenure rows with their band; unbanded rows are dropped."""
    banded = tenure.select("party_id", "activity_date", "ftd_since_months", band_expr(F.col("ftd_since_months")).alias("tenure_band"))
    return banded.where(F.col("tenure_band").isNotNull()).distinct()


def tenure_multiplicity(tenure: DataFrame, keys: list[str]) -> DataFrame:
    """``(party_id, date, *keys, copies)`` of banded tenure rows; keys are ``tenure_band`` and ``ftd_since_months``.

    Every tenure row joins the activity, repeats included (the report's rule),
    so the number of copies is kept and multiplies the money of the joined day.
    """
    banded = tenure.where(F.col("ftd_since_months") >= 0).withColumn("tenure_band", band_expr(F.col("ftd_since_months")))
    return banded.groupBy("party_id", F.col("activity_date").alias("date"), *keys).agg(F.count(F.lit(1)).alias("copies"))


def rows_per_band(tenure: DataFrame) -> DataFrame:
    """``(party_id, date, band_rows)``: each player-day's number of tenure rows in every band, in band order."""
    band = band_expr(F.col("ftd_since_months"))
    counts = F.array(*[F.count_if(band == label) for label, *_ in TENURE_BANDS])
    banded = tenure.where(F.col("ftd_since_months") >= 0)
    return banded.groupBy("party_id", F.col("activity_date").alias("date")).agg(counts.alias("band_rows"))


def band_copies(band_rows: Column) -> Column:
    """Array of ``(tenure_band, copies)`` from the counts of :func:`rows_per_band`."""
    return F.array(*[F.struct(F.lit(b[0]).alias("tenure_band"), band_rows[n].alias("copies")) for n, b in enumerate(TENURE_BANDS)])
