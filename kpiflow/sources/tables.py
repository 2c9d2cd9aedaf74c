"""Source tables of the report and their schemas.

Tables are read from a folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``). Reads project only the columns a job needs, so
the scan's ``ReadSchema`` stays narrow, and date bounds are applied right after
the scan so Parquet row-group pruning can use them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "players": T.StructType(
        [
            T.StructField("party_id", T.LongType()),
            T.StructField("country", T.StringType()),
            T.StructField("brand_id", T.IntegerType()),
            T.StructField("reg_date", T.TimestampNTZType()),
        ]
    ),
    "player_activity": T.StructType(
        [
            T.StructField("activity_date", T.DateType()),
            T.StructField("party_id", T.LongType()),
            T.StructField("game_category", T.StringType()),
            T.StructField("deposit_amount", MONEY),
            T.StructField("withdrawal_amount", MONEY),
            T.StructField("total_stake", MONEY),
            T.StructField("total_ggr", MONEY),
            T.StructField("total_ngr", MONEY),
            T.StructField("rmp", T.IntegerType()),
            T.StructField("ftd", T.IntegerType()),
            T.StructField("retained", T.IntegerType()),
            T.StructField("reactivated", T.IntegerType()),
            T.StructField("loaded_at", T.TimestampNTZType()),
        ]
    ),
    "player_tenure": T.StructType(
        [
            T.StructField("party_id", T.LongType()),
            T.StructField("activity_date", T.DateType()),
            T.StructField("ftd_since_months", T.IntegerType()),
        ]
    ),
    "campaigns": T.StructType(
        [
            T.StructField("campaign_id", T.LongType()),
            T.StructField("campaign_name", T.StringType()),
            T.StructField("active", T.IntegerType()),
            T.StructField("country_omega", T.StringType()),
            T.StructField("device_omega", T.StringType()),
        ]
    ),
    "campaign_links": T.StructType(
        [T.StructField("party_id", T.LongType()), T.StructField("campaign_id", T.LongType())]
    ),
    "acquisition_costs": T.StructType(
        [T.StructField("party_id", T.LongType()), T.StructField("cpa", MONEY)]
    ),
    "spend_bookings": T.StructType(
        [
            T.StructField("booking_id", T.LongType()),
            T.StructField("booked_at", T.TimestampNTZType()),
            T.StructField("party_id", T.LongType()),
            T.StructField("campaign_id", T.LongType()),
            T.StructField("amount", MONEY),
        ]
    ),
    "report_lines": T.StructType(
        [
            T.StructField("file_path", T.StringType()),
            T.StructField("modified_at", T.TimestampNTZType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("raw", T.BinaryType()),
        ]
    ),
    "insight_files": T.StructType(
        [
            T.StructField("file_path", T.StringType()),
            T.StructField("modified_at", T.TimestampNTZType()),
            T.StructField("body", T.StringType()),
        ]
    ),
}


class SchemaMismatch(ValueError):
    """A source table lacks a column the report needs, or has another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform_source(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Check ``df`` against the source schema and cast it to the exact types.

    Raises :class:`SchemaMismatch` when a required column is missing. Extra
    columns are dropped; types are cast (a no-op when they already match).
    """
    schema = SOURCE_SCHEMAS[name]
    wanted = columns or schema.fieldNames()
    have = {c.lower(): c for c in df.columns}
    missing = [c for c in wanted if c.lower() not in have]
    if missing:
        raise SchemaMismatch(f"table {name} lacks required column(s): {', '.join(missing)}")
    out = []
    for c in wanted:
        dtype = schema[c].dataType
        src = df[have[c.lower()]]
        field = df.schema[have[c.lower()]]
        out.append((src if field.dataType == dtype else src.cast(dtype)).alias(c))
    return df.select(*out)


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one source table, checked and typed, with only ``columns`` kept."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return conform_source(df, name, columns)


def scan_activity_window(
    activity: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Activity rows with ``start <= activity_date <= end`` (either bound optional).

    The bounds are literals, so Catalyst pushes them into the Parquet scan.
    Repeated rows stay repeated.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("activity_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("activity_date") <= F.lit(end))
    return activity.where(cond)
