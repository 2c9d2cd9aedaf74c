"""Report tables on shared storage.

Every report family is a table partitioned by ``run_date`` (plus ``grain``,
``metric`` and ``market`` where the family is a series). Each write goes to a
folder of its own. Once it is complete, one small file in the family's ``_current``
folder names it as the current one for its run dates. So a write replaces all
that earlier ones had for these dates, leaves other dates alone, and changes
nothing for readers if it fails halfway. Replaced folders stay until the
deployment's own retention removes them.

The root folder comes from the session: ``spark.kpiflow.outputDir`` if set,
else ``<spark.checkpoint.dir>/kpiflow``, else the SQL warehouse folder. None of
these is a machine-local temporary folder on a cluster.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_KEY = "spark.kpiflow.outputDir"
#: Folder of a family's list of writes, and the name that the folder of each write begins with.
CURRENT, WRITE = "_current", "write"
CURRENT_SCHEMA = f"run_date date, {WRITE} string, written_at long, columns string"
#: Keys that rows are sorted by, in this order, as far as a family has them.
SERIES_KEYS = ("period", "metric", "tenure_band", "game_category", "campaign_id", "device", "date")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Folder that holds the report tables of this deployment."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/kpiflow"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/kpiflow"


def family_path(root: str, family: str) -> str:
    return f"{root.rstrip('/')}/{family}"


def write_family(
    df: DataFrame,
    root: str,
    family: str,
    run_date: dt.date,
    partition_cols: tuple[str, ...] = ("market",),
) -> str:
    """Publish ``df`` as report family ``family`` for ``run_date``."""
    return write_run_dates(df.withColumn("run_date", F.lit(run_date)), root, family, [run_date], partition_cols)


def write_run_dates(df: DataFrame, root: str, family: str, run_dates: list[dt.date], partition_cols: tuple[str, ...] = ("market",)) -> str:
    """Publish ``df``, which has a column ``run_date``, for all of ``run_dates`` at once.

    A run date without rows becomes empty. Rows are sorted within each file by the
    partition keys, then by the other keys, then by date where the family is a series.
    """
    name_current(df.sparkSession, root, family, run_dates, stage_run_dates(df, root, family, partition_cols), df.schema)
    return family_path(root, family)


def stage_run_dates(df: DataFrame, root: str, family: str, partition_cols: tuple[str, ...]) -> str:
    """Write ``df`` to a folder of its own, which no reader opens yet; returns its name."""
    write, partitions = uuid.uuid4().hex, ("run_date", *partition_cols)
    _sorted(df, partitions).write.partitionBy(*partitions).parquet(f"{family_path(root, family)}/{WRITE}={write}")
    return write


def name_current(spark: SparkSession, root: str, family: str, run_dates: list[dt.date], write: str, schema: T.StructType) -> None:
    """Make a staged folder the current one for its run dates."""
    named = spark.createDataFrame([(d, write, time.time_ns(), schema.json()) for d in run_dates], CURRENT_SCHEMA)
    named.coalesce(1).write.mode("append").parquet(f"{family_path(root, family)}/{CURRENT}")


def export_csv(df: DataFrame, root: str, family: str, run_date: dt.date, partition_cols: tuple[str, ...] = ("market",)) -> None:
    """Export ``df`` as CSV files with a header, always in the same folder, for consumers that read files."""
    writer = _sorted(df, partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "static").option("header", True)
    writer.partitionBy(*partition_cols).csv(f"{family_path(root, family)}/run_date={run_date.isoformat()}")


def _sorted(df: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
    keys = [c for c in SERIES_KEYS if c in df.columns and c not in partition_cols]
    return df.repartition(*partition_cols).sortWithinPartitions(*partition_cols, *keys)


def read_family(spark: SparkSession, root: str, family: str, run_date: dt.date | None = None) -> DataFrame:
    """The current rows of a family, of one run date or of all.

    For one run date, only its folder is opened. A run date never written has no
    rows. A folder without a list of writes is read as a plain partitioned table.
    """
    path = family_path(root, family)
    try:
        named = spark.read.schema(CURRENT_SCHEMA).parquet(f"{path}/{CURRENT}")
    except AnalysisException:
        rows = spark.read.parquet(path)
        return rows if run_date is None else rows.where(F.col("run_date") == F.lit(run_date))
    current = named.groupBy("run_date").agg(F.max_by(F.struct(WRITE, "columns"), "written_at").alias("last"), F.max("written_at").alias("written_at"))
    found = {r["run_date"]: r["last"] for r in current.orderBy("written_at").collect()}  # a row for each run date
    schema = T.StructType.fromJson(json.loads(found.get(run_date, list(found.values())[-1])["columns"]))
    if run_date is None:
        folders = [f"{last[WRITE]}/{day}" for day, last in found.items()]
        rows = spark.read.schema(schema.add(WRITE, "string")).option("basePath", path).parquet(path)
        return rows.where(F.concat_ws("/", WRITE, F.col("run_date").cast("string")).isin(folders)).drop(WRITE)
    if run_date in found:
        folder = f"{path}/{WRITE}={found[run_date][WRITE]}"
        try:
            return spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/run_date={run_date}")
        except AnalysisException:  # written without rows, so there is no folder
            pass
    return spark.createDataFrame([], schema)


def materialize(df: DataFrame) -> DataFrame:
    """Store a small aggregated table once and cut its lineage.

    Used for report-sized intermediates (period totals, daily market series,
    change tables) whose size is bounded by dates x markets x segments, not by
    the fact. The reliable checkpoint goes to the cluster's shared checkpoint
    folder, so later stages that read it neither recompute it from the raw scan
    nor lose it with an executor. A session that names none gets one beside
    the report tables.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark) or f"{output_root(spark)}/_checkpoints")
    return df.checkpoint(eager=True)
