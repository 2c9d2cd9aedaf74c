"""A folder of report CSV files, as scripts and dashboards outside Spark read it.

Each file holds one market of one report family (and one metric, for series)
under a name that tells them: ``<run date>_ai-<family>[_<metric>]_<market>.csv``.
Files are written and read by Spark tasks. Only their names pass through the driver.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.sources.report_files import NUMERIC_COLUMNS, decoded, fields, header_positions, number, report_file_facts

#: Columns of the files in their order, with their headers.
HEADERS = {
    "date": "Date",
    "period": "Period",
    "market": "Market",
    "metric": "METRIC",
    "tenure_band": "FTD_Group",
    "value": "VALUE",
    "target": "Target",
    "previous": "Previous",
    "diff_absolute": "DIFF_ABSOLUTE",
    "diff_percentage": "DIFF_PERCENTAGE",
}
FILE_NAME = r"^\d{4}-\d{2}-\d{2}_ai-([^_]+)_.+\.csv$"
MISSING = "NA"
#: Text in which each byte is one character, so that bytes survive it.
BYTES = "ISO-8859-1"


def write_report_files(rows: DataFrame, folder: str, file_name: Column) -> None:
    """Write ``rows`` to ``folder``, one CSV file with a header for each ``file_name``.

    Has the columns of ``HEADERS`` that ``rows`` has. A file is written by one
    task, since it holds a single market of a report. All files are complete
    before the first gets its name. A name that is taken already is an error.
    """
    spark, staged = rows.sparkSession, f"{folder.rstrip('/')}/_{uuid.uuid4().hex}"
    columns = [c for c in HEADERS if c in rows.columns]
    named = rows.select(file_name.alias("file_name"), *(F.col(c).alias(HEADERS[c]) for c in columns))
    order = [HEADERS[c] for c in columns if c not in NUMERIC_COLUMNS]
    sorted_rows = named.repartition("file_name").sortWithinPartitions("file_name", *order)
    sorted_rows.write.partitionBy("file_name").csv(staged, header=True, nullValue=MISSING, escape='"')
    _name_files(spark, staged, folder)


def _name_files(spark: SparkSession, staged: str, folder: str) -> None:
    """Move each staged file up into ``folder``, under the name that its own folder tells."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.listFiles(path(staged), True)
    while found.hasNext():
        part = found.next().getPath()
        if part.getName().startswith("part-"):
            target = path(folder, unquote(part.getParent().getName().split("=", 1)[1]))
            if files.exists(target) or not files.rename(part, target):
                raise FileExistsError(target.toString())
    files.delete(path(staged), True)  # this call's own staging folder, now without files


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("ignoreCorruptFiles", "true").load(folder)


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all CSV files in ``folder``, as the ``report_lines`` table has them.

    So a folder can also feed the readers of that table. Files that cannot be read have no lines.
    """
    text = F.regexp_replace(F.decode("content", BYTES), r"\r?\n\z", "")
    lines = _files(spark, folder).select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.posexplode(F.split(text, "\r?\n")).alias("line_no", "line"),
    )
    return lines.select("file_path", "modified_at", "line_no", F.encode("line", BYTES).alias("raw"))


def read_report_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, skipped)``: the typed rows of all report files in ``folder``, and the files without any.

    Files are UTF-8, or Latin-1 where they are not valid UTF-8. Columns are found by their header;
    those that a family lacks are null. Labels and numbers stay as written. The reason for
    skipping a file is ``unreadable``, ``empty`` (no line after the header) or ``file name``.
    """
    lines = folder_lines(spark, folder)
    facts = report_file_facts(lines)
    name = F.regexp_extract("file_path", r"([^/]+)$", 1)
    positions = header_positions(facts, {c: (h.lower(),) for c, h in HEADERS.items()})
    data = lines.where((F.col("line_no") > 0) & name.rlike(FILE_NAME)).join(positions, "file_path")
    data = data.withColumn("line", decoded(F.col("raw"), F.col("is_utf8"))).where(F.trim("line") != "")
    text = {c: F.get("fields", F.col(f"pos_{c}") - 1) for c in HEADERS}
    told = {c: F.when(t != MISSING, t) for c, t in text.items()}
    typed = {"date": F.try_to_date(told["date"], "yyyy-MM-dd"), **{c: number(F.trim(told[c])) for c in NUMERIC_COLUMNS}}
    rows = fields(data, "line", "fields").select(
        name.alias("file_name"), F.regexp_extract(name, FILE_NAME, 1).alias("family"), *(typed.get(c, told[c]).alias(c) for c in HEADERS)
    )
    # Spark's list of the folder also names files of no length, which it never opens.
    files = _files(spark, folder)
    names = [unquote(path.rsplit("/", 1)[1]) for path in files.inputFiles()]
    opened = files.select(F.col("path").alias("file_path")).join(facts, "file_path", "left").select(name.alias("file_name"), F.coalesce("data_lines", F.lit(-1)).alias("data_lines"))
    listed = spark.createDataFrame([(n,) for n in names if n.endswith(".csv")], "file_name string").join(opened, "file_name", "left")
    reason = (
        F.when(F.col("data_lines") == -1, "unreadable")
        .when(F.coalesce("data_lines", F.lit(0)) == 0, "empty")
        .when(~F.col("file_name").rlike(FILE_NAME), "file name")
    )
    skipped = listed.select("file_name", reason.alias("reason")).where("reason is not null")
    return rows, skipped
