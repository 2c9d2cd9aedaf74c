"""Report files written by earlier runs, read back as one typed change table.

The files arrive as lines (``file_path, line_no, raw bytes``), line 0 being the
header. Files differ in encoding (UTF-8 or Latin-1), header spelling, column
order and labels, so each file is decoded and aligned on its own header, all
in one distributed plan:

1. per file, find the encoding (UTF-8 when every line is valid UTF-8) and the header;
2. join every data line to its file's facts (an equi-join on the path);
3. locate each canonical column through its header aliases and type it.

Nothing is read file by file on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.functions.numeric import as_double
from kpiflow.sources.sinks import materialize

# Header aliases of each canonical column, matched after trimming and lower-casing.
HEADER_ALIASES = {
    "market": ("market", "country"),
    "metric": ("metric", "kpi"),
    "period": ("period",),
    "value": ("value", "amount", "current", "current_value"),
    "previous": ("previous", "prev", "prior"),
    "target": ("target",),
    "tenure_band": ("tenure_band", "ftd_group"),
    "diff_absolute": ("diff_absolute", "delta", "diff_abs", "difference_absolute"),
    "diff_percentage": (
        "diff_percentage",
        "diff%",
        "diff %",
        "diff_%",
        "diffpct",
        "diffpercent",
        "diff percent",
    ),
}
NUMERIC_COLUMNS = ("value", "previous", "target", "diff_absolute", "diff_percentage")
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# One field of a CSV line after its comma: quoted (with doubled quotes inside) or plain.
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"|[^,]*)'
# File names look like <run date>_<family>-<market>-<n>.csv.
FILE_NAME_PATTERN = r"(\d{4}-\d{2}-\d{2})_(summary-[A-Za-z]+)-(.+)-(\d+)\.csv$"

CONFORMED_COLUMNS = [
    "file_path",
    "line_no",
    "family",
    "run_date",
    "market",
    "period",
    "metric",
    "tenure_band",
    "value",
    "previous",
    "target",
    "diff_absolute",
    "diff_percentage",
]


def canonical_period(c: Column) -> Column:
    """``daily``/``weekly``/``monthly`` read as ``Yesterday``/``7 days``/``30 days``."""
    t = F.trim(c)
    low = F.lower(t)
    return (
        F.when(low == "daily", F.lit("Yesterday"))
        .when(low == "weekly", F.lit("7 days"))
        .when(low == "monthly", F.lit("30 days"))
        .otherwise(t)
    )


def canonical_market(c: Column) -> Column:
    t = F.trim(c)
    return F.when(F.upper(t) == "OTHERS", F.lit("Others")).otherwise(t)


def canonical_metric(c: Column) -> Column:
    t = F.trim(c)
    low = F.lower(t)
    return F.when(low.isin("deposits", "deps"), F.lit("DEPs")).when(low == "stake", F.lit("STAKE")).otherwise(t)


def number(text: Column) -> Column:
    """The number that a text is, else null. A cast alone would also take a type letter, as in ``1d``."""
    return F.when(text.rlike(NUMBER_PATTERN), as_double(text.try_cast("double")))


def _blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


def decoded(raw: Column, is_utf8: Column) -> Column:
    """A line's text, in Latin-1 unless its file is UTF-8, without its end of line."""
    text = F.when(is_utf8, F.decode(raw, "UTF-8")).otherwise(F.decode(raw, "ISO-8859-1"))
    return F.regexp_replace(text, "[\r\n]+$", "")


def report_file_facts(lines: DataFrame) -> DataFrame:
    """A row for each file: whether it is UTF-8, its header line, and how many lines with data it has.

    Found in one pass over the lines and stored, so that parsing the rows and
    listing skipped files don't read the lines again for it.
    """
    has_data = (F.col("line_no") > 0) & (F.trim(decoded(F.col("raw"), F.lit(False))) != "")
    facts = lines.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"),
        F.bool_and(F.is_valid_utf8("raw")).alias("is_utf8"),
        F.max(F.when(F.col("line_no") == 0, F.col("raw"))).alias("header"),
        F.count(F.when(has_data, 1)).alias("data_lines"),
    )
    return materialize(facts.withColumn("header", decoded(F.col("header"), F.col("is_utf8"))))


def file_name_parts(path: Column) -> list[Column]:
    """``run_date``, ``family`` and file ``market`` taken from the file name."""
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    return [
        F.try_to_date(F.regexp_extract(name, FILE_NAME_PATTERN, 1), "yyyy-MM-dd").alias("run_date"),
        F.regexp_extract(name, FILE_NAME_PATTERN, 2).alias("family"),
        canonical_market(F.regexp_extract(name, FILE_NAME_PATTERN, 3)).alias("file_market"),
    ]


def usable_name(path: Column) -> Column:
    """True for file names that tell a run date and family."""
    return file_name_parts(path)[0].isNotNull()


def fields(df: DataFrame, line: str, out: str) -> DataFrame:
    """Add ``out``: the CSV fields of ``line`` as an array of strings.

    A line may have any number of fields.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col(line)), F.lit(FIELD_PATTERN), F.lit(1))
    plain = F.transform(fields, lambda f: F.when(f.startswith('"'), F.replace(F.regexp_extract(f, '(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))).otherwise(f))
    return df.withColumn(out, plain)


def header_positions(files: DataFrame, columns: dict[str, tuple[str, ...]] = HEADER_ALIASES) -> DataFrame:
    """``file_path`` and ``pos_<column>``: 1-based field of each canonical column, null if absent.

    Computed once per file from its header line, so data lines only index
    into their fields.
    """
    headers = fields(files.where("header is not null"), "header", "_h").select(
        "file_path", "is_utf8", F.transform("_h", lambda h: F.lower(F.trim(h))).alias("header")
    )
    cols = []
    for col, aliases in columns.items():
        pos = F.coalesce(*[F.when(F.array_position("header", a) > 0, F.array_position("header", a)) for a in aliases])
        cols.append(pos.cast("int").alias(f"pos_{col}"))
    return headers.select("file_path", "is_utf8", *cols)


def conform_report_files(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """One typed row per data line of every non-empty report file.

    Files whose name doesn't tell a run date and family are left to
    :func:`skipped_report_files`. ``files`` may bring their :func:`report_file_facts`.
    """
    positions = header_positions(files if files is not None else report_file_facts(lines))
    data = lines.where((F.col("line_no") > 0) & usable_name(F.col("file_path"))).join(positions, "file_path")
    data = data.withColumn("line", decoded(F.col("raw"), F.col("is_utf8"))).where(F.trim("line") != "")
    j = fields(data, "line", "fields")
    picked = {col: F.get("fields", F.col(f"pos_{col}") - 1) for col in HEADER_ALIASES}
    out = j.select("file_path", "line_no", "modified_at", *file_name_parts(F.col("file_path")), *[v.alias(k) for k, v in picked.items()])
    return out.select(
        "file_path",
        F.col("line_no").cast("int"),
        "family",
        "run_date",
        F.coalesce(canonical_market(_blank_to_null(F.col("market"))), F.col("file_market")).alias("market"),
        F.coalesce(canonical_period(_blank_to_null(F.col("period"))), F.lit("Yesterday")).alias("period"),
        canonical_metric(_blank_to_null(F.col("metric"))).alias("metric"),
        _blank_to_null(F.col("tenure_band")).alias("tenure_band"),
        *[number(F.trim(c)).alias(c) for c in NUMERIC_COLUMNS],
        "modified_at",
        "file_market",
    )


def skipped_report_files(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Files that yield no rows, with the reason: ``empty``, ``header only`` or ``file name``."""
    per_file = files if files is not None else report_file_facts(lines)
    reason = F.when(F.coalesce(F.trim("header"), F.lit("")) == "", F.lit("empty")).when(F.col("data_lines") == 0, F.lit("header only")).otherwise(F.lit("file name"))
    return per_file.where((F.col("data_lines") == 0) | ~usable_name(F.col("file_path"))).select("file_path", reason.alias("reason"))


def latest_report_snapshot(lines: DataFrame, run_date: dt.date | None = None, files: DataFrame | None = None) -> DataFrame:
    """Rows of the newest file per family and file-name market.

    Newest means the greatest run date (up to ``run_date`` when given), then
    the latest modification time, then the greatest path. Older snapshots and
    re-runs are dropped as whole files, before their rows are parsed.
    """
    files = files if files is not None else report_file_facts(lines)
    usable = files.where((F.col("data_lines") > 0) & F.col("header").isNotNull() & usable_name(F.col("file_path")))
    named = usable.select("file_path", "modified_at", *file_name_parts(F.col("file_path")))
    if run_date is not None:
        named = named.where(F.col("run_date") <= F.lit(run_date))
    newest = named.groupBy("family", "file_market").agg(F.max(F.struct("run_date", "modified_at", "file_path")).alias("n"))
    return conform_report_files(lines.join(newest.select(F.col("n.file_path").alias("file_path")), "file_path", "left_semi"), files)


# Families that the report jobs store as files, as their file names spell them.
STORED_FAMILIES = ("summary-differences", "summary-groups", "summary-targets")


def report_file_lineage(lines: DataFrame) -> DataFrame:
    """Per stored file: taken as the latest of its run date, family and market, superseded, or skipped.

    Skipped are files whose name doesn't tell these three and files without a
    line after the header. ``in_snapshot`` marks the taken file of the newest
    run date of each family and market, which later reports read.
    """
    files = lines.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"), F.bool_or(F.col("line_no") > 0).alias("has_rows")
    )
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    pattern = rf"^(\d{{4}}-\d{{2}}-\d{{2}})_({'|'.join(STORED_FAMILIES)})-(.+)-(\d+)\.csv$"
    run_date = F.try_to_date(F.regexp_extract(name, pattern, 1), "yyyy-MM-dd")
    told = files.withColumn("run_date", run_date).select(
        "file_path",
        "run_date",
        F.when(F.col("run_date").isNotNull(), F.regexp_extract(name, pattern, 2)).alias("family"),
        F.when(F.col("run_date").isNotNull(), canonical_market(F.regexp_extract(name, pattern, 3))).alias("market"),
        "modified_at",
        (F.col("run_date").isNotNull() & F.col("has_rows")).alias("usable"),
    )
    newest = F.max(F.when(F.col("usable"), F.struct("modified_at", "file_path")))
    group = Window.partitionBy("run_date", "family", "market")
    latest_date = F.max(F.when(F.col("usable"), F.col("run_date"))).over(Window.partitionBy("family", "market"))
    marked = told.where("usable").select("*", newest.over(group)["file_path"].alias("taken"), latest_date.alias("latest_date"))
    skipped = told.where("not usable").select("*", F.lit(None).cast("string").alias("taken"), F.lit(None).cast("date").alias("latest_date"))
    is_taken = F.col("file_path") == F.col("taken")
    return marked.unionByName(skipped).select(
        "file_path",
        "run_date",
        "family",
        "market",
        "modified_at",
        F.when(~F.col("usable"), F.lit("skipped")).when(is_taken, F.lit("taken")).otherwise(F.lit("superseded")).alias("status"),
        F.when(~is_taken, F.col("taken")).alias("superseded_by"),
        F.coalesce(is_taken & (F.col("run_date") == F.col("latest_date")), F.lit(False)).alias("in_snapshot"),
    )
