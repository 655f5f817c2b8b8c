"""Request exports: header checks, file validation and the current-requests table.

An export is one CSV file ``all-parent-campaigns-requests-YYYY-MM-DD.csv``; the
stacked table holds its lines with the file name in ``source_file``.  A request id
reappears in later exports; the *current* row of a request is the one from the
export with the latest file date.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomtally.config import REQUEST_EXPORT_COLUMNS
from roomtally.operators.joins import BROADCAST_ROW_LIMIT
from roomtally.functions.text import file_date
from roomtally.sources.storage import read_start

# Types of the export columns after reading (created_at stays text until parsed).
REQUEST_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("parent_campaign_id", T.LongType()),
        T.StructField("parent_campaign_name", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("writer_name", T.StringType()),
        T.StructField("writer_email", T.StringType()),
        T.StructField("addresses_count", T.LongType()),
        T.StructField("org_name", T.StringType()),
        T.StructField("org_id", T.LongType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("factory_name", T.StringType()),
        T.StructField("factory_id", T.LongType()),
    ]
)

# ISO date, optionally followed by a time of day (seconds may be missing) with or without a zone.
ISO_DATE_TEXT = (
    r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?)?$"
)


def missing_columns(names: Sequence[str], expected: Sequence[str] = REQUEST_EXPORT_COLUMNS) -> list[str]:
    """Expected names not matched in position, after trimming and lower-casing."""
    got = [n.strip().lower() for n in names]
    return [e for i, e in enumerate(expected) if i >= len(got) or got[i] != e]


def check_headers(names: Sequence[str], expected: Sequence[str] = REQUEST_EXPORT_COLUMNS) -> None:
    """Raise ``ValueError`` when the leading names differ from the expected ordered list."""
    missing = missing_columns(names, expected)
    if missing:
        raise ValueError(f"export header does not match; missing or misplaced: {', '.join(missing)}")


def header_report(requests: DataFrame, expected: Sequence[str] = REQUEST_EXPORT_COLUMNS) -> DataFrame:
    """One row per export file: whether its header matches and which names are missing.

    A stacked table shares one header, so the check result is the same for every file.
    """
    missing = missing_columns(requests.columns, expected)
    return (
        requests.select("source_file")
        .distinct()
        .select(
            "source_file",
            F.lit(not missing).alias("ok"),
            F.lit(", ".join(missing)).alias("missing"),
        )
    )


def export_name(path: str) -> Column:
    """The export that a CSV file belongs to: the file itself, or the folder ``<name>.csv`` of its parts.

    It is worked out for every row, so there is no regular expression: one would try each place in the path.
    """
    folder = F.substring_index(F.substring_index(F.substring_index(path, "/", -2), "/", 1), "=", -1)
    return F.when(folder.like("_%.csv"), folder).otherwise(F.substring_index(path, "/", -1))


def csv_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """All files at and below ``paths``, as Spark lists them; no content is read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return [r["path"] for r in listed.select("path").orderBy("path").collect()]


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the first line of a CSV file, trimmed and without quotes; only that line is read."""
    names = read_start(spark, path, "\n").lstrip("\ufeff").split(",")
    return [n.strip().strip('"').strip() for n in names]


def csv_header_report(spark: SparkSession, paths: Sequence[str], expected: Sequence[str] = REQUEST_EXPORT_COLUMNS) -> DataFrame:
    """One row per CSV file: its path, whether its leading column names match ``expected`` in order
    (trimmed, in any case) and the expected names that do not."""
    missing = misplaced_headers(spark, csv_files(spark, paths), expected)
    rows = [(path, not names, ", ".join(names)) for path, names in missing.items()]
    return spark.createDataFrame(rows, "file_path string, ok boolean, missing string")


def misplaced_headers(
    spark: SparkSession, files: Sequence[str], expected: Sequence[str] = REQUEST_EXPORT_COLUMNS
) -> dict[str, list[str]]:
    """For each CSV file, the expected column names that its header lacks or has elsewhere."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        return dict(zip(files, pool.map(lambda f: missing_columns(csv_header(spark, f), expected), files)))


# How exports are written: quotes inside quoted text are doubled.
_CSV_OPTIONS = {"escape": '"'}


def _text_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Lines of text files with their ``file``, the start of the ``block`` a task reads, their order in it
    (``line``), and whether their number of quotes is ``odd``."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(list(files)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (quotes % 2).alias("odd"),
    )


def files_with_broken_lines(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """The files in which a quoted text may run over several lines."""
    found = _text_lines(spark, files).where("odd = 1").select("file").distinct().collect()
    return [unquote(r["file"]) for r in found]


def csv_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """``file`` and ``record`` for every CSV record but the headers, where quoted text may hold line breaks.

    A line break ends a record only after an even number of quotes.  Each block of a file is counted
    by itself, and the earlier blocks' quotes are carried forward, so one large file is read by many
    tasks.  Only records over several lines are gathered from their lines.
    """
    lines = _text_lines(spark, files)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"))
    carried = blocks.select("file", "block", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("carried"))

    in_block = Window.partitionBy("file", "block").orderBy("line")
    before = F.coalesce(F.sum("odd").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = lines.join(carried, ["file", "block"]).withColumn("begins", (F.col("carried") + before) % 2 == 0)
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    numbered = placed.withColumn("number", F.count_if("begins").over(so_far))
    whole = numbered.where("begins and odd = 0").select("file", "block", "number", F.col("value").alias("record"))

    # A block may begin inside a record: the last one that began in an earlier block.
    counts = numbered.groupBy("file", "block").agg(F.max("number").alias("n"))
    last = F.last(F.when(F.col("n") > 0, F.struct("block", F.col("n").alias("number"))), ignorenulls=True)
    open_records = counts.select("file", "block", last.over(earlier).alias("open"))
    own = F.when(F.col("number") > 0, F.struct("block", "number")).otherwise(F.col("open"))
    pieces = numbered.where("not begins or odd = 1").join(open_records, ["file", "block"]).withColumn("own", own)
    in_order = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = pieces.groupBy("file", "own").agg(F.array_join(F.transform(in_order, lambda x: x["value"]), "\n").alias("record"))
    records = whole.unionByName(joined.select("file", "own.block", "own.number", "record"))
    no_header = (F.col("block") > 0) | (F.col("number") > 1)
    return records.where(no_header).select("file", F.regexp_replace("record", "\r$", "").alias("record")).where("record != ''")


def read_export_csv(spark: SparkSession, paths: str | Iterable[str], bad_header: str = "raise") -> DataFrame:
    """Scan export CSV files, checking every file's header before any row is used.

    A file whose header does not match fails the scan (``bad_header='raise'``) or is left
    out whole (``'drop'``).  Quoted text may hold line breaks, and a number that does not parse
    fails the job.  Blank fields stay ``''`` as in the export; ``source_file`` is
    the export's file name.  A large file is read by many tasks.
    """
    if bad_header not in ("raise", "drop"):
        raise ValueError(f"bad_header must be 'raise' or 'drop', got {bad_header!r}")
    missing = misplaced_headers(spark, csv_files(spark, [paths] if isinstance(paths, str) else list(paths)))
    bad = [f"{path}: {', '.join(names)}" for path, names in missing.items() if names]
    if bad and bad_header == "raise":
        raise ValueError(f"export header does not match; missing or misplaced: {'; '.join(bad[:5])}")
    return read_checked_csv(spark, [path for path, names in missing.items() if not names])


def read_checked_csv(spark: SparkSession, files: Sequence[str], malformed: str | None = None) -> DataFrame:
    """The rows of export files whose headers were found to match.

    A row that does not parse fails the job or, with a column named by ``malformed``, has its text there.
    """
    schema, options = REQUEST_EXPORT_SCHEMA, {**_CSV_OPTIONS, "mode": "FAILFAST"}
    if malformed:
        schema = T.StructType([*schema.fields, T.StructField(malformed, T.StringType())])
        options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": malformed}
    if not files:
        return spark.createDataFrame([], schema).withColumn("source_file", F.lit(""))
    broken = set(files_with_broken_lines(spark, files))
    plain = [f for f in files if f not in broken]
    frames = []
    if plain:
        table = spark.read.options(header=True, enforceSchema=True, **options).schema(schema).csv(plain)
        frames.append(table.select("*", export_name("_metadata.file_path").alias("source_file")))
    if broken:
        fields = F.from_csv("record", schema.toDDL(), {**options, "multiLine": "true"})
        table = csv_records(spark, sorted(broken)).select("file", fields.alias("row"))
        frames.append(table.select("row.*", export_name("file").alias("source_file")))
    texts = {f.name for f in REQUEST_EXPORT_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    return reduce(DataFrame.unionByName, frames).select(
        *(F.coalesce(c, F.lit("")).alias(c) if c in texts else c for c in schema.names), "source_file"
    )


def with_export_date(requests: DataFrame) -> DataFrame:
    return requests.withColumn("export_date", file_date("source_file"))


def is_iso_date(text: str) -> Column:
    """Whether a text column holds an ISO date or date-time."""
    real_day = F.substring(text, 1, 10).try_cast("date").isNotNull()  # not 30 February
    return F.coalesce(F.col(text).rlike(ISO_DATE_TEXT) & real_day, F.lit(False))


def files_with_bad_dates(requests: DataFrame) -> DataFrame:
    """``source_file`` of the exports that hold a ``created_at`` which is no ISO date or date-time."""
    return requests.where(~is_iso_date("created_at")).select("source_file").distinct()


def valid_exports(requests: DataFrame) -> DataFrame:
    """Rows of export files whose every ``created_at`` is ISO date or date-time text.

    A file with one bad value is dropped whole, so no report mixes half a file.  The bad
    files are found first (a scan of two columns); with none, the rows pass untouched, a
    short list is broadcast to the anti-join, so the request rows are never shuffled by
    file (an export may hold a large share of them), and only a list beyond the broadcast
    limit is joined by shuffling.
    """
    bad_files = files_with_bad_dates(requests)
    found = bad_files.limit(BROADCAST_ROW_LIMIT + 1).count()
    if found == 0:
        return requests
    side = F.broadcast(bad_files) if found <= BROADCAST_ROW_LIMIT else bad_files
    return requests.join(side, "source_file", "left_anti")


def current_requests(requests: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per request id: the row of the valid export with the latest file date.

    Rows repeated inside one export are exact copies, so any one stands for them.
    ``columns`` limits the carried columns to what a report needs; the winning row
    does not depend on it.  A single shuffle on ``request_id``: each map task sends on one row
    for a request, so copies of one (however many) cannot pile up in one reducer.  Numbers and
    dates are aggregated by hash.  With texts, an aggregate would have to sort and to copy the
    texts of every row that it compares, so the rows are ranked as they are, which takes less time.

    A request that only has rows without an export date keeps its id and nothing else.
    """
    dated = requests if "export_date" in requests.columns else with_export_date(valid_exports(requests))
    if columns is None:
        columns = [c for c in REQUEST_EXPORT_COLUMNS if c != "request_id"] + ["source_file"]
    carried = [c for c in columns if c not in ("request_id", "export_date")]
    if all(isinstance(dated.schema[c].dataType, (T.NumericType, T.DateType)) for c in carried):
        newest = (F.max_by(c, "export_date").alias(c) for c in carried)
        return dated.groupBy("request_id").agg(*newest, F.max("export_date").alias("export_date"))
    newest_first = Window.partitionBy("request_id").orderBy(F.desc("export_date"))
    ranked = dated.select("request_id", *carried, "export_date", F.row_number().over(newest_first).alias("_rank"))
    known = F.col("export_date").isNotNull()
    return ranked.where("_rank = 1").select("request_id", *(F.when(known, F.col(c)).alias(c) for c in carried), "export_date")
