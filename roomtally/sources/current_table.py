"""The current-requests table: one row per request id, merged from exports as they come.

Rows are kept in buckets of neighbouring request ids.  Ids grow with time, so a new export brings
mostly new requests and touches few of the older buckets.  A merge writes the export's rows as a new
part of each bucket it touches and reads nothing else.  A reader takes the newest row of each request in
the buckets with several parts; the others need no shuffle.  A bucket with too many parts is folded
into one by the merge that touches it.

The newest row per request wins, whatever the order: files may arrive in any order or twice and the
table comes out the same.  ``sources.versions`` keeps the parts and the versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomtally.config import REQUEST_EXPORT_COLUMNS
from roomtally.sources.requests import current_requests
from roomtally.sources.storage import remove_own
from roomtally.sources.tables import TABLE_SCHEMAS, load_table
from roomtally.sources.versions import (
    MAX_PARTS,
    Parts,
    commit,
    committed_version,
    part_paths,
    read_manifest,
    with_parts,
    write_parts,
)

# Columns of the current table: the key, the other export columns and the winning export's date.
CURRENT_COLUMNS = ("request_id", *[c for c in REQUEST_EXPORT_COLUMNS if c != "request_id"], "export_date")

# Session setting that names a merged table for all request reports to read.
CURRENT_TABLE_SETTING = "spark.roomtally.currentRequests"

# Request ids in a bucket, unless a table's first merge sets another number.
BUCKET_IDS = 1 << 22


def _stored_rows(spark: SparkSession, table_dir: str, parts: Parts) -> DataFrame:
    """All rows in ``parts``, older ones of a request included."""
    declared = T.StructType.fromDDL(TABLE_SCHEMAS["requests"] + ", export_date date")
    schema = T.StructType([declared[c] for c in CURRENT_COLUMNS])
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*part_paths(table_dir, parts))


def _newest_of(spark: SparkSession, table_dir: str, parts: Parts, columns: Sequence[str]) -> DataFrame:
    """One row per request in ``parts``; only buckets with several parts are shuffled."""
    carried = [c for c in columns if c not in ("request_id", "export_date")]
    single = {bucket: folders for bucket, folders in parts.items() if len(folders) == 1}
    several = {bucket: folders for bucket, folders in parts.items() if len(folders) > 1}
    rows = _stored_rows(spark, table_dir, single).select("request_id", *carried, "export_date")
    if several:
        rows = rows.unionByName(current_requests(_stored_rows(spark, table_dir, several), carried))
    return rows


def read_current(spark: SparkSession, table_dir: str, columns: Sequence[str] = CURRENT_COLUMNS) -> DataFrame:
    """The newest version of the table: ``request_id``, the other ``columns`` and ``export_date``.

    It is an error if nothing was ever merged.
    """
    version = committed_version(spark, table_dir)
    if not version:
        raise ValueError(f"no committed version in {table_dir}")
    return _newest_of(spark, table_dir, read_manifest(spark, table_dir, version)["parts"], columns)


def rows_of_requests(spark: SparkSession, table_dir: str, ids: DataFrame) -> DataFrame:
    """The current rows of the requests in ``ids`` (``request_id``); only their buckets are read."""
    manifest = read_manifest(spark, table_dir, committed_version(spark, table_dir))
    if not manifest["parts"]:
        return _stored_rows(spark, table_dir, {})
    touched = {r[0] for r in ids.select(bucket_of(manifest["bucket_ids"])).distinct().collect()}
    parts = {bucket: folders for bucket, folders in manifest["parts"].items() if bucket in touched}
    return latest_rows(_stored_rows(spark, table_dir, parts).join(ids.select("request_id").distinct(), "request_id", "left_semi"))


def bucket_of(bucket_ids: int) -> Column:
    """The bucket of a request; those without an id share one."""
    return F.coalesce(F.floor(F.col("request_id") / bucket_ids), F.lit(-1)).alias("bucket")


def load_current_requests(
    spark: SparkSession, data_dir: str, columns: Sequence[str], current_dir: str | None = None
) -> DataFrame:
    """One row per request id with ``columns`` and the export date.

    They come from the merged table at ``current_dir``, or at the folder that the session names in
    ``spark.roomtally.currentRequests``, without a shuffle.  With neither, they are chosen from all
    export rows in ``data_dir``.
    """
    merged = current_dir or spark.conf.get(CURRENT_TABLE_SETTING, None)
    if not merged:
        return current_requests(load_table(spark, data_dir, "requests"), columns)
    carried = [c for c in columns if c not in ("request_id", "export_date")]
    return read_current(spark, merged, carried)


def _merged_parts(rows: DataFrame, table_dir: str, bucket_ids: int) -> Parts:
    """Write the newest of ``rows`` for each request id as new parts.

    Rows are dealt by ranges of ids, so one shuffle brings both the copies of a request and the
    requests of a bucket together.
    """
    newest = latest_rows(rows.select(*CURRENT_COLUMNS).repartitionByRange("request_id"))
    return write_parts(newest.withColumn("bucket", bucket_of(bucket_ids)), table_dir, gather=False)


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per request id: the greatest (export date, row) value, so the newest export
    wins and equal dates (exact copies) resolve the same way in every run."""
    others = [c for c in CURRENT_COLUMNS if c not in ("request_id", "export_date")]
    best = F.max(F.struct("export_date", *others)).alias("_row")
    return rows.groupBy("request_id").agg(best).select("request_id", "_row.*").select(*CURRENT_COLUMNS)


def upsert(
    incoming: DataFrame, table_dir: str, version: int | None = None, bucket_ids: int = BUCKET_IDS, **facts
) -> DataFrame:
    """Merge ``incoming`` rows into the table and commit a new version.

    ``incoming`` holds export rows with their ``export_date`` (repeats allowed).  ``version`` is the one
    to write (default: the next).  A version that is already committed is not written again, so
    replaying a step is harmless; one that would leave a gap is an error.  ``facts`` are kept with the
    version.  Returns the newest version.  Its parts stay stored while the next ones are merged, see
    ``sources.versions.KEPT_VERSIONS``.
    """
    spark = incoming.sparkSession
    newest = committed_version(spark, table_dir)
    version = newest + 1 if version is None else version
    if version > newest + 1:
        raise ValueError(f"version {version - 1} of {table_dir} is not committed")
    if version == newest + 1:
        before = read_manifest(spark, table_dir, newest)
        bucket_ids = before.get("bucket_ids", bucket_ids)
        added = _merged_parts(incoming, table_dir, bucket_ids)
        parts = with_parts(before["parts"], added)
        crowded = {bucket: parts[bucket] for bucket in added if len(parts[bucket]) > MAX_PARTS}
        if crowded:
            parts |= _merged_parts(_stored_rows(spark, table_dir, crowded), table_dir, bucket_ids)
        commit(spark, table_dir, version, parts, bucket_ids=bucket_ids, **facts)
        for path in part_paths(table_dir, {bucket: added[bucket] for bucket in crowded}):
            remove_own(spark, path)  # folded already, so no version names them
    return read_current(spark, table_dir).select(*CURRENT_COLUMNS)
