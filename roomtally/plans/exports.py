"""Merging weekly request exports into the current-requests table.

A run validates the exports (header names and order; every ``created_at`` an ISO
date or date-time, else the whole file is rejected), reduces them to one row per
request id with the newest export winning, and upserts that into the written
current table.  Re-running with the same files, in any order, leaves the table
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.functions import parse_day
from roomtally.sources.current_table import CURRENT_COLUMNS, upsert
from roomtally.sources.requests import check_headers, valid_exports, with_export_date
from roomtally.sources.storage import run_dir
from roomtally.sources.tables import load_table
from roomtally.plans.sql import CURRENT_REQUESTS_CTE, with_ctes


def export_rows(exports: DataFrame) -> DataFrame:
    """Checked export rows with their ``export_date``, in the current table's columns.

    Repeats are left in: the upsert keeps the newest row per request id in the same
    aggregate that merges the previous version, so a merge costs one shuffle.
    """
    check_headers(exports.columns)
    return with_export_date(valid_exports(exports)).select(*CURRENT_COLUMNS)


def merge_exports(exports: DataFrame, table_dir: str) -> DataFrame:
    """Upsert the exports into the current table at ``table_dir``; returns the new version."""
    return upsert(export_rows(exports), table_dir)


def request_export_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every export file of the request table into a current table (a fresh one unless
    ``table_dir`` names an existing table)."""
    target = table_dir or run_dir(spark, "current_requests")
    return merge_exports(load_table(spark, data_dir, "requests"), target)


REQUEST_EXPORT_MERGE_SQL = with_ctes(
    CURRENT_REQUESTS_CTE,
    body="""
SELECT request_id, parent_campaign_id, parent_campaign_name, created_at, writer_name, writer_email,
       addresses_count, org_name, org_id, team_name, factory_name, factory_id, export_date
FROM current_requests""",
)


def export_changes(exports: DataFrame) -> DataFrame:
    """Per export file, its lines by what they changed: new requests, corrected address counts
    and mere repeats, with the net change in addresses.

    A line is compared with the same request's line in the closest earlier file.  Copies inside
    a file are dropped before lines meet by request, so a window holds one line for each file.
    """
    lines = (
        with_export_date(valid_exports(exports))
        .select("source_file", "export_date", "request_id", "addresses_count", "created_at")
        .dropDuplicates(["source_file", "request_id"])
    )
    history = Window.partitionBy("request_id").orderBy("export_date", "source_file")
    compared = lines.select(
        "*",
        F.lag("export_date").over(history).isNull().alias("new"),
        F.lag("addresses_count").over(history).alias("before"),
    )
    same = F.col("addresses_count").eqNullSafe(F.col("before"))
    change = F.coalesce("addresses_count", F.lit(0)) - F.when(F.col("new"), 0).otherwise(F.coalesce("before", F.lit(0)))
    return compared.groupBy("source_file", "export_date").agg(
        F.count("*").alias("lines"),
        F.count_if("new").alias("new_requests"),
        F.count_if(~F.col("new") & ~same).alias("corrected"),
        F.count_if(~F.col("new") & same).alias("repeated"),
        F.sum(change).cast("bigint").alias("address_change"),
        F.min(F.when(F.col("new"), parse_day("created_at"))).alias("oldest_new_day"),
    )


def export_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each weekly export changed."""
    return export_changes(load_table(spark, data_dir, "requests"))


EXPORT_CHANGE_AUDIT_SQL = with_ctes(
    CURRENT_REQUESTS_CTE,
    body=r"""
, lines AS (
    SELECT DISTINCT source_file, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS export_date,
           request_id, addresses_count, CAST(substr(created_at, 1, 10) AS DATE) AS day
    FROM requests)
, compared AS (
    SELECT *, lag(addresses_count) OVER (PARTITION BY request_id ORDER BY export_date) AS before FROM lines)
SELECT source_file, export_date, count(*) AS lines, count(*) FILTER (before IS NULL) AS new_requests,
       count(*) FILTER (before <> addresses_count) AS corrected, count(*) FILTER (before = addresses_count) AS repeated,
       CAST(sum(addresses_count - coalesce(before, 0)) AS BIGINT) AS address_change,
       min(day) FILTER (before IS NULL) AS oldest_new_day
FROM compared GROUP BY source_file, export_date""",
)


def stream_result(table: DataFrame) -> DataFrame:
    """The columns the streaming ingest publishes."""
    return table.select("request_id", "addresses_count", "org_name", "factory_name", F.col("export_date"))


REQUEST_EXPORT_STREAM_SQL = with_ctes(
    CURRENT_REQUESTS_CTE,
    body="SELECT request_id, addresses_count, org_name, factory_name, export_date FROM current_requests",
)
