"""Notices planned once, however often a run is repeated or resumed.

The ledger holds every notice ever planned.  A call plans the notices that are due and not in it, and
adds them in one step: a call that stops before that has planned nothing and is simply repeated.
Nothing is sent here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.plans.routing import DEFAULT_MESSAGES, LINK_BASE, MANIFEST_CTE, delivery_plan, render_notices
from roomtally.sources.storage import run_dir
from roomtally.sources.tables import load_table
from roomtally.sources.versions import commit, committed_version, part_paths, read_manifest, with_parts, write_parts

_LEDGER = "path string, email string, planned_in int, subject string, link string"


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """All notices planned so far, each with the number of the call that planned it."""
    parts = read_manifest(spark, ledger_dir, committed_version(spark, ledger_dir))["parts"]
    if not parts:
        return spark.createDataFrame([], _LEDGER)
    return spark.read.schema(_LEDGER).parquet(*part_paths(ledger_dir, parts))


def plan_new_notices(due: DataFrame, ledger_dir: str) -> DataFrame:
    """Add the notices in ``due`` (path, email, subject, link) that the ledger lacks, and return them.

    A notice is one path and one address, as exact text; rows that repeat them are the same notice.
    """
    spark = due.sparkSession
    call = committed_version(spark, ledger_dir) + 1
    known = read_ledger(spark, ledger_dir).select("path", "email")
    new = due.dropDuplicates(["path", "email"]).join(known, ["path", "email"], "left_anti")
    rows = new.select("path", "email", F.lit(call).alias("planned_in"), "subject", "link")
    parts = write_parts(rows.withColumn("bucket", F.lit(0)), ledger_dir)
    commit(spark, ledger_dir, call, with_parts(read_manifest(spark, ledger_dir, call - 1)["parts"], parts))
    return read_ledger(spark, ledger_dir).where(F.col("planned_in") == call)


def due_notices(report_files: DataFrame, links: DataFrame, users: DataFrame, recipients: DataFrame) -> DataFrame:
    """The notices of all stored reports in a listing."""
    notices = render_notices(delivery_plan(report_files, users, recipients), links)
    return notices.where("notify").select("path", "email", "subject", "link")


def notice_ledger(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """The ledger after a call for each report folder, in order, and one more over all files.

    Each call sees the files of its own folder and of those before it.
    """
    ledger = ledger_dir or run_dir(spark, "notice_ledger")
    files, links, users, recipients = (load_table(spark, data_dir, t) for t in ("report_files", "report_links", "users", "recipients"))
    folder = F.regexp_extract("path", "(?s)^(.*)/", 1)
    runs = [r[0] for r in files.select(folder).distinct().collect()]  # one for each report run
    for last in [*sorted(runs), max(runs, default="")]:
        plan_new_notices(due_notices(files.where(folder <= last), links, users, recipients), ledger)
    return read_ledger(spark, ledger)


# DuckDB statement of the ledger after all calls.
NOTICE_LEDGER_SQL = "WITH " + MANIFEST_CTE.strip() + f"""
, planned AS (
    SELECT m.*, o.email FROM manifest m JOIN orgs o ON o.room = m.room WHERE NOT m.is_admin
    UNION ALL SELECT m.*, c.email FROM manifest m, core c WHERE m.is_admin),
calls AS (
    SELECT folder, row_number() OVER (ORDER BY folder) AS call
    FROM (SELECT DISTINCT regexp_extract(path, '^(.*)/', 1) AS folder FROM report_files))
SELECT DISTINCT p.path, p.email, CAST(call AS INTEGER) AS planned_in,
       CASE cadence WHEN 'monthly' THEN '{DEFAULT_MESSAGES['monthly'][1]}' ELSE '{DEFAULT_MESSAGES['weekly'][1]}' END
           || CASE WHEN is_admin THEN '' ELSE ' — ' || room END AS subject,
       '{LINK_BASE}' || file_id AS link
FROM planned p JOIN report_links l ON l.path = p.path JOIN calls ON folder = regexp_extract(p.path, '^(.*)/', 1)
WHERE p.email IS NOT NULL"""
