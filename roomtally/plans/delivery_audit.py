"""Which rooms a report run missed: no report, a report never stored, or one that reaches nobody."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.plans.cleaning import load_clean_requests
from roomtally.plans.routing import MANIFEST_CTE, delivery_plan
from roomtally.plans.sql import with_clean
from roomtally.sources.tables import load_table

# The folder of a run's files, with its date.
RUN_FOLDER = r"(?:^|/)(requests-(\d{4}-\d{2}-\d{2})-[WM])/[^/]*$"


def with_run_folder(files: DataFrame) -> DataFrame:
    """``files`` that lie in a run's folder, with ``run_folder``."""
    return files.withColumn("run_folder", F.regexp_extract("path", RUN_FOLDER, 1)).where("run_folder != ''")


def expected_reports(clean: DataFrame, listing: DataFrame) -> DataFrame:
    """``run_folder`` and ``room`` for each room that had requests before the run's date.

    The runs (two or so a week) are one short array, so rooms and runs meet without a join.
    """
    runs = with_run_folder(listing).select(
        F.sort_array(F.collect_set(F.struct("run_folder", F.to_date(F.regexp_extract("path", RUN_FOLDER, 2)).alias("day"))))
    )
    rooms = clean.groupBy(F.col("org_name").alias("room")).agg(F.min("day").alias("first_day"))
    each = rooms.select("room", "first_day", F.explode(runs.scalar()).alias("run"))
    return each.where("first_day < run.day").select("run.run_folder", "room")


def audit_deliveries(clean: DataFrame, listing: DataFrame, links: DataFrame, users: DataFrame, recipients: DataFrame) -> DataFrame:
    """A row per run and room that is expected or has a file: whether it is expected, has a file, has
    all its files stored, and how many addresses the delivery plan has for them."""
    planned = with_run_folder(delivery_plan(listing, users, recipients).where(~F.col("is_admin")))
    stored = links.select("path").distinct().withColumn("linked", F.lit(True))
    files = planned.join(stored, "path", "left").groupBy("run_folder", "room").agg(
        F.every(F.col("linked").isNotNull()).alias("stored"), F.count_distinct("email").alias("recipients")
    )
    expected = expected_reports(clean, listing).withColumn("expected", F.lit(True))
    return expected.join(files, ["run_folder", "room"], "full").select(
        "run_folder",
        "room",
        F.to_date(F.substring("run_folder", len("requests-") + 1, 10)).alias("run_date"),
        F.col("expected").isNotNull().alias("expected"),
        F.col("stored").isNotNull().alias("has_file"),
        F.coalesce("stored", F.lit(False)).alias("stored"),
        F.coalesce("recipients", F.lit(0)).cast("bigint").alias("recipients"),
    )


def report_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of every run in the report listing."""
    tables = (load_table(spark, data_dir, t) for t in ("report_files", "report_links", "users", "recipients"))
    return audit_deliveries(load_clean_requests(spark, data_dir, columns=["org_name", "day"]), *tables)


REPORT_DELIVERY_AUDIT_SQL = with_clean(
    r"""
SELECT run_folder, room, CAST(substr(run_folder, 10, 10) AS DATE) AS run_date, bool_or(expected) AS expected,
       bool_or(path IS NOT NULL) AS has_file,
       bool_and(path IS NULL OR path IN (SELECT path FROM report_links)) AND bool_or(path IS NOT NULL) AS stored,
       count(DISTINCT email) AS recipients
FROM (
    SELECT run_folder, org_name AS room, TRUE AS expected, NULL AS path, NULL AS email
    FROM (SELECT org_name, min(day) AS first_day FROM clean_requests GROUP BY 1), runs
    WHERE first_day < CAST(substr(run_folder, 10, 10) AS DATE)
    UNION ALL
    SELECT regexp_extract(m.path, '(requests-[0-9-]{10}-[WM])/[^/]*$', 1), m.room, FALSE, m.path, o.email
    FROM manifest m LEFT JOIN orgs o ON o.room = m.room WHERE NOT m.is_admin)
WHERE run_folder <> '' GROUP BY 1, 2""",
    MANIFEST_CTE,
    "runs AS (SELECT DISTINCT regexp_extract(path, '(requests-[0-9-]{10}-[WM])/[^/]*$', 1) AS run_folder FROM report_files WHERE path LIKE '%/requests-%/%')",
)
