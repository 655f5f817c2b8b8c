"""Room totals that are brought up to date by each new export instead of being computed anew.

An export adds requests and corrects earlier ones.  What it changes is written as signed rows, the new
line's figures minus those of the line it replaces, with the keys that the room reports group by.
They are summed when read, since hardly two lines share all keys.  Totals are the sum of all changes,
so every cross-tab of the room reports comes from them, and so do the totals as they stood after any
earlier export.  Older exports are never read again: the lines that a new one replaces come from the
merged table, from the buckets it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.config import DEFAULT_CONFIG, ReportConfig
from roomtally.functions import normalize_period
from roomtally.plans.cleaning import clean_requests, export_columns_for
from roomtally.plans.exports import export_rows
from roomtally.plans.periods import with_period
from roomtally.sources.current_table import BUCKET_IDS, rows_of_requests, upsert
from roomtally.sources.storage import own_folder, run_dir, write_and_read
from roomtally.sources.tables import load_table
from roomtally.sources.versions import commit, committed_version, part_paths, read_manifest, with_parts, write_parts

# Keys of the totals; all tables of a room's report group by some of them.
TOTAL_KEYS = (
    "org_name", "team_name", "writer_name", "election", "master_campaign", "parent_campaign_name", "week_ending", "month",
)
# Of the addresses that an export adds, ``new_addresses`` are in requests that no earlier export had.
_CHANGES = (
    "export_date date, " + ", ".join(f"{k} {'date' if k == 'week_ending' else 'string'}" for k in TOTAL_KEYS)
    + ", addresses_count bigint, requests_count bigint, new_addresses bigint"
)


def signed_lines(lines: DataFrame, before: DataFrame) -> DataFrame:
    """What the export ``lines`` add (``sign`` 1) and take away (-1), each with the date of its export.

    ``before`` holds the merged rows of the same requests.  A request's lines follow each other by
    export date; one that is older than its merged row changes nothing.  Only the columns behind the
    totals are carried, and all lines of a request meet in one shuffle.
    """
    columns = export_columns_for((*TOTAL_KEYS, "addresses_count"))
    both_sides = (side.select(*columns, "export_date", F.lit(fresh).alias("fresh")) for side, fresh in ((lines, True), (before, False)))
    every = reduce(DataFrame.unionByName, both_sides).repartition("request_id").dropDuplicates(["request_id", "export_date", "fresh"])
    request = Window.partitionBy("request_id")
    merged_on = F.max(F.when(~F.col("fresh"), F.col("export_date"))).over(request)
    row = F.struct(*columns)
    replaced = F.lag(row).over(request.orderBy("export_date", "fresh"))
    steps = every.select("export_date", "fresh", merged_on.alias("merged_on"), row.alias("row"), replaced.alias("replaced"))
    news = steps.where("fresh and (merged_on is null or export_date > merged_on)")
    first = F.col("replaced").isNull()
    both = F.array(F.struct(F.lit(1).alias("sign"), F.col("row"), first.alias("first")), F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("row"), F.lit(False).alias("first")))
    return news.select("export_date", F.inline(both)).where("row is not null").select("export_date", "sign", "first", "row.*")


def add_exports(exports: DataFrame, state_dir: str, config: ReportConfig = DEFAULT_CONFIG, bucket_ids: int = BUCKET_IDS) -> None:
    """Bring the totals and the merged table below ``state_dir`` up to date with new export rows.

    A call that stops halfway can be repeated: the changes are committed before the merge that they
    were computed against, and a repeated call finds them done.
    """
    spark = exports.sparkSession
    totals, current = f"{state_dir.rstrip('/')}/totals", f"{state_dir.rstrip('/')}/current"
    version = committed_version(spark, current) + 1
    lines = export_rows(exports)
    if committed_version(spark, totals) < version:
        signed = signed_lines(lines, rows_of_requests(spark, current, lines))
        clean = clean_requests(signed, config, (*TOTAL_KEYS, "addresses_count"), keep=("export_date", "sign", "first"))
        changes = clean.select(
            "export_date",
            *TOTAL_KEYS,
            (F.col("sign") * F.col("addresses_count")).alias("addresses_count"),
            F.col("sign").cast("bigint").alias("requests_count"),
            F.when(F.col("first"), F.col("addresses_count")).otherwise(0).alias("new_addresses"),
        )
        # A part for each month of exports.
        month = (F.year("export_date") * 12 + F.month("export_date")).alias("bucket")
        parts = write_parts(changes.select("*", month), totals, gather=False)
        commit(spark, totals, version, with_parts(read_manifest(spark, totals, version - 1)["parts"], parts))
    upsert(lines, current, version=version, bucket_ids=bucket_ids)


def read_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """All changes so far, by ``export_date`` and the keys of the totals."""
    totals = f"{state_dir.rstrip('/')}/totals"
    parts = read_manifest(spark, totals, committed_version(spark, totals))["parts"]
    return spark.read.schema(_CHANGES).parquet(*part_paths(totals, parts)) if parts else spark.createDataFrame([], _CHANGES)


def read_totals(spark: SparkSession, state_dir: str, as_of: str | None = None) -> DataFrame:
    """The totals, now or after the exports up to the day ``as_of``: what ``outputs.room_tables`` builds every
    room's tables from."""
    changes = read_changes(spark, state_dir)
    if as_of:
        changes = changes.where(F.col("export_date") <= F.lit(as_of).cast("date"))
    sums = changes.groupBy(*TOTAL_KEYS).agg(*(F.sum(c).alias(c) for c in ("addresses_count", "requests_count")))
    return sums.where("requests_count > 0")


def restatements(changes: DataFrame, by: str = "W") -> DataFrame:
    """Per export, room and period whose addresses it changed: the old and new figure, and how much of the
    difference is in new requests and how much in changed ones.  A figure without requests is null."""
    normalize_period(by)
    steps = with_period(changes, by).groupBy("org_name", "period", "export_date").agg(
        *(F.sum(c).alias(c) for c in ("addresses_count", "requests_count", "new_addresses"))
    )
    report = Window.partitionBy("org_name", "period").orderBy("export_date")  # a row for each export
    figure = F.when(F.sum("requests_count").over(report) > 0, F.sum("addresses_count").over(report))
    compared = steps.withColumn("new_addresses_sum", figure)
    compared = compared.withColumn("old_addresses", F.lag("new_addresses_sum").over(report))
    old, new = F.col("old_addresses"), F.col("new_addresses_sum")
    change = F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))
    return compared.where(~old.eqNullSafe(new)).select(
        "export_date", "org_name", "period", "old_addresses", new.alias("new_addresses"),
        F.col("new_addresses").alias("from_new"), (change - F.col("new_addresses")).alias("from_changed"),
    )


def report_restatements(spark: SparkSession, data_dir: str, by: str = "W", state_dir: str | None = None) -> DataFrame:
    """Which figures of the room report each export changed, and why.

    The exports in ``data_dir`` are added to the totals at ``state_dir`` (new ones by default).
    """
    state = state_dir or run_dir(spark, "running_totals")
    add_exports(load_table(spark, data_dir, "requests"), state)
    return write_and_read(restatements(read_changes(spark, state), by), own_folder(run_dir(spark, "restatements")))
