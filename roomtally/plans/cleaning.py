"""The enriched request rows every request report reads.

``clean_requests`` takes current requests (one row per request id), drops silo,
archived and training rooms and off-cycle factories, makes room and team names
path-safe and adds the calendar buckets, the campaign parts and the election.
All of it is row-local: one narrow projection and filter that Catalyst fuses into
the scan stage, so the only shuffle of a report is its own aggregate.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.config import DEFAULT_CONFIG, REQUEST_EXPORT_COLUMNS, ReportConfig
from roomtally.functions import (
    classify_election,
    contains_any,
    default_label,
    master_campaign,
    month_of,
    parse_day,
    safe_room_name,
    safe_team_name,
    short_campaign,
    week_ending,
)
from roomtally.sources.current_table import load_current_requests
from roomtally.plans.sql import CURRENT_REQUESTS_CTE, with_clean, with_ctes

# Columns of the enriched rows, in order.
CLEAN_COLUMNS = (
    "request_id",
    "day",
    "week_ending",
    "month",
    "writer_name",
    "writer_email",
    "addresses_count",
    "org_name",
    "team_name",
    "factory_name",
    "master_campaign",
    "parent_campaign_name",
    "election",
)

# Export columns each clean column is derived from.
_SOURCES = {
    "request_id": ("request_id",),
    "day": ("created_at",),
    "week_ending": ("created_at",),
    "month": ("created_at",),
    "writer_name": ("writer_name",),
    "writer_email": ("writer_email",),
    "addresses_count": ("addresses_count",),
    "org_name": ("org_name",),
    "team_name": ("team_name",),
    "factory_name": ("factory_name",),
    "master_campaign": ("factory_name",),
    "parent_campaign_name": ("parent_campaign_name",),
    "election": ("factory_name",),
}
# Export columns the row filter reads.
_FILTER_INPUT = ("org_name", "factory_name")


def export_columns_for(columns: Sequence[str]) -> list[str]:
    """Export columns needed to clean and filter rows into ``columns``, in file order."""
    needed = set(_FILTER_INPUT) | {"request_id"}
    for c in columns:
        needed |= set(_SOURCES[c])
    return [c for c in REQUEST_EXPORT_COLUMNS if c in needed]


def keep_request(config: ReportConfig = DEFAULT_CONFIG):
    """Predicate on raw export columns: not a silo room, on-cycle factory, no excluded keyword."""
    factory = F.lower(F.col("factory_name"))
    return (
        ~F.col("org_name").isin(list(config.silo_rooms))
        & factory.contains(config.cycle_token.lower())
        & ~contains_any("factory_name", config.factory_exclude)
        & ~contains_any("org_name", config.room_exclude)
    )


def clean_requests(
    current: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    columns: Sequence[str] = CLEAN_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Filter and enrich current requests (see the module docstring) into ``columns``; further columns
    named in ``keep`` stay as they are."""
    day = parse_day("created_at")
    derived = {
        "request_id": F.col("request_id"),
        "day": day,
        "week_ending": week_ending(day),
        "month": month_of(day),
        "writer_name": F.col("writer_name"),
        "writer_email": F.col("writer_email"),
        "addresses_count": F.col("addresses_count"),
        "org_name": safe_room_name("org_name"),
        "team_name": default_label(safe_team_name("team_name")),
        "factory_name": F.col("factory_name"),
        "master_campaign": F.col("factory_name"),
        "parent_campaign_name": short_campaign("parent_campaign_name"),
        "election": classify_election("factory_name", config),
    }
    return current.where(keep_request(config)).select(*[derived[c].alias(c) for c in columns], *keep)


def legacy_clean_requests(current: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The older reader: blank fields are null, so a request without a factory takes the
    campaign's first two characters as master campaign and keeps its full campaign name.
    Only the silo rooms are dropped."""
    blank_null = [
        F.nullif(F.col(c), F.lit("")).alias(c) if dict(current.dtypes)[c] == "string" else F.col(c)
        for c in current.columns
    ]
    rows = current.select(*blank_null).where(
        F.col("org_name").isNull() | ~F.col("org_name").isin(list(config.silo_rooms))
    )
    day = parse_day("created_at")
    campaign = F.col("parent_campaign_name")
    return (
        rows.select(
            "request_id",
            day.alias("day"),
            "writer_name",
            "addresses_count",
            safe_room_name("org_name").alias("org_name"),
            default_label(safe_room_name("team_name")).alias("team_name"),
            "factory_name",
            master_campaign("factory_name", campaign).alias("master_campaign"),
            F.when(F.col("factory_name").isNull(), campaign)
            .otherwise(short_campaign(campaign))
            .alias("parent_campaign_name"),
        )
        .withColumn("week_ending", week_ending("day"))
        .withColumn("month", month_of("day"))
        .select(
            "request_id", "day", "week_ending", "month", "writer_name", "addresses_count", "org_name",
            "team_name", "factory_name", "master_campaign", "parent_campaign_name",
        )
    )


def load_clean_requests(
    spark: SparkSession,
    data_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    columns: Sequence[str] = CLEAN_COLUMNS,
    current_dir: str | None = None,
) -> DataFrame:
    """Current, filtered, enriched requests of the ``requests`` table in ``data_dir``.

    Only the export columns behind ``columns`` travel through the current-row shuffle, so a
    report that needs three columns does not move writer names and e-mails across the cluster.
    With ``current_dir`` (a table kept by the export merge or the streaming ingest) the
    current rows are read from there and no shuffle is needed at all.
    """
    current = load_current_requests(spark, data_dir, export_columns_for(columns), current_dir)
    return clean_requests(current, config, columns)


# Export columns the older reader reads.
LEGACY_INPUT = (
    "request_id", "parent_campaign_name", "created_at", "writer_name", "addresses_count", "org_name",
    "team_name", "factory_name",
)


def request_cleaning(spark: SparkSession, data_dir: str, cycle_token: str = "-2026") -> DataFrame:
    """The enriched rows every request report reads, for a campaign cycle."""
    return load_clean_requests(spark, data_dir, DEFAULT_CONFIG.with_(cycle_token=cycle_token))


def legacy_request_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older reader's rows of the current requests."""
    current = load_current_requests(spark, data_dir, LEGACY_INPUT)
    return legacy_clean_requests(current)


# DuckDB statement of the enriched rows.
REQUEST_CLEANING_SQL = with_clean("SELECT * FROM clean_requests")

# DuckDB statement of the older reader's rows.
LEGACY_REQUEST_CLEANING_SQL = with_ctes(
    CURRENT_REQUESTS_CTE,
    body=r"""
, blanks AS (
    SELECT request_id, created_at, writer_name, addresses_count,
           nullif(org_name, '') AS org_name, nullif(team_name, '') AS team_name,
           nullif(factory_name, '') AS factory_name, nullif(parent_campaign_name, '') AS parent_campaign_name
    FROM current_requests
)
SELECT request_id,
       CAST(substr(created_at, 1, 10) AS DATE) AS day,
       CAST(substr(created_at, 1, 10) AS DATE) + CAST(7 - isodow(CAST(substr(created_at, 1, 10) AS DATE)) AS INTEGER) AS week_ending,
       strftime(CAST(substr(created_at, 1, 10) AS DATE), '%Y-%m') AS month,
       nullif(writer_name, '') AS writer_name, addresses_count,
       translate(org_name, '/'',', '---') AS org_name,
       coalesce(translate(team_name, '/'',', '---'), ' No Team') AS team_name,
       factory_name,
       coalesce(factory_name, substr(parent_campaign_name, 1, 2)) AS master_campaign,
       CASE WHEN factory_name IS NULL THEN parent_campaign_name
            WHEN strpos(parent_campaign_name, '-') > 0
            THEN split_part(parent_campaign_name, '-', 1) || '-' || split_part(parent_campaign_name, '-', 2)
       END AS parent_campaign_name
FROM blanks
WHERE org_name IS NULL OR org_name NOT IN ('HQ Test Silo', 'HQ Training Silo', 'HQ Sample Silo')
""",
)
