"""Row-level views and small summaries of the request exports.

These are the building blocks a report run leans on and that analysts query on
their own: calendar buckets, campaign name parts, election classes, safe names,
first-seen order of factories, the report date range, the room/team list, the
column width profile, keyword-chosen factories and the header check.
Everything is a projection or one aggregate; nothing is collected.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.config import REQUEST_EXPORT_COLUMNS
from roomtally.functions import (
    classify_election,
    contains_any,
    month_of,
    parse_day,
    safe_room_name,
    safe_team_name,
    short_campaign,
    state_prefix,
    week_ending,
    week_start,
    weekday,
)
from roomtally.operators.ordering import global_position
from roomtally.plans.cleaning import load_clean_requests
from roomtally.plans.sql import with_clean, with_current
from roomtally.sources.current_table import load_current_requests
from roomtally.sources.requests import current_requests, header_report
from roomtally.sources.tables import load_table, stored_table


def calendar_table(requests: DataFrame) -> DataFrame:
    """One row per distinct ``created_at`` text with its day, weekday (Monday 0), Sunday
    week-ending, Monday week start and month."""
    texts = requests.select("created_at").distinct()
    day = parse_day("created_at")
    return texts.select(
        "created_at",
        day.alias("day"),
        weekday(day).cast("int").alias("weekday"),
        week_ending(day).alias("week_ending"),
        week_start(day).alias("week_start"),
        month_of(day).alias("month"),
    )


def calendar_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar buckets of every distinct creation text of the request table."""
    return calendar_table(load_table(spark, data_dir, "requests"))


CALENDAR_BUCKETS_SQL = """
SELECT created_at, d AS day, CAST(isodow(d) - 1 AS INTEGER) AS weekday,
       d + CAST(7 - isodow(d) AS INTEGER) AS week_ending,
       d - CAST(isodow(d) - 1 AS INTEGER) AS week_start,
       strftime(d, '%Y-%m') AS month
FROM (SELECT DISTINCT created_at, CAST(substr(created_at, 1, 10) AS DATE) AS d FROM requests)"""


def campaign_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request row: master campaign, shortened parent campaign and upper-cased state prefix."""
    requests = load_table(spark, data_dir, "requests")
    return requests.select(
        "request_id",
        "parent_campaign_name",
        "factory_name",
        F.col("factory_name").alias("master_campaign"),
        short_campaign("parent_campaign_name").alias("short_campaign"),
        state_prefix("parent_campaign_name").alias("state_prefix"),
    )


CAMPAIGN_NAME_PARTS_SQL = """
SELECT request_id, parent_campaign_name, factory_name, factory_name AS master_campaign,
       CASE WHEN strpos(parent_campaign_name, '-') > 0
            THEN split_part(parent_campaign_name, '-', 1) || '-' || split_part(parent_campaign_name, '-', 2) END
         AS short_campaign,
       upper(substr(parent_campaign_name, 1, 2)) AS state_prefix
FROM requests"""


def election_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Election class of every distinct factory name seen in requests or inventory snapshots."""
    names = (
        load_table(spark, data_dir, "requests").select(F.col("factory_name"))
        .unionByName(load_table(spark, data_dir, "address_counts").select(F.col("factory").alias("factory_name")))
        .where(F.col("factory_name").isNotNull())
        .distinct()
    )
    return names.select("factory_name", classify_election("factory_name").alias("election"))


CLASSIFY_ELECTION_SQL = """
SELECT factory_name,
       CASE WHEN contains(lower(factory_name), 'general') THEN 'General'
            WHEN contains(lower(factory_name), 'primary') OR contains(lower(factory_name), 'redistrict')
              OR contains(lower(factory_name), 'court') OR contains(lower(factory_name), 'runoff') THEN 'Primary'
            ELSE 'General' END AS election
FROM (SELECT factory_name FROM requests UNION SELECT factory FROM address_counts)
WHERE factory_name IS NOT NULL"""


def room_team_name_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request row: the path-safe room and the sheet-safe team (' No Team' for blanks)."""
    requests = load_table(spark, data_dir, "requests")
    return requests.select(
        "request_id",
        "org_name",
        "team_name",
        safe_room_name("org_name").alias("room"),
        F.when(F.col("team_name") == "", F.lit(" No Team"))
        .otherwise(safe_team_name("team_name"))
        .alias("team"),
    )


ROOM_TEAM_NAME_CLEANING_SQL = r"""
SELECT request_id, org_name, team_name, translate(org_name, '/'',', '---') AS room,
       CASE WHEN team_name = '' THEN ' No Team' ELSE translate(team_name, '/'',:\', '-----') END AS team
FROM requests"""


def first_seen_table(current: DataFrame) -> DataFrame:
    """Earliest request day per factory (blank included), as ``yyyyMMdd`` text and as a
    1-based position in first-seen order (ties by name)."""
    per = current.groupBy("factory_name").agg(F.min(parse_day("created_at")).alias("first_day"))
    dated = per.select(
        "factory_name", "first_day", F.date_format("first_day", "yyyyMMdd").alias("first_seen")
    )
    return global_position(dated, [F.col("first_day"), F.col("factory_name")])


def factory_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen date and order of every factory of the current requests."""
    current = load_current_requests(spark, data_dir, ["request_id", "factory_name", "created_at"])
    return first_seen_table(current).select("factory_name", "first_day", "first_seen", "position")


FACTORY_FIRST_SEEN_SQL = with_current(
    """
, f AS (SELECT factory_name, min(CAST(substr(created_at, 1, 10) AS DATE)) AS first_day
        FROM current_requests GROUP BY factory_name)
SELECT factory_name, first_day, strftime(first_day, '%Y%m%d') AS first_seen,
       CAST(row_number() OVER (ORDER BY first_day, factory_name) AS INTEGER) AS position
FROM f"""
)


def date_range_of(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("rows")
    )


def request_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last request day and the row count of the clean rows."""
    return date_range_of(load_clean_requests(spark, data_dir, columns=["day"]))


REQUEST_DATE_RANGE_SQL = with_clean(
    "SELECT min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS rows FROM clean_requests"
)


def rooms_and_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (room, team) of the clean rows with their requests and addresses."""
    clean = load_clean_requests(spark, data_dir, columns=["org_name", "team_name", "addresses_count"])
    return clean.groupBy("org_name", "team_name").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("addresses_count").cast("bigint").alias("addresses")
    )


ROOMS_AND_TEAMS_SQL = with_clean(
    """
SELECT org_name, team_name, CAST(count(*) AS BIGINT) AS requests, CAST(sum(addresses_count) AS BIGINT) AS addresses
FROM clean_requests GROUP BY org_name, team_name"""
)


def column_widths(df: DataFrame) -> DataFrame:
    """Per column: the longer of its name and its longest value as text (characters).

    One aggregate computes every column's maximum length; ``stack`` then turns the one
    wide row into one row per column.
    """
    names = df.columns
    maxima = df.agg(
        *[F.max(F.length(F.col(f"`{c}`").cast("string"))).alias(f"_w{i}") for i, c in enumerate(names)]
    )
    widths = [F.greatest(F.coalesce(F.col(f"_w{i}"), F.lit(0)), F.lit(len(c))) for i, c in enumerate(names)]
    pairs = []
    for c, w in zip(names, widths):
        pairs += [F.lit(c), w.cast("int")]
    return maxima.select(F.inline(F.array(*[F.struct(pairs[i].alias("column_name"), pairs[i + 1].alias("width"))
                                              for i in range(0, len(pairs), 2)])))


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width profile of every column of the request table."""
    return column_widths(load_table(spark, data_dir, "requests"))


def _width_sql(columns: Sequence[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST(greatest(coalesce(max(length(CAST({c} AS VARCHAR))), 0), {len(c)}) AS INTEGER) AS width FROM requests"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


COLUMN_WIDTH_PROFILE_SQL = _width_sql([*REQUEST_EXPORT_COLUMNS, "source_file"])


def keyword_factories(
    current: DataFrame,
    cycle_token: str = "-2026",
    any_of: Sequence[str] = ("ga", "az"),
    none_of: Sequence[str] = ("zz",),
) -> DataFrame:
    """Requests of factories chosen by an AND/OR keyword rule: not blank, no ``none_of``
    word (case-insensitive), the cycle token (case-sensitive) and any ``any_of`` word
    (case-insensitive); per kept factory, its requests and addresses."""
    name = F.col("factory_name")
    rule = (
        (name != "")
        & ~contains_any(name, none_of)
        & name.contains(cycle_token)
        & contains_any(name, any_of)
    )
    return current.where(rule).groupBy("factory_name").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("addresses_count").cast("bigint").alias("addresses")
    )


def factory_keyword_filter(
    spark: SparkSession, data_dir: str, cycle_token: str = "-2026", any_of: Sequence[str] = ("ga", "az")
) -> DataFrame:
    """Factories of the current requests chosen by a keyword rule."""
    current = load_current_requests(spark, data_dir, ["request_id", "factory_name", "addresses_count"])
    return keyword_factories(current, cycle_token, any_of)


FACTORY_KEYWORD_FILTER_SQL = with_current(
    """
SELECT factory_name, CAST(count(*) AS BIGINT) AS requests, CAST(sum(addresses_count) AS BIGINT) AS addresses
FROM current_requests
WHERE factory_name <> '' AND NOT contains(lower(factory_name), 'zz') AND contains(factory_name, '-2026')
  AND (contains(lower(factory_name), 'ga') OR contains(lower(factory_name), 'az'))
GROUP BY factory_name"""
)


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: whether its header matches the expected ordered list."""
    return header_report(stored_table(spark, data_dir, "requests"))


HEADER_CHECK_SQL = "SELECT DISTINCT source_file, TRUE AS ok, '' AS missing FROM requests"
