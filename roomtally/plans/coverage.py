"""Room coverage: which rooms wrote for which states, room profiles and organizer contacts.

States are the valid codes (``state_codes``) found as the upper-cased first two
characters of campaign names.  Every per-room list is bounded: states by the code
list, organizers by the roster, so no unbounded group is collected.  The gap report
never pairs every room with every state: each room carries its own state set and
the set of all observed states arrives as a scalar subquery, so a room's missing
states are one ``array_except``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.config import ALL_LABEL, DEFAULT_CONFIG, ReportConfig
from roomtally.functions import safe_room_name, state_prefix
from roomtally.operators.joins import broadcast_if_small
from roomtally.plans.cleaning import load_clean_requests
from roomtally.plans.sql import with_clean, with_current
from roomtally.sources.current_table import load_current_requests
from roomtally.sources.roster import organizers
from roomtally.sources.storage import run_dir, write_and_read
from roomtally.sources.tables import load_table


def with_valid_state(rows: DataFrame, state_codes: DataFrame, out: str = "state") -> DataFrame:
    """Add ``out``: the campaign's state prefix when it is a valid code, else null."""
    codes = broadcast_if_small(state_codes.select(F.col("code").alias("_code")).distinct())
    prefixed = rows.withColumn("_prefix", state_prefix("parent_campaign_name"))
    return (
        prefixed.join(codes, prefixed["_prefix"] == codes["_code"], "left")
        .withColumn(out, F.col("_code"))
        .drop("_prefix", "_code")
    )


def coverage_rows(spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current requests outside the dropped rooms with ``room`` and valid ``state``."""
    return all_coverage_rows(spark, data_dir, config).where("reported").drop("reported")


def all_coverage_rows(spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """All current requests with ``room``, valid ``state`` and whether the room is ``reported``."""
    current = load_current_requests(
        spark, data_dir, ["request_id", "org_name", "parent_campaign_name", "addresses_count"]
    )
    flagged = current.withColumn("reported", ~F.col("org_name").isin(list(config.coverage_drop_rooms)))
    rows = flagged.withColumn("room", safe_room_name("org_name"))
    return with_valid_state(rows, load_table(spark, data_dir, "state_codes"))


def organizer_lists(users: DataFrame) -> DataFrame:
    """Per room, the distinct e-mails and non-null names of its organizers (any activity),
    each sorted ascending independently.  Organizers without an organization belong to no room."""
    return (
        organizers(users, active_only=False)
        .where(F.col("room").isNotNull())
        .groupBy("room")
        .agg(
            F.array_sort(F.collect_set("email")).alias("organizer_emails"),
            F.array_sort(F.collect_set("name")).alias("organizer_names"),
        )
    )


def organizer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room with organizers: e-mails and names, each sorted and joined by ', '."""
    lists = organizer_lists(load_table(spark, data_dir, "users"))
    return lists.select(
        "room",
        F.array_join("organizer_emails", ", ").alias("emails"),
        F.array_join("organizer_names", ", ").alias("names"),
    )


def room_states(rows: DataFrame) -> DataFrame:
    """Per room: total addresses, sorted valid states and per-state sums."""
    per_state = rows.groupBy("room", "state").agg(F.sum("addresses_count").alias("addresses"))
    pair = F.struct(F.col("state"), F.col("addresses"))
    return per_state.groupBy("room").agg(
        F.sum("addresses").cast("bigint").alias("addresses"),
        F.array_sort(F.collect_list(F.when(F.col("state").isNotNull(), F.col("state")))).alias("states"),
        F.array_sort(F.collect_list(F.when(F.col("state").isNotNull(), pair))).alias("state_sums"),
    )


def room_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per room with requests: total addresses, its states, per-state sums and its
    organizers' e-mails and names (empty lists when none)."""
    profiles = room_states(coverage_rows(spark, data_dir))
    contacts = organizer_lists(load_table(spark, data_dir, "users"))
    empty = F.array().cast("array<string>")
    return profiles.join(contacts, "room", "left").select(
        "room",
        "addresses",
        "states",
        F.col("state_sums").cast("array<struct<state:string,addresses:bigint>>").alias("state_sums"),
        F.coalesce("organizer_emails", empty).alias("organizer_emails"),
        F.coalesce("organizer_names", empty).alias("organizer_names"),
    )


def coverage_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid state observed in any request, the rooms with requests that never wrote for it, with
    the room's total addresses and organizer contacts ('' when none).

    The per-room, per-state sums are written once (one row per pair, bounded by rooms times
    state codes); the set of observed states and each room's own states both come from that
    written table, so the export scan and the current-row shuffle run once.
    """
    per_state = all_coverage_rows(spark, data_dir).groupBy("room", "state", "reported").agg(
        F.sum("addresses_count").alias("addresses")
    )
    per_state = write_and_read(per_state, run_dir(spark, "coverage"))
    all_states = per_state.where(F.col("state").isNotNull()).agg(F.array_sort(F.collect_set("state"))).scalar()
    rooms = per_state.where("reported").groupBy("room").agg(
        F.sum("addresses").alias("room_addresses"),
        F.collect_set("state").alias("_states"),
    )
    gaps = rooms.select(
        "room", "room_addresses", F.explode(F.array_except(all_states, F.col("_states"))).alias("state")
    )
    contacts = organizer_lists(load_table(spark, data_dir, "users"))
    return gaps.join(contacts, "room", "left").select(
        "state",
        "room",
        F.col("room_addresses").cast("bigint"),
        F.coalesce(F.array_join("organizer_emails", ", "), F.lit("")).alias("organizer_emails"),
        F.coalesce(F.array_join("organizer_names", ", "), F.lit("")).alias("organizer_names"),
    )


def room_state_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and requests per room (state null) and per room and valid state."""
    rows = coverage_rows(spark, data_dir)
    per = rows.groupBy("room", "state").agg(
        F.sum("addresses_count").alias("a"), F.count(F.lit(1)).alias("n")
    )
    agg = per.groupingSets([["room"], ["room", "state"]], "room", "state").agg(
        F.sum("a").cast("bigint").alias("addresses"),
        F.sum("n").cast("bigint").alias("requests"),
        F.grouping("state").alias("_g"),
    )
    return agg.where((F.col("_g") == 1) | F.col("state").isNotNull()).select("room", "state", "addresses", "requests")


def observed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid state codes seen as campaign-name prefixes, with their requests and addresses."""
    current = load_current_requests(
        spark, data_dir, ["request_id", "parent_campaign_name", "addresses_count"]
    )
    rows = with_valid_state(current, load_table(spark, data_dir, "state_codes"))
    return (
        rows.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("addresses_count").cast("bigint").alias("addresses"))
    )


def room_campaign_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses per room and shortened campaign, plus a grand-total row labelled 'All'."""
    clean = load_clean_requests(spark, data_dir, columns=["org_name", "parent_campaign_name", "addresses_count"])
    clean = clean.where(F.col("parent_campaign_name").isNotNull())
    per = clean.groupBy("org_name", "parent_campaign_name").agg(F.sum("addresses_count").alias("_v"))
    agg = per.groupingSets([["org_name", "parent_campaign_name"], []], "org_name", "parent_campaign_name").agg(
        F.sum("_v").cast("bigint").alias("addresses"), F.grouping("org_name").alias("_g")
    )
    total = F.col("_g") == 1
    return agg.select(
        F.when(total, F.lit(ALL_LABEL)).otherwise(F.col("org_name")).alias("org_name"),
        F.when(total, F.lit(ALL_LABEL)).otherwise(F.col("parent_campaign_name")).alias("parent_campaign_name"),
        "addresses",
    )


def room_master_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, its master campaigns with their addresses (ascending) and the room total."""
    clean = load_clean_requests(spark, data_dir, columns=["org_name", "master_campaign", "addresses_count"])
    per = clean.groupBy("org_name", "master_campaign").agg(F.sum("addresses_count").alias("addresses"))
    pair = F.struct(F.col("master_campaign"), F.col("addresses").cast("bigint").alias("addresses"))
    return per.groupBy("org_name").agg(
        F.array_sort(F.collect_list(pair)).alias("masters"),
        F.sum("addresses").cast("bigint").alias("total"),
    )


# DuckDB statements of what these queries return; the tests compare against them.
_COVERAGE_CTES = """
, rows AS (
    SELECT translate(org_name, '/'',', '---') AS room, addresses_count,
           (SELECT code FROM state_codes WHERE code = upper(substr(parent_campaign_name, 1, 2))) AS state
    FROM current_requests WHERE org_name <> 'HQ Training Silo'
)
, org AS (
    SELECT translate(organization, '/'',', '---') AS room,
           list_sort(list_distinct(list(email))) AS emails,
           list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names
    FROM users WHERE role = 'organizer' GROUP BY 1
)"""

ORGANIZER_CONTACTS_SQL = """
SELECT translate(organization, '/'',', '---') AS room,
       array_to_string(list_sort(list_distinct(list(email))), ', ') AS emails,
       array_to_string(list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))), ', ') AS names
FROM users WHERE role = 'organizer' AND organization IS NOT NULL GROUP BY 1"""

COVERAGE_GAP_REPORT_SQL = with_current(
    _COVERAGE_CTES
    + """
, rooms AS (SELECT room, CAST(sum(addresses_count) AS BIGINT) AS room_addresses FROM rows GROUP BY room)
, seen AS (SELECT DISTINCT room, state FROM rows WHERE state IS NOT NULL)
, states AS (
    SELECT DISTINCT code AS state FROM state_codes JOIN current_requests
    ON code = upper(substr(parent_campaign_name, 1, 2))
)
SELECT s.state, r.room, r.room_addresses,
       coalesce(array_to_string(o.emails, ', '), '') AS organizer_emails,
       coalesce(array_to_string(o.names, ', '), '') AS organizer_names
FROM rooms r, states s
LEFT JOIN org o ON o.room = r.room
WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.room = r.room AND x.state = s.state)"""
)

ROOM_STATE_SUMS_SQL = with_current(
    _COVERAGE_CTES
    + """
SELECT room, NULL AS state, CAST(sum(addresses_count) AS BIGINT) AS addresses, CAST(count(*) AS BIGINT) AS requests
FROM rows GROUP BY room
UNION ALL
SELECT room, state, CAST(sum(addresses_count) AS BIGINT), CAST(count(*) AS BIGINT)
FROM rows WHERE state IS NOT NULL GROUP BY room, state"""
)

ROOM_PROFILES_SQL = with_current(
    _COVERAGE_CTES
    + """
, per AS (SELECT room, state, sum(addresses_count) AS addresses FROM rows GROUP BY room, state)
, prof AS (
    SELECT room, CAST(sum(addresses) AS BIGINT) AS addresses,
           list_sort(list(state) FILTER (WHERE state IS NOT NULL)) AS states,
           list_sort(list({'state': state, 'addresses': CAST(addresses AS BIGINT)}) FILTER (WHERE state IS NOT NULL)) AS state_sums
    FROM per GROUP BY room
)
SELECT p.room, p.addresses, p.states, p.state_sums,
       coalesce(o.emails, []) AS organizer_emails, coalesce(o.names, []) AS organizer_names
FROM prof p LEFT JOIN org o ON o.room = p.room"""
)

OBSERVED_STATES_SQL = with_current(
    """
SELECT c.code AS state, CAST(count(*) AS BIGINT) AS requests, CAST(sum(addresses_count) AS BIGINT) AS addresses
FROM current_requests r JOIN state_codes c ON c.code = upper(substr(r.parent_campaign_name, 1, 2))
GROUP BY c.code"""
)

ROOM_CAMPAIGN_SUMS_SQL = with_clean(
    """
SELECT org_name, parent_campaign_name, CAST(sum(addresses_count) AS BIGINT) AS addresses
FROM clean_requests WHERE parent_campaign_name IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'All', 'All', CAST(sum(addresses_count) AS BIGINT) FROM clean_requests WHERE parent_campaign_name IS NOT NULL"""
)

ROOM_MASTER_CAMPAIGNS_SQL = with_clean(
    """
, per AS (SELECT org_name, master_campaign, sum(addresses_count) AS addresses FROM clean_requests GROUP BY 1, 2)
SELECT org_name,
       list_sort(list({'master_campaign': master_campaign, 'addresses': CAST(addresses AS BIGINT)})) AS masters,
       CAST(sum(addresses) AS BIGINT) AS total
FROM per GROUP BY org_name"""
)
