"""Trend tables for organisers: week-over-week room activity, how widely each campaign
is written for, and how fast inventory is handed out between snapshots.

All three aggregate first and only then apply a window, so every window partition
is small (a room's weeks, a campaign's snapshots), whatever the size of the room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.functions import share
from roomtally.plans.cleaning import load_clean_requests
from roomtally.plans.sql import with_clean
from roomtally.sources.inventory import with_as_of
from roomtally.sources.tables import load_table


def weekly_trend(clean: DataFrame) -> DataFrame:
    """Per room and observed Sunday week: addresses, requests, the room's addresses in the
    calendar week before (0 when it had none) and the change."""
    weekly = clean.groupBy("org_name", "week_ending").agg(
        F.sum("addresses_count").alias("addresses"), F.count(F.lit(1)).alias("requests")
    )
    day_number = F.unix_date("week_ending")
    week_before = Window.partitionBy("org_name").orderBy(day_number).rangeBetween(-7, -7)
    previous = F.coalesce(F.sum("addresses").over(week_before), F.lit(0))
    return weekly.select(
        "org_name",
        "week_ending",
        F.col("addresses").cast("bigint"),
        "requests",
        previous.cast("bigint").alias("previous_week_addresses"),
        (F.col("addresses") - previous).cast("bigint").alias("change"),
    )


def room_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week addresses of every room, from the clean rows."""
    clean = load_clean_requests(spark, data_dir, columns=["org_name", "week_ending", "addresses_count"])
    return weekly_trend(clean)


ROOM_WEEKLY_TREND_SQL = with_clean(
    """
, w AS (SELECT org_name, week_ending, sum(addresses_count) AS addresses, count(*) AS requests
        FROM clean_requests GROUP BY 1, 2)
SELECT a.org_name, a.week_ending, CAST(a.addresses AS BIGINT) AS addresses, CAST(a.requests AS BIGINT) AS requests,
       CAST(coalesce(b.addresses, 0) AS BIGINT) AS previous_week_addresses,
       CAST(a.addresses - coalesce(b.addresses, 0) AS BIGINT) AS change
FROM w a LEFT JOIN w b ON b.org_name = a.org_name AND b.week_ending = a.week_ending - 7"""
)


CAMPAIGN_KEYS = ["election", "master_campaign", "parent_campaign_name"]


def room_reach(clean: DataFrame) -> DataFrame:
    """Per shortened parent campaign: rooms and distinct writer e-mails that requested from
    it, requests and addresses, and the room with the most addresses (ties by name) with
    its share of the campaign's addresses."""
    rows = clean.where(F.col("parent_campaign_name").isNotNull())
    # One aggregate down to campaign, room and writer feeds both the room and the writer
    # counts, so the clean rows are read once and its shuffle is reused by both branches.
    per_writer = rows.groupBy(*CAMPAIGN_KEYS, "org_name", "writer_email").agg(
        F.sum("addresses_count").alias("addresses"),
        F.count(F.lit(1)).alias("requests"),
    )
    per_room = per_writer.groupBy(*CAMPAIGN_KEYS, "org_name").agg(
        F.sum("addresses").alias("addresses"), F.sum("requests").alias("requests")
    )
    top = F.min(F.struct((-F.col("addresses")).alias("neg"), F.col("org_name").alias("room"), F.col("addresses").alias("a")))
    campaigns = per_room.groupBy(*CAMPAIGN_KEYS).agg(
        F.count(F.lit(1)).alias("rooms"),
        F.sum("requests").alias("requests"),
        F.sum("addresses").alias("addresses"),
        top.alias("_top"),
    )
    writers = per_writer.groupBy(*CAMPAIGN_KEYS).agg(F.count_distinct("writer_email").alias("writers"))
    return campaigns.join(writers, CAMPAIGN_KEYS).select(
        *CAMPAIGN_KEYS,
        F.col("rooms").cast("bigint"),
        F.col("writers").cast("bigint"),
        F.col("requests").cast("bigint"),
        F.col("addresses").cast("bigint"),
        F.col("_top.room").alias("top_room"),
        share(F.col("_top.a"), F.col("addresses")).alias("top_room_share"),
    )


def campaign_room_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rooms and writers each parent campaign reaches, and its leading room."""
    clean = load_clean_requests(
        spark, data_dir, columns=[*CAMPAIGN_KEYS, "org_name", "writer_email", "addresses_count"]
    )
    return room_reach(clean)


CAMPAIGN_ROOM_REACH_SQL = with_clean(
    """
, rows AS (SELECT * FROM clean_requests WHERE parent_campaign_name IS NOT NULL)
, per_room AS (SELECT election, master_campaign, parent_campaign_name, org_name,
                      sum(addresses_count) AS addresses, count(*) AS requests
               FROM rows GROUP BY 1, 2, 3, 4)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY election, master_campaign, parent_campaign_name
                                          ORDER BY addresses DESC, org_name) AS rn FROM per_room)
, camp AS (SELECT election, master_campaign, parent_campaign_name, count(*) AS rooms,
                  sum(requests) AS requests, sum(addresses) AS addresses
           FROM per_room GROUP BY 1, 2, 3)
, wr AS (SELECT election, master_campaign, parent_campaign_name, count(DISTINCT writer_email) AS writers
         FROM rows GROUP BY 1, 2, 3)
SELECT c.election, c.master_campaign, c.parent_campaign_name, CAST(c.rooms AS BIGINT) AS rooms,
       CAST(w.writers AS BIGINT) AS writers, CAST(c.requests AS BIGINT) AS requests,
       CAST(c.addresses AS BIGINT) AS addresses, r.org_name AS top_room,
       round_even((CAST(r.addresses AS DOUBLE) / nullif(c.addresses, 0)) * 100, 1) AS top_room_share
FROM camp c
JOIN wr w USING (election, master_campaign, parent_campaign_name)
JOIN ranked r ON r.rn = 1 AND r.election = c.election AND r.master_campaign = c.master_campaign
             AND r.parent_campaign_name = c.parent_campaign_name"""
)


def burn_rate(snapshots: DataFrame) -> DataFrame:
    """Per campaign and snapshot: addresses newly assigned to rooms and to writers since the
    campaign's previous snapshot, and the days between them (null for its first snapshot).
    Exact copies inside a snapshot count once."""
    rows = with_as_of(snapshots).select(
        "parent_campaign_id", "as_of", "name", "total_addresses", "assigned_to_orgs", "assigned_to_writers"
    ).distinct()
    before = Window.partitionBy("parent_campaign_id").orderBy("as_of")

    def lag(c):
        return F.lag(c).over(before)

    return rows.select(
        "parent_campaign_id",
        "as_of",
        "name",
        "total_addresses",
        "assigned_to_orgs",
        "assigned_to_writers",
        F.date_diff("as_of", lag("as_of")).alias("days"),
        (F.col("assigned_to_orgs") - lag("assigned_to_orgs")).alias("new_to_rooms"),
        (F.col("assigned_to_writers") - lag("assigned_to_writers")).alias("new_to_writers"),
    )


def inventory_burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many addresses each campaign handed out between consecutive snapshots."""
    return burn_rate(load_table(spark, data_dir, "address_counts"))


INVENTORY_BURN_RATE_SQL = r"""
WITH rows AS (
    SELECT DISTINCT parent_campaign_id, CAST(substr(regexp_replace(source_file, '\.csv$', ''), -10, 10) AS DATE) AS as_of,
           name, total_addresses, assigned_to_orgs, assigned_to_writers
    FROM address_counts
)
SELECT parent_campaign_id, as_of, name, total_addresses, assigned_to_orgs, assigned_to_writers,
       CAST(as_of - lag(as_of) OVER w AS INTEGER) AS days,
       assigned_to_orgs - lag(assigned_to_orgs) OVER w AS new_to_rooms,
       assigned_to_writers - lag(assigned_to_writers) OVER w AS new_to_writers
FROM rows WINDOW w AS (PARTITION BY parent_campaign_id ORDER BY as_of)"""
