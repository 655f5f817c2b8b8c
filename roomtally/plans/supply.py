"""How long each campaign's remaining addresses last at the recent pace of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions import parse_day
from roomtally.plans.sql import with_current
from roomtally.sources.current_table import load_current_requests
from roomtally.sources.inventory import pick_snapshot
from roomtally.sources.tables import load_table

# Days of requests that tell the pace: four weeks.
PACE_DAYS = 28


def supply_outlook(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Per open campaign of one dated snapshot: addresses that remain, those requested in the four
    weeks up to its date, and the weeks that the rest lasts (null without requests).

    Requests are summed by campaign before they meet the snapshot, so a much-used campaign is one row.
    """
    as_of = snapshot.select(F.max("as_of")).scalar()
    day = parse_day("created_at")
    recent = current.where((day <= as_of) & (day > F.date_sub(as_of, PACE_DAYS)))
    pace = recent.groupBy("parent_campaign_id").agg(F.sum("addresses_count").alias("requested"))
    remaining = F.col("available_addresses") + F.col("assigned_to_orgs") - F.col("assigned_to_writers")
    campaigns = snapshot.where(~F.col("is_locked")).distinct().select(
        "parent_campaign_id", "as_of", "factory", "name", remaining.alias("remaining")
    )
    return (
        campaigns.join(pace, "parent_campaign_id", "left")
        .withColumn("requested", F.coalesce("requested", F.lit(0)).cast("bigint"))
        .withColumn("weeks_left", F.when(F.col("requested") != 0, F.lit(PACE_DAYS // 7) * F.col("remaining") / F.col("requested")))
    )


def campaign_supply_outlook(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The outlook at one snapshot's date, by default the latest."""
    snapshot = pick_snapshot(load_table(spark, data_dir, "address_counts"), as_of)
    current = load_current_requests(spark, data_dir, ["request_id", "parent_campaign_id", "created_at", "addresses_count"])
    return supply_outlook(snapshot, current).select(
        "parent_campaign_id", "as_of", "factory", "name", "remaining", "requested", "weeks_left"
    )


CAMPAIGN_SUPPLY_OUTLOOK_SQL = with_current(
    r"""
, dated AS (SELECT DISTINCT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS as_of FROM address_counts)
, latest AS (SELECT max(as_of) AS until FROM dated)
, pace AS (
    SELECT parent_campaign_id, sum(addresses_count) AS n FROM current_requests, latest
    WHERE CAST(substr(created_at, 1, 10) AS DATE) BETWEEN until - 27 AND until GROUP BY 1)
SELECT d.parent_campaign_id, as_of, factory, name,
       available_addresses + assigned_to_orgs - assigned_to_writers AS remaining,
       CAST(coalesce(n, 0) AS BIGINT) AS requested,
       CASE WHEN n <> 0 THEN 4.0::DOUBLE * (available_addresses + assigned_to_orgs - assigned_to_writers) / n END AS weeks_left
FROM dated d JOIN latest ON as_of = until LEFT JOIN pace USING (parent_campaign_id)
WHERE NOT is_locked"""
)
