"""Campaigns on which the inventory snapshots and the request exports disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.sources.inventory import with_as_of
from roomtally.sources.requests import valid_exports, with_export_date
from roomtally.sources.tables import load_table


def campaign_changes(exports: DataFrame) -> DataFrame:
    """What each export changed in a campaign: ``requests`` and ``addresses`` gained or lost.

    A request that comes again takes its earlier row back, in whatever campaign that was.  Summing the
    changes up to a day gives the current requests of that day, so all days share one pass over the exports.
    Copies within an export go before rows meet by request.
    """
    lines = (
        with_export_date(valid_exports(exports))
        .groupBy("request_id", "export_date")
        .agg(F.max(F.struct("parent_campaign_id", "addresses_count")).alias("row"))
    )
    history = Window.partitionBy("request_id").orderBy("export_date")
    compared = lines.select("export_date", "row", F.lag("row").over(history).alias("before"))

    def change(row: str, sign: int):
        addresses = F.coalesce(F.col(f"{row}.addresses_count"), F.lit(0))
        return F.struct(F.col(f"{row}.parent_campaign_id").alias("parent_campaign_id"), F.lit(sign).alias("requests"), (sign * addresses).alias("addresses"))

    both = F.when(F.col("before").isNull(), F.array(change("row", 1))).otherwise(F.array(change("row", 1), change("before", -1)))
    return (
        compared.select("export_date", F.inline(both))
        .groupBy("parent_campaign_id", "export_date")
        .agg(F.sum("requests").alias("requests"), F.sum("addresses").alias("addresses"))
    )


def requested_by(changes: DataFrame, days: DataFrame) -> DataFrame:
    """Per day in ``days`` (``as_of``) and campaign with requests by then: the addresses requested."""
    all_days = days.select(F.collect_set("as_of")).scalar()
    first_day = F.array_min(F.filter("days", lambda d: d >= F.col("export_date")))
    by_day = (
        changes.withColumn("days", all_days)
        .withColumn("as_of", first_day)
        .where("as_of is not null")
        .groupBy("parent_campaign_id", "as_of")
        .agg(F.sum("requests").alias("requests"), F.sum("addresses").alias("addresses"))
    )
    in_time = Window.partitionBy("parent_campaign_id").orderBy("as_of")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    totals = by_day.select(
        "parent_campaign_id",
        F.col("as_of").alias("since"),
        F.lead("as_of").over(in_time).alias("until"),
        F.sum("requests").over(so_far).alias("requests"),
        F.sum("addresses").over(so_far).alias("requested"),
    ).where("requests > 0").withColumn("days", all_days)
    # A total holds on every day until the campaign's next change.
    holds = F.filter("days", lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    return totals.select(F.explode(holds).alias("as_of"), "parent_campaign_id", "requested")


def reconcile(snapshots: DataFrame, exports: DataFrame) -> DataFrame:
    """Per snapshot and campaign, the addresses given to writers beside those requested by then."""
    counts = with_as_of(snapshots).distinct().select("as_of", "parent_campaign_id", "name", F.col("assigned_to_writers").alias("assigned"))
    requested = requested_by(campaign_changes(exports), counts)
    return counts.join(requested, ["as_of", "parent_campaign_id"], "full").select(
        "as_of",
        "parent_campaign_id",
        "name",
        "assigned",
        F.col("requested").cast("bigint"),
        (F.coalesce("requested", F.lit(0)) - F.coalesce("assigned", F.lit(0))).cast("bigint").alias("difference"),
    )


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inventory snapshot compared with the requests known on its date."""
    return reconcile(load_table(spark, data_dir, "address_counts"), load_table(spark, data_dir, "requests"))


INVENTORY_RECONCILIATION_SQL = r"""
WITH snapshots AS (
    SELECT DISTINCT CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS as_of,
           parent_campaign_id, name, assigned_to_writers AS assigned
    FROM address_counts)
, known AS (
    SELECT d.as_of, r.request_id, r.parent_campaign_id, r.addresses_count,
           row_number() OVER (PARTITION BY d.as_of, r.request_id ORDER BY regexp_extract(r.source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) DESC) AS rn
    FROM (SELECT DISTINCT as_of FROM snapshots) d
    JOIN requests r ON CAST(regexp_extract(r.source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) <= d.as_of)
, requested AS (
    SELECT as_of, parent_campaign_id, CAST(sum(addresses_count) AS BIGINT) AS requested FROM known WHERE rn = 1 GROUP BY 1, 2)
SELECT as_of, parent_campaign_id, name, assigned, requested, coalesce(requested, 0) - coalesce(assigned, 0) AS difference
FROM snapshots FULL JOIN requested USING (as_of, parent_campaign_id)"""
