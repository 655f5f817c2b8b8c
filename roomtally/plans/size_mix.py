"""Request size mix per room: how many requests are small, medium or large, and their shares.

One aggregate per report: flags are row-local sums, the all-rooms row is a second
grouping set over the per-room partial sums, and shares are computed afterwards
from the summed counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.config import ALL_LABEL, DEFAULT_CONFIG, ReportConfig
from roomtally.functions import safe_room_name, share, share_of_tenths
from roomtally.operators.ordering import global_position
from roomtally.plans.sql import with_current
from roomtally.sources.current_table import load_current_requests


def size_flags_of(current: DataFrame, small_max: int = 60, large_min: int = 1000) -> DataFrame:
    """Per request: 0/1 small and large flags and the flagged quantities."""
    small = F.when(F.col("addresses_count") <= small_max, 1).otherwise(0)
    large = F.when(F.col("addresses_count") >= large_min, 1).otherwise(0)
    return current.select(
        "request_id",
        "addresses_count",
        small.alias("small"),
        large.alias("large"),
        (small * F.col("addresses_count")).alias("small_quant"),
        (large * F.col("addresses_count")).alias("large_quant"),
    )


def size_flags(spark: SparkSession, data_dir: str, small_max: int = 60, large_min: int = 1000) -> DataFrame:
    """Size flags of every current request."""
    current = load_current_requests(spark, data_dir, ["request_id", "addresses_count"])
    return size_flags_of(current, small_max, large_min)


def _room_rows(spark: SparkSession, data_dir: str, config: ReportConfig) -> DataFrame:
    current = load_current_requests(spark, data_dir, ["request_id", "org_name", "addresses_count"])
    kept = current.where(~F.col("org_name").isin(list(config.silo_rooms)))
    return kept.withColumn("room", safe_room_name("org_name"))


def size_mix_table(rows: DataFrame, bands: dict[str, F.Column]) -> DataFrame:
    """Per room and for all rooms: addresses, requests, and for each band its count and
    addresses (``bands`` maps a band name to its row predicate)."""
    n = F.count(F.lit(1))
    sums = [F.sum("addresses_count").alias("addresses"), n.alias("requests")]
    for name, cond in bands.items():
        sums.append(F.sum(F.when(cond, 1).otherwise(0)).alias(name))
        sums.append(F.sum(F.when(cond, F.col("addresses_count")).otherwise(0)).alias(f"{name}_quant"))
    per_room = rows.groupBy("room").agg(*sums)
    merged = [F.sum(c).cast("bigint").alias(c) for c in per_room.columns if c != "room"]
    agg = per_room.groupingSets([["room"], []], "room").agg(*merged, F.grouping("room").alias("_g"))
    return agg.withColumn(
        "room", F.when(F.col("_g") == 1, F.lit(ALL_LABEL)).otherwise(F.col("room"))
    ).drop("_g")


def _with_shares(table: DataFrame, bands: list[str], ratio=share) -> DataFrame:
    shares = []
    for b in bands:
        shares.append(ratio(b, "requests").alias(f"pct_{b}"))
    for b in bands:
        shares.append(ratio(f"{b}_quant", "addresses").alias(f"pct_{b}_quant"))
    return table.select("*", *shares)


def size_mix_report(spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per room and all rooms: small (<= 60) and large (>= 1000) request counts, quantities
    and shares."""
    bands = {
        "small": F.col("addresses_count") <= config.small_max,
        "large": F.col("addresses_count") >= config.large_min,
    }
    table = _with_shares(size_mix_table(_room_rows(spark, data_dir, config), bands), list(bands), share_of_tenths)
    return table.select(
        "room", "addresses", "requests", "small", "large", "small_quant", "large_quant",
        "pct_small", "pct_large", "pct_small_quant", "pct_large_quant",
    )


def size_mix_cumulative(spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per room and all rooms: small (< 100) and medium (< 250, small included) counts,
    quantities and shares."""
    bands = {
        "small": F.col("addresses_count") < config.cumulative_small_below,
        "medium": F.col("addresses_count") < config.cumulative_medium_below,
    }
    table = _with_shares(size_mix_table(_room_rows(spark, data_dir, config), bands), list(bands))
    return table.select(
        "room", "requests", "addresses", "small", "medium", "small_quant", "medium_quant",
        "pct_small", "pct_medium", "pct_small_quant", "pct_medium_quant",
    )


def size_mix_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order of the size-mix table: addresses descending, 'All' first on a tie,
    then room ascending; the all-rooms row leads."""
    table = size_mix_report(spark, data_dir).select("room", "addresses")
    order = [F.col("addresses").desc(), (F.col("room") != ALL_LABEL), F.col("room")]
    return global_position(table, order)


# DuckDB statements of what these queries return; the tests compare against them.
_ROWS = """
, rows AS (SELECT translate(org_name, '/'',', '---') AS room, addresses_count FROM current_requests
           WHERE org_name NOT IN ('HQ Test Silo', 'HQ Training Silo', 'HQ Sample Silo'))"""


def _pct(a: str, b: str) -> str:
    return f"round_even((CAST({a} AS DOUBLE) / nullif({b}, 0)) * 100, 1)"


def _pct_of_tenths(a: str, b: str) -> str:
    return f"round_even((CAST({a} AS DOUBLE) / nullif({b}, 0)) * 100 * 10, 0) / 10"


def _mix_sql(b1: str, c1: str, b2: str, c2: str, head: list[str], pct=_pct) -> str:
    def agg(key: str) -> str:
        return (f"SELECT {key} AS room, CAST(sum(addresses_count) AS BIGINT) AS addresses, CAST(count(*) AS BIGINT) AS requests, "
                f"CAST(sum(CASE WHEN {c1} THEN 1 ELSE 0 END) AS BIGINT) AS {b1}, "
                f"CAST(sum(CASE WHEN {c2} THEN 1 ELSE 0 END) AS BIGINT) AS {b2}, "
                f"CAST(sum(CASE WHEN {c1} THEN addresses_count ELSE 0 END) AS BIGINT) AS {b1}_quant, "
                f"CAST(sum(CASE WHEN {c2} THEN addresses_count ELSE 0 END) AS BIGINT) AS {b2}_quant FROM rows")
    body = (f", t AS ({agg('room')} GROUP BY room UNION ALL {agg(repr(ALL_LABEL))})\n"
            f"SELECT {', '.join(head)}, {pct(b1, 'requests')} AS pct_{b1}, {pct(b2, 'requests')} AS pct_{b2}, "
            f"{pct(b1 + '_quant', 'addresses')} AS pct_{b1}_quant, {pct(b2 + '_quant', 'addresses')} AS pct_{b2}_quant FROM t")
    return with_current(_ROWS + body)


SIZE_MIX_REPORT_SQL = _mix_sql(
    "small", "addresses_count <= 60", "large", "addresses_count >= 1000",
    ["room", "addresses", "requests", "small", "large", "small_quant", "large_quant"],
    _pct_of_tenths,
)
SIZE_MIX_CUMULATIVE_SQL = _mix_sql(
    "small", "addresses_count < 100", "medium", "addresses_count < 250",
    ["room", "requests", "addresses", "small", "medium", "small_quant", "medium_quant"],
)
SIZE_FLAGS_SQL = with_current(
    """
SELECT request_id, addresses_count,
       CAST(addresses_count <= 60 AS INTEGER) AS small, CAST(addresses_count >= 1000 AS INTEGER) AS large,
       CASE WHEN addresses_count <= 60 THEN addresses_count ELSE 0 END AS small_quant,
       CASE WHEN addresses_count >= 1000 THEN addresses_count ELSE 0 END AS large_quant
FROM current_requests"""
)
SIZE_MIX_ORDER_SQL = with_current(
    _ROWS
    + """
, t AS (SELECT room, sum(addresses_count) AS a FROM rows GROUP BY room UNION ALL SELECT 'All', sum(addresses_count) FROM rows)
SELECT room, CAST(a AS BIGINT) AS addresses,
       CAST(row_number() OVER (ORDER BY a DESC, room <> 'All', room) AS INTEGER) AS position FROM t"""
)
