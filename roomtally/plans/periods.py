"""Period cross-tabs of the clean request rows: keys by week or month with 'All' margins.

Organisation-wide tables roll every row key up into the margins; room tables keep
``org_name`` in every grouping set, so the margins of all rooms come out of one
aggregate and the job count never depends on the number of rooms.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions import normalize_period
from roomtally.operators.pivot import grouped_with_margins, period_columns, widen
from roomtally.plans.cleaning import load_clean_requests
from roomtally.plans.sql import margins_over_clean
from roomtally.sources.storage import run_dir, write_and_read


def with_period(clean: DataFrame, by: str) -> DataFrame:
    """Add ``period``: the week-ending Sunday as ``yyyy-MM-dd`` ('W') or the month ('M')."""
    if normalize_period(by) == "W":
        return clean.withColumn("period", F.date_format("week_ending", "yyyy-MM-dd"))
    return clean.withColumn("period", F.col("month"))


def period_pivot(
    clean: DataFrame,
    row_keys: Sequence[str],
    by: str,
    within: Sequence[str] = (),
    value: str | None = "addresses_count",
    aggfunc: str = "sum",
    out: str = "addresses",
) -> DataFrame:
    """Long cross-tab of row keys by period with 'All' margins (within each ``within`` group)."""
    return grouped_with_margins(
        with_period(clean, by), row_keys, ["period"], value, aggfunc, within=within, out=out
    )


def clean_for(spark: SparkSession, data_dir: str, keys: Sequence[str], by: str, value: str | None = "addresses_count") -> DataFrame:
    """Clean rows carrying only ``keys``, the period column of ``by`` and the measure."""
    period_col = "week_ending" if normalize_period(by) == "W" else "month"
    columns = list(dict.fromkeys([*keys, period_col, *([value] if value else [])]))
    return load_clean_requests(spark, data_dir, columns=columns)


MASTERS_KEYS = ("election", "master_campaign")
CAMPAIGNS_KEYS = ("election", "master_campaign", "parent_campaign_name")
MASTER_PARENT_KEYS = ("master_campaign", "parent_campaign_name")
WRITER_KEYS = ("team_name", "writer_name")
CAMPAIGN_TEAM_KEYS = ("parent_campaign_name", "team_name")
ROOM = ("org_name",)


def masters_by_period(spark: SparkSession, data_dir: str, by: str = "W") -> DataFrame:
    """Organisation-wide addresses by election and master campaign per period."""
    clean = clean_for(spark, data_dir, MASTERS_KEYS, by, "addresses_count")
    return period_pivot(clean, MASTERS_KEYS, by, value="addresses_count", aggfunc="sum", out="addresses")


# DuckDB statements of masters_by_period, weekly and monthly.
MASTERS_BY_PERIOD_SQL = margins_over_clean(list(MASTERS_KEYS), "W", "addresses_count", "addresses", [], "sum")
MASTERS_BY_PERIOD_MONTHLY_SQL = margins_over_clean(list(MASTERS_KEYS), "M", "addresses_count", "addresses", [], "sum")


def campaigns_by_period(spark: SparkSession, data_dir: str, by: str = "W") -> DataFrame:
    """Organisation-wide addresses by election, master and shortened parent campaign per period;
    requests whose campaign name has no dash are in no row."""
    clean = clean_for(spark, data_dir, CAMPAIGNS_KEYS, by, "addresses_count")
    return period_pivot(clean, CAMPAIGNS_KEYS, by, value="addresses_count", aggfunc="sum", out="addresses")


# DuckDB statements of campaigns_by_period, weekly and monthly.
CAMPAIGNS_BY_PERIOD_SQL = margins_over_clean(list(CAMPAIGNS_KEYS), "W", "addresses_count", "addresses", [], "sum")
CAMPAIGNS_BY_PERIOD_MONTHLY_SQL = margins_over_clean(list(CAMPAIGNS_KEYS), "M", "addresses_count", "addresses", [], "sum")


def rooms_by_period(spark: SparkSession, data_dir: str, by: str = "W") -> DataFrame:
    """Organisation-wide addresses per cleaned room per period."""
    clean = clean_for(spark, data_dir, ROOM, by, "addresses_count")
    return period_pivot(clean, ROOM, by, value="addresses_count", aggfunc="sum", out="addresses")


# DuckDB statements of rooms_by_period, weekly and monthly.
ROOMS_BY_PERIOD_SQL = margins_over_clean(list(ROOM), "W", "addresses_count", "addresses", [], "sum")
ROOMS_BY_PERIOD_MONTHLY_SQL = margins_over_clean(list(ROOM), "M", "addresses_count", "addresses", [], "sum")


def campaign_by_period(spark: SparkSession, data_dir: str, by: str = "W") -> DataFrame:
    """Older layout: organisation-wide addresses per shortened parent campaign per period."""
    clean = clean_for(spark, data_dir, ["parent_campaign_name"], by, "addresses_count")
    return period_pivot(clean, ("parent_campaign_name",), by, value="addresses_count", aggfunc="sum", out="addresses")


# DuckDB statements of campaign_by_period, weekly and monthly.
CAMPAIGN_BY_PERIOD_SQL = margins_over_clean(list(("parent_campaign_name",)), "W", "addresses_count", "addresses", [], "sum")
CAMPAIGN_BY_PERIOD_MONTHLY_SQL = margins_over_clean(list(("parent_campaign_name",)), "M", "addresses_count", "addresses", [], "sum")


def master_parent_by_period(spark: SparkSession, data_dir: str, by: str = "W") -> DataFrame:
    """Older layout: addresses by master and shortened parent campaign, without election."""
    clean = clean_for(spark, data_dir, MASTER_PARENT_KEYS, by, "addresses_count")
    return period_pivot(clean, MASTER_PARENT_KEYS, by, value="addresses_count", aggfunc="sum", out="addresses")


# DuckDB statements of master_parent_by_period, weekly and monthly.
MASTER_PARENT_BY_PERIOD_SQL = margins_over_clean(list(MASTER_PARENT_KEYS), "W", "addresses_count", "addresses", [], "sum")
MASTER_PARENT_BY_PERIOD_MONTHLY_SQL = margins_over_clean(list(MASTER_PARENT_KEYS), "M", "addresses_count", "addresses", [], "sum")


def room_campaigns_by_period(spark: SparkSession, data_dir: str, by: str = "W") -> DataFrame:
    """Per room, addresses by election, master and shortened parent campaign per period."""
    clean = clean_for(spark, data_dir, [*ROOM, *CAMPAIGNS_KEYS], by, "addresses_count")
    return period_pivot(clean, CAMPAIGNS_KEYS, by, within=ROOM, value="addresses_count", aggfunc="sum", out="addresses")


# DuckDB statements of room_campaigns_by_period, weekly and monthly.
ROOM_CAMPAIGNS_BY_PERIOD_SQL = margins_over_clean(list(CAMPAIGNS_KEYS), "W", "addresses_count", "addresses", list(ROOM), "sum")
ROOM_CAMPAIGNS_BY_PERIOD_MONTHLY_SQL = margins_over_clean(list(CAMPAIGNS_KEYS), "M", "addresses_count", "addresses", list(ROOM), "sum")


def room_team_sums(spark: SparkSession, data_dir: str, by: str = "W") -> DataFrame:
    """Per room, addresses per team per period."""
    clean = clean_for(spark, data_dir, [*ROOM, "team_name"], by, "addresses_count")
    return period_pivot(clean, ("team_name",), by, within=ROOM, value="addresses_count", aggfunc="sum", out="addresses")


# DuckDB statements of room_team_sums, weekly and monthly.
ROOM_TEAM_SUMS_SQL = margins_over_clean(list(("team_name",)), "W", "addresses_count", "addresses", list(ROOM), "sum")
ROOM_TEAM_SUMS_MONTHLY_SQL = margins_over_clean(list(("team_name",)), "M", "addresses_count", "addresses", list(ROOM), "sum")


def room_writers_by_period(spark: SparkSession, data_dir: str, by: str = "W") -> DataFrame:
    """Per room, addresses by team and exact writer name per period (namesakes in a team merge)."""
    clean = clean_for(spark, data_dir, [*ROOM, *WRITER_KEYS], by, "addresses_count")
    return period_pivot(clean, WRITER_KEYS, by, within=ROOM, value="addresses_count", aggfunc="sum", out="addresses")


# DuckDB statements of room_writers_by_period, weekly and monthly.
ROOM_WRITERS_BY_PERIOD_SQL = margins_over_clean(list(WRITER_KEYS), "W", "addresses_count", "addresses", list(ROOM), "sum")
ROOM_WRITERS_BY_PERIOD_MONTHLY_SQL = margins_over_clean(list(WRITER_KEYS), "M", "addresses_count", "addresses", list(ROOM), "sum")


def room_writer_request_counts(spark: SparkSession, data_dir: str, by: str = "W") -> DataFrame:
    """Per room, number of requests by team and writer name per period."""
    clean = clean_for(spark, data_dir, [*ROOM, *WRITER_KEYS], by, None)
    return period_pivot(clean, WRITER_KEYS, by, within=ROOM, value=None, aggfunc="count", out="requests")


# DuckDB statements of room_writer_request_counts, weekly and monthly.
ROOM_WRITER_REQUEST_COUNTS_SQL = margins_over_clean(list(WRITER_KEYS), "W", "addresses_count", "requests", list(ROOM), "count")
ROOM_WRITER_REQUEST_COUNTS_MONTHLY_SQL = margins_over_clean(list(WRITER_KEYS), "M", "addresses_count", "requests", list(ROOM), "count")


def room_campaign_team_by_period(spark: SparkSession, data_dir: str, by: str = "W") -> DataFrame:
    """Older layout: per room, addresses by shortened parent campaign and team per period."""
    clean = clean_for(spark, data_dir, [*ROOM, *CAMPAIGN_TEAM_KEYS], by, "addresses_count")
    return period_pivot(clean, CAMPAIGN_TEAM_KEYS, by, within=ROOM, value="addresses_count", aggfunc="sum", out="addresses")


# DuckDB statements of room_campaign_team_by_period, weekly and monthly.
ROOM_CAMPAIGN_TEAM_BY_PERIOD_SQL = margins_over_clean(list(CAMPAIGN_TEAM_KEYS), "W", "addresses_count", "addresses", list(ROOM), "sum")
ROOM_CAMPAIGN_TEAM_BY_PERIOD_MONTHLY_SQL = margins_over_clean(list(CAMPAIGN_TEAM_KEYS), "M", "addresses_count", "addresses", list(ROOM), "sum")


def wide_period_table(long: DataFrame, index: Sequence[str], value: str = "addresses") -> DataFrame:
    """Wide view of a long period table: 'All' first, then one column per period, newest first.

    Only the distinct period labels are collected to the driver (one per week or month);
    the pivot itself runs with that explicit list.
    """
    columns = period_columns(long)
    wide = widen(long, index, "period", columns, value)
    return wide.select(*index, *columns)


def wide_period_pivot(spark: SparkSession, data_dir: str, by: str = "W") -> DataFrame:
    """The organisation-wide room table in its wide presentation.

    The long table is written once to the run folder, so the period list and the pivot
    both read the written copy instead of recomputing it from the exports.  ``is_total``
    marks the row of all rooms, as a room may be called 'All' too.
    """
    clean = with_period(clean_for(spark, data_dir, ROOM, by), by)
    long = grouped_with_margins(clean, ROOM, ["period"], "addresses_count", out="addresses", total_flag="is_total")
    return wide_period_table(write_and_read(long, run_dir(spark, "wide_period_pivot")), ["org_name", "is_total"])
