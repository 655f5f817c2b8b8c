"""What writers do: how many are active in each room, how many new ones stay, and who on the roster never
requested or stopped.

Requests and roster entries belong together by lower-cased e-mail.  Requests are aggregated
to one row per e-mail first, so a busy writer is a single row when the two meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.config import DEFAULT_CONFIG, ReportConfig
from roomtally.functions import month_of, parse_day, safe_room_name
from roomtally.plans.outputs import publish_partitioned
from roomtally.plans.sql import CURRENT_REQUESTS_CTE, with_ctes
from roomtally.sources.current_table import load_current_requests
from roomtally.sources.storage import run_dir, write_and_read
from roomtally.sources.tables import load_table

# Days in each of the two periods that are compared.
PERIOD_DAYS = 28


def room_writer_activity(
    current: DataFrame, users: DataFrame, last_day: str | None = None, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per room, the roster's writers with a request in the 28 days up to ``last_day`` (default:
    the latest request), in the 28 days before those, and in both."""
    rows = current.where(~F.col("org_name").isin(list(config.silo_rooms))).select(
        safe_room_name("org_name").alias("room"), F.lower("writer_email").alias("email"), parse_day("created_at").alias("day")
    )
    last = F.to_date(F.lit(last_day)) if last_day else rows.select(F.max("day")).scalar()
    age = F.date_diff(last, F.col("day"))
    seen = rows.groupBy("room", "email").agg(
        F.bool_or(age.between(0, PERIOD_DAYS - 1)).alias("recent"),
        F.bool_or(age.between(PERIOD_DAYS, 2 * PERIOD_DAYS - 1)).alias("before"),
    )
    known = users.select(F.lower("email").alias("email")).where("trim(email) != ''").distinct().withColumn("known", F.lit(True))
    return seen.join(known, "email", "left").groupBy("room").agg(
        F.count_if(F.col("known") & F.col("recent")).alias("writers_recent"),
        F.count_if(F.col("known") & F.col("before")).alias("writers_before"),
        F.count_if(F.col("known") & F.col("recent") & F.col("before")).alias("writers_both"),
    ).select("room", last.alias("last_day"), "writers_recent", "writers_before", "writers_both")


def writer_activity(spark: SparkSession, data_dir: str, last_day: str | None = None) -> DataFrame:
    """Writers active in each room lately and before, to see which rooms gain or lose them."""
    current = load_current_requests(spark, data_dir, ["request_id", "created_at", "writer_email", "org_name"])
    return room_writer_activity(current, load_table(spark, data_dir, "users"), last_day)


WRITER_ACTIVITY_SQL = with_ctes(
    CURRENT_REQUESTS_CTE,
    body="""
, r AS (SELECT translate(org_name, '/'',', '---') AS room, lower(writer_email) AS email, CAST(substr(created_at, 1, 10) AS DATE) AS day
        FROM current_requests WHERE org_name NOT IN ('HQ Test Silo', 'HQ Training Silo', 'HQ Sample Silo'))
, l AS (SELECT max(day) AS last_day FROM r)
, m AS (SELECT * FROM r, l WHERE trim(email) <> '' AND email IN (SELECT lower(email) FROM users WHERE email IS NOT NULL))
, recent AS (SELECT DISTINCT room, email FROM m WHERE day > last_day - 28 AND day <= last_day)
, earlier AS (SELECT DISTINCT room, email FROM m WHERE day > last_day - 56 AND day <= last_day - 28)
SELECT room, last_day, (SELECT count(*) FROM recent WHERE recent.room = rooms.room) AS writers_recent,
       (SELECT count(*) FROM earlier WHERE earlier.room = rooms.room) AS writers_before,
       (SELECT count(*) FROM recent JOIN earlier USING (room, email) WHERE recent.room = rooms.room) AS writers_both
FROM (SELECT DISTINCT room FROM r) rooms, l""",
)


def writers_with_requests(current: DataFrame, users: DataFrame) -> DataFrame:
    """Every active writer of the roster with the number, addresses and latest day of their requests."""
    requested = current.where("trim(writer_email) != ''").groupBy(F.lower("writer_email").alias("key")).agg(
        F.count("*").alias("requests"), F.sum("addresses_count").alias("addresses"), F.max(parse_day("created_at")).alias("last_request")
    )
    writers = users.where("role = 'writer' and is_active").withColumn("key", F.lower("email"))
    return writers.join(requested, "key", "left").select(
        "user_id",
        safe_room_name("organization").alias("room"),
        "name",
        "email",
        F.to_date("created_at").alias("joined"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"),
        "last_request",
    )


def writer_follow_up(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each active writer requested and when last; writers who never requested are also
    written as a list for each room, as a new run of ``out_dir``."""
    current = load_current_requests(spark, data_dir, ["request_id", "created_at", "writer_email", "addresses_count"])
    table = writers_with_requests(current, load_table(spark, data_dir, "users"))
    written = write_and_read(table, run_dir(spark, "writer_follow_up"))
    publish_partitioned(written.where("requests = 0"), out_dir, "writers_without_requests", ["room"])
    return written


WRITER_FOLLOW_UP_SQL = with_ctes(
    CURRENT_REQUESTS_CTE,
    body="""
SELECT u.user_id, translate(u.organization, '/'',', '---') AS room, u.name, u.email, CAST(u.created_at AS DATE) AS joined,
       count(r.request_id) AS requests, CAST(coalesce(sum(r.addresses_count), 0) AS BIGINT) AS addresses,
       max(CAST(substr(r.created_at, 1, 10) AS DATE)) AS last_request
FROM users u LEFT JOIN current_requests r ON lower(r.writer_email) = lower(u.email) AND trim(u.email) <> ''
WHERE u.role = 'writer' AND u.is_active
GROUP BY u.user_id, u.organization, u.name, u.email, u.created_at""",
)


def room_writer_retention(current: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per room, month in which writers first requested there, and each month since: how many came back.

    A writer's months are gathered into one row first; a writer has no more of them than the calendar.
    Months without any return stay, up to the latest month of all requests.
    """
    first_day = F.trunc(parse_day("created_at"), "month").alias("month")
    rows = current.where(~F.col("org_name").isin(list(config.silo_rooms)) & (F.col("writer_email") != "")).select(
        safe_room_name("org_name").alias("room"), F.lower("writer_email").alias("email"), first_day
    )
    latest = rows.select(F.max("month")).scalar()
    writers = rows.groupBy("room", "email").agg(F.collect_set("month").alias("months"))
    seen = writers.select("room", F.array_min("months").alias("first"), F.explode("months").alias("month"))
    active = seen.groupBy("room", "first", "month").agg(F.count("*").alias("active"))
    # One row per room and first month, with the later months' counts at hand.
    cohorts = active.groupBy("room", "first").agg(
        F.max(F.when(F.col("month") == F.col("first"), F.col("active"))).alias("writers"),
        F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("active"),
    )
    months = F.sequence(F.col("first"), latest, F.expr("interval 1 month"))
    return cohorts.select("*", F.posexplode(months).alias("months_since", "month")).select(
        "room",
        month_of("first").alias("first_month"),
        month_of("month").alias("month"),
        "months_since",
        "writers",
        F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0)).cast("bigint").alias("active"),
    )


def writer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether new writers stay: those of each room and first month, and how many requested again later."""
    return room_writer_retention(load_current_requests(spark, data_dir, ["request_id", "created_at", "writer_email", "org_name"]))


WRITER_RETENTION_SQL = with_ctes(
    CURRENT_REQUESTS_CTE,
    body="""
, r AS (SELECT DISTINCT translate(org_name, '/'',', '---') AS room, lower(writer_email) AS email,
               date_trunc('month', CAST(substr(created_at, 1, 10) AS DATE)) AS month
        FROM current_requests WHERE org_name NOT IN ('HQ Test Silo', 'HQ Training Silo', 'HQ Sample Silo') AND writer_email <> '')
, f AS (SELECT room, email, min(month) AS first FROM r GROUP BY 1, 2)
, c AS (SELECT room, first, count(*) AS writers FROM f GROUP BY 1, 2)
, m AS (SELECT unnest(generate_series((SELECT min(month) FROM r), (SELECT max(month) FROM r), INTERVAL 1 MONTH)) AS month)
, a AS (SELECT room, first, month, count(*) AS active FROM r JOIN f USING (room, email) GROUP BY 1, 2, 3)
SELECT room, strftime(first, '%Y-%m') AS first_month, strftime(m.month, '%Y-%m') AS month,
       CAST(date_diff('month', first, m.month) AS INTEGER) AS months_since, writers, coalesce(active, 0) AS active
FROM c JOIN m ON m.month >= first LEFT JOIN a USING (room, first, month)""",
)
