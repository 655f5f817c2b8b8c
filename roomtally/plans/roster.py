"""Views of the user roster: active organizers, the published organizer list and
normalised e-mail addresses."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.config import DEFAULT_CONFIG
from roomtally.functions import normalize_email as normalized_email
from roomtally.operators.ordering import global_position
from roomtally.sources.roster import check_roster_columns, organizers
from roomtally.sources.storage import run_dir, write_and_read
from roomtally.sources.tables import load_table


def active_organizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active organizers with their room (the organization made path-safe)."""
    users = load_table(spark, data_dir, "users")
    return organizers(users, active_only=True).select("user_id", "organization", "room", "email", "name")


ACTIVE_ORGANIZERS_SQL = """
SELECT user_id, organization, translate(organization, '/'',', '---') AS room, email, name
FROM users WHERE role = 'organizer' AND is_active"""


def organizer_list(users: DataFrame) -> DataFrame:
    """The published organizer list: active organizers numbered by organization, name
    (nulls last) and e-mail.  The roster must hold the five required columns."""
    check_roster_columns(users)
    rows = organizers(users, active_only=True).select("organization", "room", "name", "email")
    order = [F.col("organization").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("email").asc_nulls_last()]
    return global_position(rows, order)


def roster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the roster columns and write the numbered active organizer list."""
    table = organizer_list(load_table(spark, data_dir, "users"))
    return write_and_read(table.select("organization", "room", "name", "email", "position"), run_dir(spark, "organizers"))


ROSTER_LOAD_SQL = """
SELECT organization, translate(organization, '/'',', '---') AS room, name, email,
       CAST(row_number() OVER (ORDER BY organization NULLS LAST, name NULLS LAST, email NULLS LAST) AS INTEGER) AS position
FROM users WHERE role = 'organizer' AND is_active"""


def email_forms(users: DataFrame, plus_domains: Sequence[str] = DEFAULT_CONFIG.plus_domains) -> DataFrame:
    emails = users.select("email").where(F.col("email").isNotNull()).distinct()
    return emails.select("email", normalized_email("email", plus_domains).alias("normalized"))


def normalize_email(
    spark: SparkSession, data_dir: str, plus_domains: Sequence[str] = DEFAULT_CONFIG.plus_domains
) -> DataFrame:
    """Every distinct roster e-mail with its plus tag removed for the given domains."""
    return email_forms(load_table(spark, data_dir, "users"), plus_domains)


NORMALIZE_EMAIL_SQL = r"""
SELECT email,
       CASE WHEN lower(regexp_extract(email, '@([^@]*)$', 1)) IN ('mail.example.com') AND strpos(email, '@') > 0
                 AND strpos(split_part(email, '@', 1), '+') > 0
            THEN split_part(split_part(email, '@', 1), '+', 1) || '@' || regexp_extract(email, '@([^@]*)$', 1)
            ELSE email END AS normalized
FROM (SELECT DISTINCT email FROM users WHERE email IS NOT NULL)"""
