"""Column functions for e-mail addresses, file names and labels."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.names import _col

# File-name date of an export or snapshot: the YYYY-MM-DD before '.csv'.
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})\.csv$"


def file_date(c) -> Column:
    """As-of date taken from an export file name ``...-YYYY-MM-DD.csv``."""
    return F.to_date(F.regexp_extract(_col(c), FILE_DATE_PATTERN, 1))


def stem_date(c) -> Column:
    """As-of date from the last ten characters of the name before '.csv'."""
    stem = F.regexp_replace(_col(c), r"\.csv$", "")
    return F.to_date(F.substring(stem, -10, 10))


def base_name(c) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(c), "/", -1)


def normalize_email(c, plus_domains: Iterable[str]) -> Column:
    """Drop the ``+tag`` before '@' for the given webmail domains (domain case ignored)."""
    c = _col(c)
    domains = [d.lower() for d in plus_domains]
    domain = F.lower(F.substring_index(c, "@", -1))
    local = F.substring_index(c, "@", 1)
    has_at = F.instr(c, "@") > 0
    stripped = F.concat(F.substring_index(local, "+", 1), F.lit("@"), F.substring_index(c, "@", -1))
    applies = has_at & domain.isin(domains) & (F.instr(local, "+") > 0)
    return F.when(applies, stripped).otherwise(c)


def total_label(c, label: str) -> Column:
    """``label`` where the key is rolled up in a grouping set, else the key as text."""
    return F.when(F.grouping(c) == 1, F.lit(label)).otherwise(F.col(c).cast("string"))


def cadence_of(stem) -> Column:
    """'monthly' when the stem ends in '-m' (either case), else 'weekly'."""
    return F.when(F.lower(_col(stem)).endswith("-m"), F.lit("monthly")).otherwise(F.lit("weekly"))
