"""Column functions for room, team and campaign names."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.config import NO_TEAM_LABEL, ROOM_UNSAFE_CHARS, TEAM_UNSAFE_CHARS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_chars(c, chars: str, by: str = "-") -> Column:
    """Replace each character of ``chars`` by ``by`` (one character each)."""
    c = _col(c)
    # Few names hold one, and looking for them is far cheaper than rebuilding a name character by character.
    holds_one = reduce(or_, (F.contains(c, F.lit(char)) for char in chars), F.lit(False))
    return F.when(holds_one, F.translate(c, chars, by * len(chars))).otherwise(c)


def safe_room_name(c, comma_only: bool = False) -> Column:
    """Room name safe for paths: slash, apostrophe and comma become '-'.

    ``comma_only`` replaces only the comma, the older routing rule.
    """
    return replace_chars(c, "," if comma_only else ROOM_UNSAFE_CHARS)


def safe_team_name(c) -> Column:
    """Team name safe for sheet names: the room characters plus colon and backslash."""
    return replace_chars(c, TEAM_UNSAFE_CHARS)


def default_label(c, label: str = NO_TEAM_LABEL) -> Column:
    """An empty or null value becomes ``label``."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(label))


def short_campaign(c) -> Column:
    """First two '-'-separated parts joined by '-'; null when there is no '-'."""
    c = _col(c)
    return F.when(F.instr(c, "-") > 0, F.substring_index(c, "-", 2))


def master_campaign(factory, campaign) -> Column:
    """The factory name, or the campaign's first two characters when the factory is null."""
    return F.coalesce(_col(factory), F.substring(_col(campaign), 1, 2))


def state_prefix(c) -> Column:
    """First two characters, upper-cased."""
    return F.upper(F.substring(_col(c), 1, 2))


def sheet_key(c, width: int = 30) -> Column:
    """Sheet name of a team: its first ``width`` characters."""
    return F.substring(_col(c), 1, width)
