"""Column -> Column building blocks used by every report."""

from roomtally.functions.calendar import (
    month_of,
    normalize_period,
    parse_day,
    period_label,
    period_of,
    week_ending,
    week_start,
    weekday,
)
from roomtally.functions.classify import classify_election, contains_all, contains_any
from roomtally.functions.names import (
    default_label,
    master_campaign,
    replace_chars,
    safe_room_name,
    safe_team_name,
    sheet_key,
    short_campaign,
    state_prefix,
)
from roomtally.functions.text import (
    base_name,
    cadence_of,
    file_date,
    normalize_email,
    stem_date,
    total_label,
)

__all__ = [
    "base_name",
    "cadence_of",
    "classify_election",
    "contains_all",
    "contains_any",
    "default_label",
    "file_date",
    "master_campaign",
    "month_of",
    "normalize_email",
    "normalize_period",
    "parse_day",
    "period_label",
    "period_of",
    "replace_chars",
    "safe_room_name",
    "safe_team_name",
    "sheet_key",
    "short_campaign",
    "state_prefix",
    "stem_date",
    "total_label",
    "week_ending",
    "week_start",
    "weekday",
]
