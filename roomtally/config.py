"""Report settings: keyword lists, thresholds, labels and the campaign cycle.

Everything a report run can tune lives in one frozen dataclass so a job is
fully described by its inputs plus one ``ReportConfig`` value.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


# The twelve columns of a request export, in file order.
REQUEST_EXPORT_COLUMNS = (
    "parent_campaign_id",
    "parent_campaign_name",
    "request_id",
    "created_at",
    "writer_name",
    "writer_email",
    "addresses_count",
    "org_name",
    "org_id",
    "team_name",
    "factory_name",
    "factory_id",
)

# Columns a user roster export must carry.
ROSTER_COLUMNS = ("name", "email", "role", "is_active", "organization")

# Characters that cannot appear in room names (paths) and team names (sheet names).
ROOM_UNSAFE_CHARS = "/',"
TEAM_UNSAFE_CHARS = "/',:\\"

# Label of a row that rolls up every value of a key.
ALL_LABEL = "All"
TOTAL_LABEL = "_TOTAL"
NO_TEAM_LABEL = " No Team"
LOCKED_CAMPAIGN_LABEL = "Currently Locked-All Parent Campaigns"
ALL_ROOMS_SCOPE = "All rooms"


@dataclass(frozen=True)
class ReportConfig:
    """Filters and classification rules shared by the request and inventory reports."""

    # Campaign cycle a factory name must contain (lower-cased test).
    cycle_token: str = "-2026"
    # Rooms dropped by exact name: the test, training and sample silos.
    silo_rooms: tuple[str, ...] = ("HQ Test Silo", "HQ Training Silo", "HQ Sample Silo")
    # Substrings of the lower-cased factory that drop a request.
    factory_exclude: tuple[str, ...] = ("zzz", "xxx", "test")
    # Substrings of the lower-cased room that drop a request.
    room_exclude: tuple[str, ...] = ("zzz", "xxx", "training", "sample")
    # Election classification: a factory containing one of these is General ...
    general_words: tuple[str, ...] = ("general",)
    # ... else Primary when it contains one of these, else the default.
    primary_words: tuple[str, ...] = ("primary", "redistrict", "court", "runoff")
    default_election: str = "General"
    # Inventory snapshot filters: factory and campaign-name substrings that drop a row.
    inventory_factory_exclude: tuple[str, ...] = ("zzz",)
    inventory_name_exclude: tuple[str, ...] = ("test",)
    # Optional regular expression the lower-cased factory of an inventory row must match.
    inventory_factory_pattern: str | None = None
    # Request size bands used by the size-mix reports.
    small_max: int = 60
    large_min: int = 1000
    cumulative_small_below: int = 100
    cumulative_medium_below: int = 250
    # Webmail domains whose plus tags are removed when normalising e-mail.
    plus_domains: tuple[str, ...] = ("mail.example.com",)
    # Room dropped by the coverage and profile reports.
    coverage_drop_rooms: tuple[str, ...] = ("HQ Training Silo",)

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = ReportConfig()
