"""Build small input tables for tests and write them as a data folder."""

from __future__ import annotations

import os

from roomtally.sources.tables import TABLE_SCHEMAS

EXPORT = "all-parent-campaigns-requests-{}.csv"
SNAPSHOT = "parent-campaign-address-counts-{}.csv"

# Made-up request lines for the tests: (created_at, writer, count, room, team, factory, campaign).
WORKED_REQUESTS = [
    ("2026-06-07", "Ann", 60, "North, East", "", "VA Primary 1-2026", "VA-Arlington-CD8"),
    ("2026-06-08", "Ann", 1000, "North, East", "", "VA Primary 1-2026", "VA-Arlington-CD9"),
    ("2026-05-31", "Bo", 100, "North, East", "A/B: C", "GA General Runoff 2-2026", "GA-Clayton-GOTV"),
    ("2026-06-08", "Cy", 40, "Bay/South", "Blue", "GA Pledge 3-2026", "GA Statewide"),
    ("2026-06-08", "Di", 10, "HQ Test Silo", "Blue", "VA Primary 1-2026", "VA-Arlington-CD8"),
    ("2026-06-08", "Cy", 20, "Bay/South", "Blue", "VA Contest 1-2026", "VA-Loudoun-GOTV"),
    ("2026-06-08 10:15:00", "Cy", 30, "Bay/South", "Blue", "", "NC-Wake-GOTV"),
    ("2025-12-31", "Cy", 50, "Bay/South", "Blue", "GA General 9-2025", "GA-Worth-GOTV"),
]

STATES = [("VA", "state"), ("GA", "state"), ("NC", "state"), ("AZ", "state"), ("DC", "district")]


def request_rows(lines, export_day="2026-06-15", first_id=1):
    """Export rows for ``lines``; ids count up from ``first_id``."""
    rows = []
    for i, (created, writer, count, room, team, factory, campaign) in enumerate(lines):
        rid = first_id + i
        rows.append((100 + rid, campaign, rid, created, writer, f"{writer.lower()}@example.org", count,
                     room, 7, team, factory, None if factory == "" else 11, EXPORT.format(export_day)))
    return rows


def write_folder(spark, folder: str, **tables) -> str:
    """Write each given table (name=list of rows) as ``<folder>/<name>.parquet``; tables not
    given are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
