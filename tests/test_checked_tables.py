"""Renamed columns, rooms with awkward names, and what writers and exports did, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from roomtally.plans import coverage, exports, periods, request_views, roster, writers
from roomtally.sources.tables import TABLE_SCHEMAS
from tables import WORKED_REQUESTS, request_rows, write_folder

VA = ("VA Primary 1-2026", "VA-Arlington-CD8")


def folder_with_columns(spark, path, name, rows, change):
    """A data folder whose table ``name`` is stored with changed columns."""
    os.makedirs(path)
    change(spark.createDataFrame(rows, TABLE_SCHEMAS[name])).write.parquet(os.path.join(path, f"{name}.parquet"))
    return str(path)


def test_renamed_export_column_is_reported_and_rejected(spark, tmp_path):
    rows = request_rows(WORKED_REQUESTS)
    bad = folder_with_columns(spark, tmp_path / "a", "requests", rows, lambda t: t.withColumnRenamed("writer_name", "writer"))
    assert [(r.ok, r.missing) for r in request_views.header_check(spark, bad).collect()] == [(False, "writer_name")]
    for query in (exports.request_export_merge, periods.rooms_by_period):
        with pytest.raises(ValueError, match="writer_name"):
            query(spark, bad)
    padded = folder_with_columns(spark, tmp_path / "b", "requests", rows, lambda t: t.withColumnRenamed("writer_name", " Writer_Name "))
    assert all(r.ok for r in request_views.header_check(spark, padded).collect())
    assert {r.writer_name for r in exports.request_export_merge(spark, padded).collect()} == {"Ann", "Bo", "Cy", "Di"}


def test_roster_needs_its_required_columns_only(spark, tmp_path):
    # Made-up roster entry.
    rows = [(1, "Olu", "olu@example.org", "organizer", True, "Bay", dt.datetime(2026, 1, 1))]
    short = folder_with_columns(spark, tmp_path / "a", "users", rows, lambda t: t.drop("user_id", "created_at"))
    assert [r.name for r in roster.roster_load(spark, short).collect()] == ["Olu"]
    bad = folder_with_columns(spark, tmp_path / "b", "users", rows, lambda t: t.drop("is_active"))
    with pytest.raises(ValueError, match="is_active"):
        roster.roster_load(spark, bad)


def test_organizers_without_a_room_are_in_no_contact_list(spark, tmp_path):
    # Made-up organizers.
    rows = [(i, "Olu", f"{i}@example.org", "organizer", True, room, dt.datetime(2026, 1, 1)) for i, room in enumerate(["Bay", None])]
    folder = write_folder(spark, str(tmp_path / "in"), users=rows)
    assert [tuple(r) for r in coverage.organizer_contacts(spark, folder).collect()] == [("Bay", "0@example.org", "Olu")]


def test_exports_show_what_they_changed(spark):
    day = ("2026-06-01", "Ann", 10, "Bay", "", *VA)
    first = request_rows([day, day], export_day="2026-06-08")
    # One request repeated, one corrected and copied, one new.
    second = request_rows([day, (*day[:2], 25, *day[3:]), ("2026-06-09", *day[1:])], export_day="2026-06-15")
    table = spark.createDataFrame(first + second + second[1:2], TABLE_SCHEMAS["requests"])
    found = {str(r.export_date): tuple(r)[2:] for r in exports.export_changes(table).collect()}
    assert found == {
        "2026-06-08": (2, 2, 0, 0, 20, dt.date(2026, 6, 1)),
        "2026-06-15": (3, 1, 1, 1, 25, dt.date(2026, 6, 9)),
    }


def test_writers_are_followed_by_email_in_any_case(spark, tmp_path):
    # Made-up writers: one active in both periods, one only before, one who never requested.
    lines = [("2026-06-30", "Ann", 5, "Bay", "", *VA), ("2026-06-02", "Ann", 6, "Bay", "", *VA), ("2026-05-06", "Bo", 7, "Bay", "", *VA),
             ("2026-05-05", "Cy", 8, "Hill", "", *VA)]
    joined = dt.datetime(2026, 1, 1, 9)
    people = ("ANN@example.org", "bo@example.org", "cy@example.org", "new@example.org", "")
    users = [(i, None, email, "writer", True, "Bay/1", joined) for i, email in enumerate(people)]
    folder = write_folder(spark, str(tmp_path / "in"), requests=request_rows(lines), users=users)
    found = {r.room: tuple(r)[2:] for r in writers.writer_activity(spark, folder).collect()}
    assert found == {"Bay": (1, 2, 1), "Hill": (0, 0, 0)}
    rows = {r.user_id: (r.requests, r.addresses, str(r.last_request)) for r in writers.writer_follow_up(spark, folder).collect()}
    assert rows == {0: (2, 11, "2026-06-30"), 1: (1, 7, "2026-05-06"), 2: (1, 8, "2026-05-05"), 3: (0, 0, "None"), 4: (0, 0, "None")}
