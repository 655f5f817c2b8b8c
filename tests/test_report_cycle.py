"""Reports from CSV exports, from a merged table, and a room's finished workbook, on made-up requests."""

from __future__ import annotations

import csv

import pytest

from roomtally.__main__ import parse_args, run
from roomtally.config import REQUEST_EXPORT_COLUMNS
from roomtally.plans import coverage, periods, size_mix
from roomtally.plans.exports import request_export_merge
from roomtally.sources.current_table import CURRENT_TABLE_SETTING
from tables import EXPORT, SNAPSHOT, WORKED_REQUESTS, request_rows


def write_csv(path, header, rows):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows([header, *rows])
    return str(path.parent)


@pytest.fixture
def csv_exports(tmp_path):
    rows = [list(r[:-1]) for r in request_rows(WORKED_REQUESTS)]
    rows[0][4] = "Ann\nof the \"North\", East"  # made-up name over two lines
    snapshot = ["Factory", "Name", "Total Addresses", "Available Addresses", "Assigned to Organizations", "Assigned to Writers", "Is Locked"]
    users = [["Jo", "jo@example.org", "organizer", "true", "North, East"], ["Al", "al@example.org", "writer", "true", "Bay/South"]]
    return rows, [
        write_csv(tmp_path / "address_counts" / SNAPSHOT.format("2026-06-08"), snapshot, [["VA Primary 1-2026", "VA-Arlington", 200, 175, 25, 10, "false"]]),
        write_csv(tmp_path / "users" / "users.csv", ["name", "email", "role", "is_active", "organization"], users),
    ]


def test_command_line_takes_csv_exports(spark, tmp_path, csv_exports):
    write_csv(tmp_path / "requests" / EXPORT.format("2026-06-15"), REQUEST_EXPORT_COLUMNS, csv_exports[0])
    args = parse_args(["--data", str(tmp_path), "--out", str(tmp_path / "out"), "--csv"])
    assert run(spark, args) == {"reports": 3}


def test_request_reports_read_the_merged_table_of_the_session(spark, small_dir, tmp_path):
    queries = (periods.room_team_sums, size_mix.size_mix_report, coverage.observed_states)
    expected = [sorted(map(repr, q(spark, small_dir).collect())) for q in queries]
    table = str(tmp_path / "current")
    request_export_merge(spark, small_dir, table_dir=table)
    spark.conf.set(CURRENT_TABLE_SETTING, table)
    try:
        assert [sorted(map(repr, q(spark, small_dir).collect())) for q in queries] == expected
        plan = periods.room_team_sums(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(CURRENT_TABLE_SETTING)
    assert "hashpartitioning(request_id" not in plan
