"""Totals kept up to date by exports, past runs rebuilt, and notices planned once."""

from __future__ import annotations

import os

import pytest

from comparison import assert_same, duck
from roomtally.plans import notice_ledger, running_totals, size_mix
from roomtally.plans.exports import export_rows
from roomtally.plans.sql import WEEK_PERIOD, with_clean
from roomtally.sources.tables import TABLE_SCHEMAS, load_table
from tables import EXPORT, WORKED_REQUESTS, request_rows, write_folder

VA = ("VA Primary 1-2026", "VA-Arlington-CD8")


def as_of(small_dir, day, body):
    """Rows of a statement over the clean requests of the exports up to ``day``."""
    con = duck(small_dir)
    con.execute(f"CREATE TABLE known AS SELECT * FROM requests WHERE source_file <= '{EXPORT.format(day)}'")
    return con.sql(with_clean(body).replace("FROM requests r", "FROM known r")).fetchall()


def test_restatements_match_the_reports_before_and_after(spark, small_dir):
    found = {}
    for row in running_totals.report_restatements(spark, small_dir).collect():
        found.setdefault(str(row.export_date), {})[row.org_name, row.period] = tuple(row)[3:]
    report, seen = {}, set()
    days = [r[0] for r in duck(small_dir).sql("SELECT DISTINCT substr(source_file, length(source_file) - 13, 10) FROM requests ORDER BY 1").fetchall()]
    for day in days:
        lines = as_of(small_dir, day, f"SELECT org_name, {WEEK_PERIOD}, request_id, addresses_count FROM clean_requests")
        known = duck(small_dir).sql(f"SELECT DISTINCT request_id FROM requests WHERE source_file <= '{EXPORT.format(day)}'").fetchall()
        new_report, from_new = {}, {}
        for room, week, request, n in lines:
            new_report[room, week] = new_report.get((room, week), 0) + n
            if request not in seen:
                from_new[room, week] = from_new.get((room, week), 0) + n
        expected = {}
        for key in report.keys() | new_report.keys():
            old, new = report.get(key), new_report.get(key)
            if old != new:
                added = from_new.get(key, 0)
                expected[key] = (old, new, added, (new or 0) - (old or 0) - added)
        assert found.get(day, {}) == expected, day
        report, seen = new_report, {r[0] for r in known}
    assert len(found) > 10


def test_repeated_call_after_a_stop_changes_nothing(spark, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    rows = spark.createDataFrame(request_rows(WORKED_REQUESTS), TABLE_SCHEMAS["requests"])

    def stop(*_, **__):
        raise RuntimeError("stopped")

    monkeypatch.setattr(running_totals, "upsert", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        running_totals.add_exports(rows, state)
    monkeypatch.undo()
    running_totals.add_exports(rows, state)
    running_totals.add_exports(rows, state)
    assert running_totals.read_totals(spark, state).agg({"addresses_count": "sum"}).first()[0] == 1200


def test_ledger_matches_its_statement_and_plans_nothing_twice(spark, small_dir, tmp_path):
    ledger = str(tmp_path / "ledger")
    assert_same(notice_ledger.notice_ledger(spark, small_dir, ledger), small_dir, notice_ledger.NOTICE_LEDGER_SQL)
    due = notice_ledger.due_notices(*(load_table(spark, small_dir, t) for t in ("report_files", "report_links", "users", "recipients")))
    assert notice_ledger.plan_new_notices(due, ledger).count() == 0
    # A made-up report that was stored since.
    more = due.limit(1).selectExpr("concat(path, '.new') AS path", "email", "subject", "link")
    assert notice_ledger.plan_new_notices(due.union(more).union(more), ledger).count() == 1


def test_small_share_of_a_size_mix_report_is_rounded_by_its_tenths(spark, tmp_path):
    lines = [("2026-06-08", "Ann", 5 if i < 17 else 500, "Bay", "", *VA) for i in range(2000)]
    folder = write_folder(spark, str(tmp_path / "in"), requests=request_rows(lines))
    assert {r.pct_small for r in size_mix.size_mix_report(spark, folder).collect()} == {0.8}


def test_lines_and_the_rows_they_replace_meet_in_one_shuffle(spark, small_dir):
    lines = export_rows(load_table(spark, small_dir, "requests"))
    signed = running_totals.signed_lines(lines, lines.limit(0))
    plan = signed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "writer_email" not in plan
