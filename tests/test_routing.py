"""Delivery plan and notices on a made-up report listing, roster and recipient lists."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roomtally.plans import routing
from tables import write_folder

T = dt.datetime(2026, 6, 8, 9, 0)
RUN = "/shared/reports/requests-2026-06-08-W/"


@pytest.fixture(scope="module")
def listing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("routing"))
    # Made-up report files, roster and recipient lists.
    files = [
        (RUN + "Smith- Jane Request Summary 2026-06-08-W.xlsx", 10, T),
        (RUN + "Bay-South Request Summary 2026-06-08-W.xlsx", 10, T),
        (RUN + "Quiet Room Request Summary 2026-06-08-W.xlsx", 10, T),
        (RUN + "~$Bay-South Request Summary 2026-06-08-W.xlsx", 1, T),
        (RUN + "Orgwide Summary 2026-06-08-W.xlsx", 10, T),
        (RUN + "notes.csv", 1, T),
    ]
    users = [
        (1, "Jane", "jane@example.org", "organizer", True, "Smith, Jane", T),
        (2, "Jane", "jane@example.org", "organizer", True, "Smith, Jane", T),
        (3, "Bo", "bo@example.org", "organizer", True, "Bay/South", T),
        (4, "Old", "old@example.org", "organizer", False, "Bay/South", T),
        (5, "Wri", "wri@example.org", "writer", True, "Bay/South", T),
    ]
    recipients = [
        ("ops@example.org", "Ops", "core", True),
        ("lead@example.org", "Lead", "core", True),
        ("gone@example.org", "Gone", "core", False),
        ("qa@example.net", "QA", "test", True),
        ("lead@example.org", "Lead", "test", True),
    ]
    return write_folder(spark, folder, report_files=files, users=users, recipients=recipients)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_plan_routes_rooms_to_organizers_and_admin_to_core(spark, listing):
    plan = rows(routing.report_delivery_plan(spark, listing), "room", "email", "is_admin")
    assert plan == sorted([
        ("Bay-South", "bo@example.org", False),
        ("Quiet Room", None, False),
        ("Smith- Jane", "jane@example.org", False),
        ("Smith- Jane", "jane@example.org", False),
        ("Orgwide Summary 2026-06-08-W", "ops@example.org", True),
        ("Orgwide Summary 2026-06-08-W", "lead@example.org", True),
    ], key=lambda r: tuple("" if x is None else str(x) for x in r))


def test_comma_only_matching_loses_slash_rooms(spark, listing):
    plan = rows(routing.room_report_routing(spark, listing, comma_only=True), "room", "email")
    assert ("Bay-South", None) in plan and ("Smith- Jane", "jane@example.org") in plan


def test_test_run_with_room_limit(spark, listing):
    plan = routing.report_delivery_plan(spark, listing, test_mode=True, room_limit=2)
    got = rows(plan, "room", "email", "is_admin")
    assert got == sorted([
        ("Bay-South", "lead@example.org", False), ("Bay-South", "qa@example.net", False),
        ("Quiet Room", "lead@example.org", False), ("Quiet Room", "qa@example.net", False),
        ("Orgwide Summary 2026-06-08-W", "lead@example.org", True),
    ])
    # Skipped organizers match rooms with only the comma replaced, so Bay/South's
    # organizer is not found for the first two rooms; the third room's is.
    assert rows(routing.skipped_recipients(spark, listing, room_limit=2), "room", "email") == []
    skipped = rows(routing.skipped_recipients(spark, listing, room_limit=3), "room", "email")
    assert skipped == [("Smith- Jane", "jane@example.org")]


def test_notices(spark, listing):
    plan = routing.delivery_plan(*(spark.read.parquet(f"{listing}/{t}.parquet") for t in ("report_files", "users", "recipients")))
    stored = plan.where("room = 'Bay-South' or is_admin").select("path").distinct().withColumn("file_id", F.lit(7).cast("long"))
    messages = {"weekly": ("Here it is.\nEnjoy", "Weekly"), "monthly": ("", "Monthly")}
    notices = {(r["path"].rsplit("/", 1)[1], r["email"]): r for r in routing.render_notices(plan, stored, messages, "x/").collect()}
    room = notices[("Bay-South Request Summary 2026-06-08-W.xlsx", "bo@example.org")]
    assert room["notify"] and room["subject"] == "Weekly — Bay-South" and room["link"] == "x/7"
    assert room["body"].startswith("Here it is.<br>Enjoy") and "x/7" in room["body"] and "bo@example.org" in room["body"]
    assert notices[("Orgwide Summary 2026-06-08-W.xlsx", "ops@example.org")]["subject"] == "Weekly"
    never_stored = [r for r in notices.values() if r["link"] is None]
    assert never_stored and not any(r["notify"] or r["body"] for r in never_stored)
    assert not any(r["notify"] for r in routing.render_notices(plan, stored, messages, send=False).collect())


def test_test_run_without_a_test_list_plans_nobody(spark, listing):
    files, users, recipients = (spark.read.parquet(f"{listing}/{t}.parquet") for t in ("report_files", "users", "recipients"))
    plan = routing.delivery_plan(files, users, recipients.where("list_kind != 'test'"), test_mode=True).collect()
    assert plan and all(r["email"] is None and not r["is_admin"] for r in plan)


def test_each_report_meets_each_address_once(spark):
    reports = spark.createDataFrame([("a.xlsx", "A"), ("b.xlsx", "B")], "path string, room string")
    emails = spark.createDataFrame([(f"p{i}@example.org",) for i in range(23)], "email string")
    attached = {(r["path"], r["email"]) for r in routing.attach_list(reports, emails).collect()}
    assert len(attached) == routing.attach_list(reports, emails).count() == 46
    assert routing.attach_list(reports, emails.limit(0)).count() == 0
