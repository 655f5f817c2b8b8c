"""Column functions on hand-picked values, including edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roomtally.functions import (
    classify_election,
    default_label,
    normalize_email,
    parse_day,
    safe_room_name,
    safe_team_name,
    short_campaign,
    state_prefix,
    week_ending,
    week_start,
    weekday,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,day,wd,ending,start",
    [
        ("2026-06-07", dt.date(2026, 6, 7), 6, dt.date(2026, 6, 7), dt.date(2026, 6, 1)),
        ("2026-06-08", dt.date(2026, 6, 8), 0, dt.date(2026, 6, 14), dt.date(2026, 6, 8)),
        ("2026-06-10 23:59:59", dt.date(2026, 6, 10), 2, dt.date(2026, 6, 14), dt.date(2026, 6, 8)),
        ("2025-12-31", dt.date(2025, 12, 31), 2, dt.date(2026, 1, 4), dt.date(2025, 12, 29)),
    ],
)
def test_calendar(spark, text, day, wd, ending, start):
    d = parse_day("v")
    assert one(spark, d, text) == day
    assert one(spark, weekday(d), text) == wd
    assert one(spark, week_ending(d), text) == ending
    assert one(spark, week_start(d), text) == start


@pytest.mark.parametrize(
    "name,short",
    [
        ("VA-Arlington-CD8", "VA-Arlington"),
        ("WI-Hargar-CD-9", "WI-Hargar"),
        ("GA-Clayton", "GA-Clayton"),
        ("GA Statewide GOTV", None),
        ("-x", "-x"),
        ("", None),
        (None, None),
    ],
)
def test_short_campaign(spark, name, short):
    assert one(spark, short_campaign("v"), name) == short


@pytest.mark.parametrize(
    "factory,election",
    [
        ("GA General Runoff 2-2026", "General"),
        ("VA Primary 1-2026", "Primary"),
        ("Courtland 1-2026", "Primary"),
        ("Generally Speaking", "General"),
        ("GA Redistricting 6-2026", "Primary"),
        ("GA Pledge 3-2026", "General"),
        ("", "General"),
    ],
)
def test_classify_election(spark, factory, election):
    assert one(spark, classify_election("v"), factory) == election


def test_names(spark):
    assert one(spark, safe_room_name("v"), "Smith, Jane/O'Neil") == "Smith- Jane-O-Neil"
    assert one(spark, safe_room_name("v", comma_only=True), "Smith, Jane/O") == "Smith- Jane/O"
    assert one(spark, safe_team_name("v"), "A/B: C\\D") == "A-B- C-D"
    assert one(spark, default_label("v"), "") == " No Team"
    assert one(spark, default_label("v"), "Blue") == "Blue"
    assert one(spark, state_prefix("v"), "ga-Worth") == "GA"
    # Replacing never changes the length of a name.
    assert one(spark, F.length(safe_team_name("v")), "a,b:c\\d/é'") == 10
    assert one(spark, safe_room_name("v"), "Zoë & Co") == "Zoë & Co"
    assert one(spark, safe_room_name("v"), None) is None


@pytest.mark.parametrize(
    "email,normalized",
    [
        ("ann+tag@Mail.Example.com", "ann@Mail.Example.com"),
        ("ann+a+b@mail.example.com", "ann@mail.example.com"),
        ("ann+tag@example.org", "ann+tag@example.org"),
        ("ann@mail.example.com", "ann@mail.example.com"),
        ("no-at-sign", "no-at-sign"),
    ],
)
def test_normalize_email(spark, email, normalized):
    assert one(spark, normalize_email("v", ["mail.example.com"]), email) == normalized
