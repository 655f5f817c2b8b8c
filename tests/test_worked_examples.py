"""Small hand-computed reports over made-up rows written as a data folder."""

from __future__ import annotations

import datetime as dt

import pytest

from roomtally.plans import coverage, periods, size_mix
from tables import SNAPSHOT, STATES, WORKED_REQUESTS, request_rows, write_folder


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    # Made-up roster: one organizer for the comma room, none for the others.
    users = [
        (1, "Olu", "olu@example.org", "organizer", True, "North, East", dt.datetime(2026, 1, 1)),
        (2, "Ann", "ann@example.org", "writer", True, "North, East", dt.datetime(2026, 1, 1)),
    ]
    snapshot = [
        # Made-up inventory rows: (campaign id, factory, name, total, available, to rooms, to writers, locked).
        (1, "VA Primary 1-2026", "VA-Arlington", 200, 175, 25, 10, False),
        (2, "VA Primary 1-2026", "VA-Fairfax", 200, 173, 27, 27, False),
        (3, "GA General 2-2026", "GA-Clayton", 100, 0, 100, 90, True),
        (4, "GA General 2-2026", "GA-Worth", 300, 100, 200, 110, True),
        (5, "GA Pledge 3-2026", "GA-Cobb", 0, 0, 0, 0, False),
        (6, None, "NC-Wake", 50, 50, 0, 0, False),
        (7, "VA Primary 1-2026", "VA-Test County", 50, 50, 0, 0, False),
    ]
    counts = [(*r, SNAPSHOT.format("2026-03-23")) for r in snapshot]
    # An older snapshot that the default (latest) choice must ignore.
    counts.append((8, "VA Primary 1-2026", "VA-Old", 999, 0, 0, 0, False, SNAPSHOT.format("2026-03-16")))
    return write_folder(
        spark, folder,
        requests=request_rows(WORKED_REQUESTS), users=users, state_codes=STATES, address_counts=counts,
    )


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rooms_by_week(spark, worked):
    got = rows(periods.rooms_by_period(spark, worked, "W"), "org_name", "period", "addresses")
    assert got == sorted([
        ("Bay-South", "All", 40), ("Bay-South", "2026-06-14", 40),
        ("North- East", "All", 1160), ("North- East", "2026-06-14", 1000),
        ("North- East", "2026-06-07", 60), ("North- East", "2026-05-31", 100),
        ("All", "All", 1200), ("All", "2026-06-14", 1040), ("All", "2026-06-07", 60), ("All", "2026-05-31", 100),
    ])


def test_grand_totals_skip_null_keys(spark, worked):
    masters = periods.masters_by_period(spark, worked, "W")
    campaigns = periods.campaigns_by_period(spark, worked, "W")

    def total(df, keys):
        return [r["addresses"] for r in df.collect() if all(r[k] == "All" for k in keys)]

    assert total(masters, ["election", "master_campaign", "period"]) == [1200]
    # The Statewide campaign has no dash, so it is in no row of the campaign table.
    assert total(campaigns, ["election", "master_campaign", "parent_campaign_name", "period"]) == [1160]


def test_margins_equal_the_sum_of_cells(spark, worked):
    table = periods.room_writers_by_period(spark, worked, "W").collect()
    cells = [r for r in table if "All" not in (r["team_name"], r["writer_name"], r["period"])]
    for r in table:
        if r["period"] == "All" and r["team_name"] != "All":
            want = sum(c["addresses"] for c in cells if c["org_name"] == r["org_name"]
                       and c["team_name"] == r["team_name"] and c["writer_name"] == r["writer_name"])
            assert r["addresses"] == want


def test_size_mix(spark, worked):
    got = {r["room"]: r for r in size_mix.size_mix_report(spark, worked).collect()}
    assert [got["All"][c] for c in ("addresses", "requests", "small", "large")] == [1300, 7, 5, 1]
    assert [got["All"][c] for c in ("pct_small", "pct_large", "pct_small_quant", "pct_large_quant")] == [71.4, 14.3, 15.4, 76.9]
    assert [got["North- East"][c] for c in ("pct_small", "pct_large", "pct_small_quant", "pct_large_quant")] == [33.3, 33.3, 5.2, 86.2]
    assert [got["Bay-South"][c] for c in ("pct_small", "pct_large", "pct_small_quant", "pct_large_quant")] == [100.0, 0.0, 100.0, 0.0]
    order = rows(size_mix.size_mix_order(spark, worked), "position", "room")
    assert order == [(1, "All"), (2, "North- East"), (3, "Bay-South")]


def test_coverage_gaps(spark, worked):
    got = rows(coverage.coverage_gap_report(spark, worked), "state", "room", "organizer_emails")
    assert got == [("GA", "HQ Test Silo", ""), ("NC", "HQ Test Silo", ""), ("NC", "North- East", "olu@example.org")]
