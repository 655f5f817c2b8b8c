"""Invariants across reports: room totals add up to the organisation total, and results do
not depend on how the input is split into files."""

from __future__ import annotations

import os

from roomtally.plans import periods


def test_room_totals_add_up_to_the_organisation_total(spark, small_dir):
    rooms = periods.room_team_sums(spark, small_dir).collect()
    org = periods.rooms_by_period(spark, small_dir).collect()
    room_totals = sum(r["addresses"] for r in rooms if r["team_name"] == "All" and r["period"] == "All")
    grand = [r["addresses"] for r in org if r["org_name"] == "All" and r["period"] == "All"]
    assert grand == [room_totals]
    per_room = {r["org_name"]: r["addresses"] for r in org if r["period"] == "All" and r["org_name"] != "All"}
    assert per_room == {r["org_name"]: r["addresses"] for r in rooms if r["team_name"] == "All" and r["period"] == "All"}
