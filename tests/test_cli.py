"""The command-line report cycle on the small tables."""

from __future__ import annotations

from roomtally.__main__ import parse_args, run


def test_full_cycle(spark, small_dir, tmp_path):
    args = parse_args(["--data", small_dir, "--out", str(tmp_path / "run"), "--by", "m"])
    counts = run(spark, args)
    assert counts["current_requests"] > 0 and counts["delivery_plan"] > 0
    assert {k for k in counts if k.startswith("rooms/")} == {
        "rooms/campaigns_w_totals", "rooms/campaigns", "rooms/team_sums", "rooms/teams_w_writers",
        "rooms/teams_w_counts", "rooms/team_by_campaigns", "rooms/teams_w_writers_by_campaign", "rooms/team_sheets",
        "rooms/titles",
    }
    # A second cycle over the same exports merges into the same table and changes nothing.
    again = run(spark, parse_args(["--data", small_dir, "--out", str(tmp_path / "run2"), "--by", "m",
                                   "--current", str(tmp_path / "run" / "current_requests")]))
    assert again == counts
