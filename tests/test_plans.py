"""Plan shape: built-in expressions only, pruned scans, and a fixed number of shuffles
whatever the number of rooms."""

from __future__ import annotations

import pytest

from roomtally.plans import coverage, periods


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [periods.room_writers_by_period, coverage.coverage_gap_report,
     ],
)
def test_no_python_in_plans(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(periods.rooms_by_period(spark, small_dir))
    assert "writer_email" not in text and "org_id" not in text


def test_room_pivot_shuffles_three_times(spark, small_dir):
    # Current rows, finest-grain cells, then the margins: all rooms in one job.
    text = plan_text(periods.room_team_sums(spark, small_dir))
    assert text.count("Exchange hashpartitioning") == 3


def _jobs(spark, group, action):
    spark.sparkContext.setJobGroup(group, group)
    try:
        action()
    finally:
        spark.sparkContext.setJobGroup("", "")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_rooms(spark, small_dir, data_dir, tmp_path):
    from tables import WORKED_REQUESTS, request_rows, write_folder

    two_rooms = write_folder(spark, str(tmp_path / "two"), requests=request_rows(WORKED_REQUESTS))
    counts = {
        folder: _jobs(spark, f"rooms-{i}", lambda f=folder: periods.room_team_sums(spark, f).collect())
        for i, folder in enumerate([two_rooms, small_dir, data_dir])
    }
    assert len(set(counts.values())) == 1, counts


@pytest.mark.parametrize(
    "query",
    [coverage.coverage_gap_report, coverage.room_profiles],
)
def test_no_product_joins(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_delivery_plan_has_no_product_joins(spark, small_dir):
    from roomtally.plans import routing
    from roomtally.sources.tables import load_table

    for test_mode in (False, True):
        plan = routing.delivery_plan(
            load_table(spark, small_dir, "report_files"),
            load_table(spark, small_dir, "users"),
            load_table(spark, small_dir, "recipients"),
            test_mode,
        )
        text = plan_text(plan)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
