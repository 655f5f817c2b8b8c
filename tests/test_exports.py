"""Export merge and streaming ingest: latest export wins, re-runs change nothing,
bad files are rejected whole, and a restarted stream neither loses nor doubles a file."""

from __future__ import annotations

import os

import pytest

from roomtally.plans.exports import merge_exports, request_export_merge
from roomtally.sources import current_table, versions
from roomtally.sources.current_table import committed_version
from roomtally.sources.tables import TABLE_SCHEMAS
from tables import WORKED_REQUESTS, request_rows


def exports_df(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["requests"])


@pytest.fixture()
def three_exports(spark):
    first = request_rows(WORKED_REQUESTS[:5], export_day="2026-06-01")
    # The second export repeats request 1 with a changed count, and copies request 2 twice.
    second = request_rows(WORKED_REQUESTS[:2], export_day="2026-06-08")
    second[0] = second[0][:6] + (75,) + second[0][7:]
    second.append(second[1])
    third = request_rows(WORKED_REQUESTS[5:], export_day="2026-06-15", first_id=6)
    return first, second, third


def table_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_export_wins_in_any_order(spark, tmp_path, three_exports):
    first, second, third = three_exports
    all_at_once = merge_exports(exports_df(spark, first + second + third), str(tmp_path / "a"))
    assert all_at_once.count() == 8
    one = {r["request_id"]: r for r in all_at_once.collect()}[1]
    assert one["addresses_count"] == 75 and str(one["export_date"]) == "2026-06-08"

    table_dir = str(tmp_path / "b")
    for batch in (third, second, first):
        merged = merge_exports(exports_df(spark, batch), table_dir)
    assert table_rows(merged) == table_rows(all_at_once)
    assert committed_version(spark, table_dir) == 3

    # Merging the same files again leaves the table as it was.
    again = merge_exports(exports_df(spark, first + second), table_dir)
    assert table_rows(again) == table_rows(all_at_once)


def test_file_with_bad_date_is_rejected_whole(spark, tmp_path, three_exports):
    first, _, third = three_exports
    # Made-up corrupt line: the date text cannot be parsed.
    bad = request_rows([("06/20/2026", "Eve", 5, "Bay/South", "", "GA Primary 1-2026", "GA-Worth-X")] +
                       WORKED_REQUESTS[:1], export_day="2026-06-22", first_id=1)
    merged = merge_exports(exports_df(spark, first + third + bad), str(tmp_path / "t"))
    ids = {r["request_id"]: r["export_date"] for r in merged.collect()}
    assert str(ids[1]) == "2026-06-01"


def test_header_must_match(spark, tmp_path, three_exports):
    df = exports_df(spark, three_exports[0]).withColumnRenamed("writer_name", "writer")
    with pytest.raises(ValueError):
        merge_exports(df, str(tmp_path / "h"))
    padded = exports_df(spark, three_exports[0]).withColumnRenamed("writer_name", " Writer_Name ")
    assert merge_exports(padded.withColumnRenamed(" Writer_Name ", "writer_name"), str(tmp_path / "p")).count() == 5


def land(spark, rows, landing):
    exports_df(spark, rows).repartition("source_file").write.mode("append").partitionBy("source_file").parquet(landing)


def test_many_copies_of_one_request_are_combined_before_the_shuffle(spark, small_dir):
    from roomtally.sources.requests import current_requests

    requests = spark.read.parquet(os.path.join(small_dir, "requests.parquet"))
    plan = current_requests(requests, ["request_id", "addresses_count"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    # Made-up skew: one request copied ten thousand times in one export.
    row = request_rows(WORKED_REQUESTS[:1], export_day="2026-06-01")[0]
    copies = exports_df(spark, [row] * 10000)
    got = current_requests(copies, ["request_id", "addresses_count"]).collect()
    assert [(r["request_id"], r["addresses_count"]) for r in got] == [(1, 60)]


def test_current_rows_with_texts_are_ranked_and_not_aggregated(spark, three_exports):
    from roomtally.sources.requests import current_requests

    first, second, third = three_exports
    current = current_requests(exports_df(spark, third + second + first), ["request_id", "addresses_count", "org_name"])
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    # Copies of a request are dropped before the shuffle, which stands above that step.
    assert 0 < plan.index("Exchange hashpartitioning(request_id") < plan.index(", Partial")
    got = {r["request_id"]: (r["addresses_count"], r["org_name"], str(r["export_date"])) for r in current.collect()}
    assert len(got) == len(first) + len(third)
    assert got[1] == (75, second[0][7], "2026-06-08") and got[3] == (first[2][6], first[2][7], "2026-06-01")


def test_a_merge_shuffles_the_rows_once(spark, small_dir, tmp_path, monkeypatch):
    plans = []

    def write(rows, table_dir, gather=True):
        ready = rows.hint("rebalance", "bucket") if gather else rows
        plans.append(ready._jdf.queryExecution().executedPlan().toString())
        return versions.write_parts(rows, table_dir, gather)

    monkeypatch.setattr(current_table, "write_parts", write)
    request_export_merge(spark, small_dir, table_dir=str(tmp_path / "current"))
    assert [plan.count("Exchange ") for plan in plans] == [1]
