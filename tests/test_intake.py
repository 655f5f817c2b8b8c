"""Merging exports bucket by bucket, reading large CSV files in blocks, and taking in landed files.  All rows are made up."""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from roomtally.config import REQUEST_EXPORT_COLUMNS
from roomtally.plans.exports import export_rows, merge_exports
from roomtally.sources.current_table import latest_rows, read_current, rows_of_requests, upsert
from roomtally.sources.requests import REQUEST_EXPORT_SCHEMA, files_with_bad_dates, read_export_csv
from roomtally.sources.tables import TABLE_SCHEMAS
from roomtally.sources.versions import KEPT_VERSIONS, committed_version, part_paths, read_manifest, superseded_parts
from tables import EXPORT, WORKED_REQUESTS, request_rows


def rows_at(spark, day, ids, count=5):
    line = request_rows(WORKED_REQUESTS[:1], export_day=day)[0]
    rows = [(*line[:2], i, *line[3:6], count, *line[7:]) for i in ids]
    return export_rows(spark.createDataFrame(rows, TABLE_SCHEMAS["requests"]))


def stored_files(table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(f"{table}/data") for name in names if name.endswith(".parquet")}


def test_a_merge_writes_only_the_buckets_it_touches(spark, tmp_path):
    table = str(tmp_path / "table")
    first = rows_at(spark, "2026-06-01", range(1000))
    upsert(first, table, bucket_ids=10)
    before = read_manifest(spark, table, 1)["parts"]
    assert len(before) == 100
    second = rows_at(spark, "2026-06-08", [995, 999, 1001], count=7)
    merged = upsert(second, table)
    after = read_manifest(spark, table, 2)["parts"]
    assert {b for b in after if after[b] != before.get(b)} == {99, 100}
    expected = latest_rows(first.unionByName(second))
    assert sorted(merged.collect()) == sorted(expected.select(*merged.columns).collect())
    some = rows_of_requests(spark, table, spark.createDataFrame([(5,), (999,), (7777,)], "request_id long"))
    assert sorted((r.request_id, r.addresses_count) for r in some.collect()) == [(5, 5), (999, 7)]


def test_fifty_merges_need_bounded_storage(spark, tmp_path):
    table = str(tmp_path / "table")
    most = 0
    for week in range(50):
        upsert(rows_at(spark, f"20{10 + week}-06-01", [1, 2, 100 + week], count=week), table, bucket_ids=1000)
        most = max(most, len(stored_files(table)))
    assert most <= 20 and committed_version(spark, table) == 50
    assert superseded_parts(spark, table) == []
    counts = {r.request_id: r.addresses_count for r in read_current(spark, table).collect()}
    assert counts == {1: 49, 2: 49, **{100 + week: week for week in range(50)}}
    kept = range(50 - KEPT_VERSIONS + 1, 51)
    assert all(os.path.isdir(path) for v in kept for path in part_paths(table, read_manifest(spark, table, v)["parts"]))


def test_a_version_is_written_once_and_never_skips_one(spark, tmp_path):
    table = str(tmp_path / "table")
    upsert(rows_at(spark, "2026-06-01", [1]), table, version=1)
    upsert(rows_at(spark, "2026-06-08", [2]), table, version=1)
    assert [r.request_id for r in read_current(spark, table).collect()] == [1]
    with pytest.raises(ValueError, match="not committed"):
        upsert(rows_at(spark, "2026-06-08", [2]), table, version=3)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_large_file_is_read_in_blocks(spark, tmp_path, line_end):
    rng = random.Random(3)
    pieces = ['"', "\n", ",", "a", "é", "", " ", "\n\n", 'x"y']
    rows = []
    for i in range(400):
        # Names with quotes, commas and line breaks; one is longer than several blocks.
        name = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) + ("long\n" * 900 if i == 200 else "")
        rows.append([i, "VA-X", i, "2026-06-07", name, "a@example.org", 5, "Bay", 7, "", "VA Primary 1-2026", None])
    path = tmp_path / EXPORT.format("2026-06-08")
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator=line_end).writerows([REQUEST_EXPORT_COLUMNS, *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_export_csv(spark, str(path)).collect()
        blocks = spark.read.text(str(path)).rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert blocks > 20
    assert sorted((r.request_id, r.writer_name) for r in found) == [(r[2], r[4]) for r in rows]
    assert {r.source_file for r in found} == {path.name}


def test_dates_with_minutes_only_are_dates_and_hour_99_is_none(spark):
    texts = ["2026-06-08T10:15", "2026-06-08", "2026-06-08 10:15:00+02:00", "2026-06-08 99:99:99", "2026-02-30", "2026-06-08 10", None]
    table = spark.createDataFrame([(t, str(t)) for t in texts], "created_at string, source_file string")
    assert {r[0] for r in files_with_bad_dates(table).collect()} == {"2026-06-08 99:99:99", "2026-02-30", "2026-06-08 10", "None"}


def land_csv(folder, day, rows, header=REQUEST_EXPORT_COLUMNS):
    folder.mkdir(exist_ok=True)
    with open(folder / EXPORT.format(day), "w", encoding="utf-8", newline="") as out:
        csv.writer(out).writerows([header, *rows])
