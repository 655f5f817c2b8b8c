"""Reading exports from CSV, listing report files, and numbering rows across partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roomtally.operators.ordering import global_position
from roomtally.sources.reports import list_report_files, manifest
from roomtally.sources.requests import export_name, header_report, read_export_csv

HEADER = ("parent_campaign_id,parent_campaign_name,request_id,created_at,writer_name,writer_email,"
          "addresses_count,org_name,org_id,team_name,factory_name,factory_id")


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_export_csv_keeps_blanks_and_text(spark, tmp_path):
    path = str(tmp_path / "exports" / "all-parent-campaigns-requests-2026-06-08.csv")
    # Made-up export lines: a quoted room with a comma, a blank team and factory, and NA as text.
    write_text(path, HEADER + "\n"
               '101,VA-Arlington-CD8,1,2026-06-07,Ann ,ann@example.org,60,"North, East",7,,VA Primary 1-2026,11\n'
               '102,NA,2,2026-06-08 10:00:00,NA,na@example.org,5,Bay,7,Blue,,\n')
    df = read_export_csv(spark, path)
    rows = {r["request_id"]: r for r in df.collect()}
    assert rows[1]["org_name"] == "North, East" and rows[1]["team_name"] == "" and rows[1]["writer_name"] == "Ann "
    assert rows[2]["factory_name"] == "" and rows[2]["parent_campaign_name"] == "NA"
    assert rows[2]["source_file"] == "all-parent-campaigns-requests-2026-06-08.csv"
    assert [r["ok"] for r in header_report(df).collect()] == [True]


def test_export_csv_header_is_checked(spark, tmp_path):
    good = HEADER.replace("writer_name", " Writer_Name ")
    path = str(tmp_path / "a" / "all-parent-campaigns-requests-2026-06-08.csv")
    write_text(path, good + "\n101,VA-X-Y,1,2026-06-07,Ann,a@example.org,60,Bay,7,,VA Primary 1-2026,11\n")
    assert read_export_csv(spark, path).count() == 1
    bad = HEADER.replace("writer_name,writer_email", "writer_email,writer_name")
    path = str(tmp_path / "b" / "all-parent-campaigns-requests-2026-06-08.csv")
    write_text(path, bad + "\n")
    with pytest.raises(ValueError):
        read_export_csv(spark, path)


def test_report_listing_skips_lock_files(spark, tmp_path):
    run = tmp_path / "requests-2026-06-08-M"
    for name in ("North- East Request Summary 2026-06-08-M.xlsx", "~$North- East Request Summary 2026-06-08-M.xlsx",
                 "Orgwide Summary 2026-06-08-M.xlsx", "stray copy.csv"):
        write_text(str(run / name), "x")
    listed = manifest(list_report_files(spark, str(tmp_path))).collect()
    got = sorted((r["room"], r["cadence"], r["is_admin"]) for r in listed)
    assert got == [("North- East", "monthly", False), ("Orgwide Summary 2026-06-08-M", "monthly", True)]


def test_global_position_is_consecutive_across_partitions(spark):
    df = spark.range(0, 20000, numPartitions=7).select(((F.col("id") * 7919) % 20000).alias("k"))
    numbered = global_position(df.repartition(5), [F.col("k").desc()]).collect()
    assert sorted(r["position"] for r in numbered) == list(range(1, 20001))
    assert all(r["position"] == 20000 - r["k"] for r in numbered)


def test_bad_header_files_can_be_left_out(spark, tmp_path):
    folder = tmp_path / "mixed"
    good = str(folder / "all-parent-campaigns-requests-2026-06-08.csv")
    write_text(good, '"' + HEADER.replace(",", '","') + '"\n101,VA-X-Y,1,2026-06-07,Ann,a@example.org,60,Bay,7,,VA Primary 1-2026,11\n')
    bad = str(folder / "all-parent-campaigns-requests-2026-06-15.csv")
    write_text(bad, HEADER.replace("org_name,org_id", "org_id,org_name") + "\n102,VA-X-Y,2,2026-06-14,Bo,b@example.org,5,7,Bay,,VA Primary 1-2026,11\n")
    from roomtally.sources.requests import csv_header_report

    report = {r["file_path"].rsplit("/", 1)[1]: (r["ok"], r["missing"]) for r in csv_header_report(spark, [good, bad]).collect()}
    assert report == {
        "all-parent-campaigns-requests-2026-06-08.csv": (True, ""),
        "all-parent-campaigns-requests-2026-06-15.csv": (False, "org_name, org_id"),
    }
    with pytest.raises(ValueError):
        read_export_csv(spark, [good, bad])
    kept = read_export_csv(spark, [good, bad], bad_header="drop").collect()
    assert [r["request_id"] for r in kept] == [1]


def test_export_names_need_no_pattern_search(spark):
    names = {
        "file:/in/all-2026-01-05.csv": "all-2026-01-05.csv",
        "file:/in/source_file=all-2026-01-05.csv/part-0.csv": "all-2026-01-05.csv",
        "file:/in/all-2026-01-05.csv/part-0.parquet": "all-2026-01-05.csv",
        "file:/in/day=all.csv/more/part-0.csv": "part-0.csv",
        "file:/in/source_file=.csv/part-0.csv": "part-0.csv",
        "/all.csv": "all.csv",
    }
    named = spark.createDataFrame([(p,) for p in names], "path string").select("path", export_name("path").alias("name"))
    assert {r.path: r.name for r in named.collect()} == names
    # It runs on every row, and a search takes time that grows with the square of the path's length.
    assert "regexp" not in named._jdf.queryExecution().optimizedPlan().toString()
