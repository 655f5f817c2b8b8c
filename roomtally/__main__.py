"""Run a full report cycle from the command line (or through spark-submit).

    python -m roomtally --data /exports --out /reports/2026-06-08 --by W [--current /tables/current]

Steps: merge the export files into the current-requests table (``--current``, default
``<out>/current_requests``), build every room's report and the organisation-wide
report from it, and write the delivery plan of the report listing in ``--data``.
Each output is a new run folder below ``<out>/rooms``, ``<out>/admin`` and
``<out>/delivery_plan``; the newest run is the published one, nothing is deleted.
Prints one line per written table with its row count.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roomtally.plans import outputs, routing
from roomtally.plans.csv_cycle import run_csv_cycle
from roomtally.plans.exports import merge_exports
from roomtally.sources.storage import new_run, publish_run, write_and_read
from roomtally.sources.tables import load_table


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="roomtally", description="Build the weekly or monthly request reports.")
    parser.add_argument("--data", required=True, help="folder with the export tables as Parquet")
    parser.add_argument("--out", required=True, help="shared folder that receives this run's tables")
    parser.add_argument("--by", default="W", help="W for weekly, M for monthly periods")
    parser.add_argument("--current", help="current-requests table to merge into (default: <out>/current_requests)")
    parser.add_argument("--csv", action="store_true", help="--data holds CSV exports; build every report from them")
    parser.add_argument("--test-mode", action="store_true", help="route room reports to the test list")
    parser.add_argument("--room-limit", type=int, default=0, help="plan only the first n room reports (0: all)")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """Run one report cycle and return the row count of each written table."""
    out = args.out.rstrip("/")
    if args.csv:
        exports = (f"{args.data.rstrip('/')}/{kind}" for kind in ("requests", "address_counts", "users"))
        return {"reports": run_csv_cycle(spark, *exports, args.by, f"{out}/reports").count()}
    current = args.current or f"{out}/current_requests"
    run_id, plan_path = new_run(f"{out}/delivery_plan")
    merged = merge_exports(load_table(spark, args.data, "requests"), current)
    counts = {"current_requests": merged.count()}
    rooms = outputs.room_report_run(spark, args.data, args.by, out_dir=f"{out}/rooms", current_dir=current)
    for row in rooms.groupBy("table_name").sum("rows").collect():
        counts[f"rooms/{row[0]}"] = int(row[1])
    admin = outputs.admin_report_run(spark, args.data, args.by, out_dir=f"{out}/admin", current_dir=current)
    for row in admin.collect():
        counts[f"admin/{row['table_name']}"] = int(row["rows"])
    plan = routing.delivery_plan(
        load_table(spark, args.data, "report_files"),
        load_table(spark, args.data, "users"),
        load_table(spark, args.data, "recipients"),
        args.test_mode,
        args.room_limit,
    )
    counts["delivery_plan"] = write_and_read(plan, plan_path).count()
    publish_run(spark, f"{out}/delivery_plan", run_id, plan_path)
    return counts


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("roomtally").config("spark.ui.enabled", "false").getOrCreate()
    for name, rows in run(spark, args).items():
        print(f"{name}\t{rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
