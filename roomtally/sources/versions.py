"""Tables that grow by small written parts: numbered versions over folders of Parquet files.

A version is a manifest, a small JSON file that names the parts which make up the table.  Every part
belongs to one bucket of the table's key.  A step writes new parts for the buckets it touches and then
its manifest; parts of other buckets are only named again.  A stop between the two writes leaves the
previous version in force, and a repeated step writes its parts into new folders.

Parts that no recent version names are superseded.  A run removes those that it wrote itself, so that a
long-running ingest needs bounded storage.  Parts of earlier runs stay: :func:`superseded_parts` lists
them for whoever owns the storage.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from roomtally.sources.storage import names_in, own_folder, read_text, remove_own, write_text

# Versions whose parts stay readable, the newest included.
KEPT_VERSIONS = 3
# Parts of a bucket beyond which they are folded into one.
MAX_PARTS = 8

Parts = dict[int, list[str]]


def _commits(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/commits"


def committed_version(spark: SparkSession, table_dir: str) -> int:
    """The newest committed version, 0 when nothing is committed yet."""
    names = [n for n in names_in(spark, _commits(table_dir)) if n.endswith(".json") and n[0] == "v"]
    return int(names[-1][1:-5]) if names else 0


def read_manifest(spark: SparkSession, table_dir: str, version: int) -> dict:
    """What a version consists of; version 0 is the empty table."""
    if version == 0:
        return {"parts": {}}
    manifest = json.loads(read_text(spark, f"{_commits(table_dir)}/v{version:012d}.json"))
    return {**manifest, "parts": {int(bucket): folders for bucket, folders in manifest["parts"].items()}}


def part_paths(table_dir: str, parts: Parts) -> list[str]:
    return [f"{table_dir.rstrip('/')}/{folder}" for folders in parts.values() for folder in folders]


def write_parts(rows: DataFrame, table_dir: str, gather: bool = True) -> Parts:
    """Write ``rows`` as one new part for each value of their column ``bucket``.

    ``gather`` shuffles the rows of a bucket together first, for fewer files.  Rows that lie together
    already, or have few buckets, don't need it.
    """
    folder = f"data/{uuid.uuid4().hex}"
    path = own_folder(f"{table_dir.rstrip('/')}/{folder}")
    (rows.hint("rebalance", "bucket") if gather else rows).write.mode("errorifexists").partitionBy("bucket").parquet(path)
    names = [n for n in names_in(rows.sparkSession, path) if n.startswith("bucket=")]
    return {int(n.partition("=")[2]): [f"{folder}/{n}"] for n in names}


def with_parts(parts: Parts, added: Parts) -> Parts:
    """``parts`` with each bucket's new ones behind its old ones."""
    joined = defaultdict(list, {bucket: list(folders) for bucket, folders in parts.items()})
    for bucket, folders in added.items():
        joined[bucket] += folders
    return dict(joined)


def commit(spark: SparkSession, table_dir: str, version: int, parts: Parts, **facts) -> None:
    """Make ``parts`` the table's new version, then remove what this run wrote and no kept version names.

    ``facts`` are kept in the manifest.
    """
    write_text(spark, f"{_commits(table_dir)}/v{version:012d}.json", json.dumps({"parts": parts, **facts}))
    if version > KEPT_VERSIONS:
        dropped = _named(spark, table_dir, [version - KEPT_VERSIONS])
        for path in dropped - _kept(spark, table_dir, version):
            remove_own(spark, path)


def _named(spark: SparkSession, table_dir: str, versions: Iterable[int]) -> set[str]:
    return {p for v in versions for p in part_paths(table_dir, read_manifest(spark, table_dir, v)["parts"])}


def _kept(spark: SparkSession, table_dir: str, newest: int) -> set[str]:
    """Parts that the kept versions name."""
    return _named(spark, table_dir, range(max(newest - KEPT_VERSIONS, 0) + 1, newest + 1))


def superseded_parts(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders that are still stored though no kept version names them."""
    data = f"{table_dir.rstrip('/')}/data"
    folders = (f"{data}/{name}" for name in names_in(spark, data))
    stored = {f"{folder}/{part}" for folder in folders for part in names_in(spark, folder) if part.startswith("bucket=")}
    return sorted(stored - _kept(spark, table_dir, committed_version(spark, table_dir)))
