"""Listings of generated report files and the names the reports are written under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.text import base_name, cadence_of

ROOM_MARKER = " Request Summary "
ADMIN_PREFIX = "Orgwide Summary "


def list_report_files(spark: SparkSession, folder: str, extension: str = "xlsx") -> DataFrame:
    """List report files under ``folder`` (recursively) without reading their bytes.

    Lock files starting with '~' are skipped.  Returns ``path, length, modification_time``.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"[!~]*.{extension}")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(F.regexp_replace("path", "^file:", "").alias("path"), "length", "modificationTime")
        .withColumnRenamed("modificationTime", "modification_time")
    )


def room_of_stem(stem) -> Column:
    """The part of the stem before the first room marker, or the whole stem."""
    stem = F.col(stem) if isinstance(stem, str) else stem
    pos = F.instr(stem, ROOM_MARKER)
    return F.when(pos > 0, F.substring(stem, F.lit(1), pos - 1)).otherwise(stem)


def manifest(report_files: DataFrame, extension: str = ".xlsx") -> DataFrame:
    """Report files kept by name: ``.xlsx`` and not a '~' lock file.

    Adds file_name, stem, room (before ' Request Summary '), cadence and is_admin.
    """
    name = base_name("path")
    kept = report_files.where(name.endswith(extension) & ~name.startswith("~"))
    stem = F.expr(f"substring(file_name, 1, length(file_name) - {len(extension)})")
    return (
        kept.select("path")
        .withColumn("file_name", base_name("path"))
        .withColumn("stem", stem)
        .withColumn("room", room_of_stem("stem"))
        .withColumn("cadence", cadence_of("stem"))
        .withColumn("is_admin", F.col("file_name").startswith(ADMIN_PREFIX))
    )
