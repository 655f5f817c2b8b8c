"""Where jobs write their tables: a folder under the cluster's shared checkpoint dir.

Written tables cut lineage and survive lost executors.  The base folder comes from
``spark.checkpoint.dir``; in local mode, when it is unset, one scratch folder is
taken for the session.

Small files (headers, manifests) are read and written here through the file systems that
Spark itself is set up for, without a Spark job.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_APP_FOLDER = "roomtally"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Local sessions without one get a new scratch folder; a cluster without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running reports")
        if id(spark) not in _LOCAL_SCRATCH:
            _LOCAL_SCRATCH[id(spark)] = tempfile.mkdtemp(prefix="roomtally-")
        base = _LOCAL_SCRATCH[id(spark)]
    return base


# Scratch folder per local session that has no checkpoint folder configured.
_LOCAL_SCRATCH: dict[int, str] = {}


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A path for a job's written table, below the shared folder."""
    return "/".join([shared_dir(spark).rstrip("/"), _APP_FOLDER, *parts])


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return output_dir(spark, job, uuid.uuid4().hex)


def new_run(base: str) -> tuple[str, str]:
    """A new run folder below ``base``: ``(run id, path)``.  Ids sort by start time."""
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    return run_id, f"{base.rstrip('/')}/run={run_id}"


def publish_run(spark: SparkSession, base: str, run_id: str, path: str) -> None:
    """Mark a finished run folder as the newest output of ``base``.

    Earlier runs are left in place (nothing is deleted); readers take the newest published
    run, so a rerun replaces the whole output as seen through :func:`latest_run`.
    """
    marker = spark.range(1).select(F.lit(path).alias("path"))
    marker.write.mode("errorifexists").parquet(f"{base.rstrip('/')}/_published/run={run_id}")


def latest_run(spark: SparkSession, base: str) -> str | None:
    """Path of the newest published run below ``base``, or None."""
    try:
        published = spark.read.schema("path string, run string").parquet(f"{base.rstrip('/')}/_published")
        row = published.orderBy(F.col("run").desc()).select("path").first()
    except AnalysisException:
        return None
    return row["path"] if row else None


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return it read back.

    Reading the written table cuts the lineage, so later actions never recompute it.  The
    folder must not exist yet: nothing already stored is ever replaced.
    """
    spark = df.sparkSession
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_written(spark, path, df.schema, partition_by)


def read_written(spark: SparkSession, path: str, schema, partition_by: list[str] | None = None) -> DataFrame:
    """Read a table written by :func:`write_and_read` with its original types.

    Partition values are read as the schema says, so numeric-looking room names stay text.
    """
    from pyspark.sql.types import StructType

    parts = list(partition_by or [])
    fields = [f for f in schema.fields if f.name not in parts] + [schema[p] for p in parts]
    df = spark.read.schema(StructType(fields)).parquet(path)
    return df.select(*schema.names)


def _file_system(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def read_start(spark: SparkSession, path: str, end: str) -> str:
    """The text of a file up to the regular expression ``end``; what comes after it isn't read.

    Files that Spark would unpack by their name (``.gz``) are unpacked here too.
    """
    files, location = _file_system(spark, path)
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(files.getConf())
    codec, stream = codecs.getCodec(location), files.open(location)
    text = spark._jvm.java.util.Scanner(codec.createInputStream(stream) if codec else stream, "UTF-8").useDelimiter(end)
    try:
        return text.next() if text.hasNext() else ""
    finally:
        text.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    return read_start(spark, path, r"\A")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all; it must not exist yet."""
    files, location = _file_system(spark, path)
    if files.exists(location):
        raise FileExistsError(path)
    unfinished = spark._jvm.org.apache.hadoop.fs.Path(location.getParent(), f"_{uuid.uuid4().hex}")
    stream = files.create(unfinished)
    stream.write(text.encode())
    stream.close()
    if not files.rename(unfinished, location):
        raise OSError(f"could not write {path}")


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if there is no such folder."""
    files, location = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(location)) if files.exists(location) else []


# Folders that this process has written and may remove again.
_OWN_FOLDERS: set[str] = set()


def own_folder(path: str) -> str:
    """Note the new folder ``path`` as one that this process writes; returns the path."""
    _OWN_FOLDERS.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this process wrote, or one below it.  Anything else is left alone."""
    if not any(path == own or path.startswith(f"{own}/") for own in _OWN_FOLDERS):
        return False
    _OWN_FOLDERS.discard(path)
    files, location = _file_system(spark, path)
    return files.delete(location, True)
