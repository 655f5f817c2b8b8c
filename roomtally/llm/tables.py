"""Reading corpus tables and cutting lineage in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtally.sources.storage import shared_dir


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``; any path that Spark can read will do."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so an executor that is lost costs no recomputation.
    The folder is the one that ``spark.checkpoint.dir`` names; only a local session without
    one gets a scratch folder.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
