"""Report orderings exposed as ``position`` columns.

A report's row order is data, not a property of a DataFrame, so each ordering is
materialised as a 1-based ``position``, over the whole table or within each group (a
room).  A window would pull a table, or the largest room, into one task.  Instead the
rows are sorted by group and order over all tasks and written once with their partition
and row index.  Each partition then counts its rows of each group, running sums turn the
counts into offsets, and each row adds its index among its group's rows in the partition.
Writing first matters: the range boundaries come from a sample, so two separate
evaluations of the sort could cut the partitions differently.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.operators.joins import broadcast_if_small
from roomtally.sources.storage import run_dir, write_and_read


def rank_of(c, ranks: Mapping[str, int]) -> Column:
    """Rank of a value from a small literal map; other values give null (sorted last)."""
    c = F.col(c) if isinstance(c, str) else c
    if not ranks:
        return F.lit(None).cast("int")
    pairs = []
    for k, v in ranks.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def is_label(c, label: str) -> Column:
    """1 for a rolled-up (label) row, else 0: sorting on it puts totals last."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == label, 1).otherwise(0)


def group_position(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position", kind: str = "int"
) -> DataFrame:
    """Number the rows of each ``group`` from 1 in ``order``, with no group held by one task.

    ``order`` should be total (break ties explicitly) so the numbering is stable.  Rows with a
    null group key are a group too.  ``kind`` is the type of the number.
    """
    tagged = write_and_read(
        df.orderBy(*group, *order).select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        ),
        run_dir(df.sparkSession, "positions"),
    )
    keys = [F.col(g).alias(f"_key_{i}") for i, g in enumerate(group)]
    # One row for each partition, and one more for each further group that begins in it.
    runs = tagged.groupBy(F.col("_pid").alias("_part"), *keys).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*(f"_key_{i}" for i in range(len(group)))).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    same_run = F.col("_pid") == F.col("_part")
    for i, g in enumerate(group):
        same_run &= F.col(g).eqNullSafe(F.col(f"_key_{i}"))
    side = broadcast_if_small(offsets) if group else F.broadcast(offsets)
    index = F.col("_mid") - F.col("_first")
    return tagged.join(side, same_run).select(*df.columns, (F.col("_offset") + index + 1).cast(kind).alias(name))


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Number all rows of ``df`` from 1 in ``order``, like :func:`group_position` with one group."""
    return group_position(df, [], order, name, kind)
