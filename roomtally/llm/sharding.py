"""Cut a corpus into shards of near-equal size that never split a group of equal texts.

The groups stand in one fixed order, and a shard is a run of neighbouring groups.  The largest
shard is as small as such a cut allows: a binary search looks for the smallest capacity for which
filling one shard after the other needs no more than the wanted number of shards.

The sizes never come to the driver as a whole.  It sees the running size at a bounded number of
group ends (the first and last end of each of ``GRID`` equal stretches).  From those it knows a
capacity that surely works and one below which none can, and it asks only for the ends between the
two again, more finely, until both are the same number.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.llm.tables import checkpointed, read_corpus

# Stretches whose group ends the driver looks at in one pass.
GRID = 1 << 14
# Bytes that a document takes in a shard besides its text: its length, as a 64-bit number.
HEADER_BYTES = 8
_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in the low 33 bits


class GroupEnds:
    """Known running sizes at group ends, and the stretches in which more ends lie."""

    def __init__(self, total: int) -> None:
        self.total = total
        self.known = [0, total]
        self.open = [(0, total)]

    def refine(self, spans: list[tuple[int, int]], found: list[tuple[int, int, int]]) -> None:
        """Take in ``found`` (first end, last end, number of ends) of the stretches in ``spans``."""
        self.open = [x for x in self.open if not any(lo <= x[0] and x[1] <= hi for lo, hi in spans)]
        self.open = sorted(self.open + [(lo, hi) for lo, hi, n in found if n > 2])
        self.known = sorted({*self.known, *(end for lo, hi, _ in found for end in (lo, hi))})

    def last_within(self, limit: int) -> int:
        """The last known end up to ``limit``."""
        return self.known[bisect_right(self.known, limit) - 1]

    def open_around(self, limit: int) -> bool:
        """Whether an unseen end may lie nearer to ``limit`` than the last known one."""
        i = bisect_left(self.open, (limit, 0)) - 1
        return i >= 0 and self.open[i][0] < limit < self.open[i][1]

    def fill(self, start: int, capacity: int, shards: int, hopeful: bool = False) -> list[int]:
        """Shard ends when each shard takes all that fits; ``hopeful`` counts on unseen ends."""
        ends = []
        for _ in range(shards):
            limit = min(start + capacity, self.total)
            start = limit if hopeful and self.open_around(limit) else self.last_within(limit)
            ends.append(start)
        return ends

    def smallest_capacity(self, shards: int, hopeful: bool = False) -> int:
        low, high = self.total // shards, self.total
        while low < high:
            middle = (low + high) // 2
            if self.fill(0, middle, shards, hopeful)[-1] >= self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def cuts(self, capacity: int, shards: int) -> list[int]:
        """Ends of all shards but the last: as even as can be with no shard above ``capacity``."""
        start, cuts = 0, []
        for left in range(shards - 1, 0, -1):
            even = start + (self.total - start) / (left + 1)
            lo, hi = bisect_left(self.known, start), bisect_right(self.known, start + capacity) - 1
            i = min(max(bisect_left(self.known, even), lo), hi)
            if i > lo and even - self.known[i - 1] < self.known[i] - even:
                i -= 1
            lo = i  # the rest must fit as well; a later cut only makes that easier
            while lo < hi:
                middle = (lo + hi) // 2
                if self.fill(self.known[middle], capacity, left)[-1] >= self.total:
                    hi = middle
                else:
                    lo = middle + 1
            start = self.known[lo]
            cuts.append(start)
        return cuts


def _spans_to_refine(ends: GroupEnds, low: int, high: int, shards: int) -> list[tuple[int, int]]:
    """For each cut, the run of open stretches it can fall into for a capacity from ``low`` to ``high``."""
    spans: list[tuple[int, int]] = []
    for first, last in zip(ends.fill(0, low, shards), ends.fill(0, high, shards, hopeful=True)):
        touched = [(lo, hi) for lo, hi in ends.open if lo <= last and hi > first]
        if touched:
            spans.append((touched[0][0], touched[-1][1]))
    merged: list[tuple[int, int]] = []
    for lo, hi in sorted(set(spans)):
        if merged and lo <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(hi, merged[-1][1]))
        else:
            merged.append((lo, hi))
    return merged


def minimax_cuts(group_ends: DataFrame, total: int, shards: int) -> list[int]:
    """Running sizes at which to cut, from the column ``end`` (running size at each group's end)."""
    ends = GroupEnds(total)
    spans = [(0, total)]
    while spans:
        width = max(1, sum(hi - lo for lo, hi in spans) // GRID)
        inside = reduce(or_, (F.col("end").between(lo, hi) for lo, hi in spans))
        found = (
            group_ends.where(inside)
            .groupBy(F.floor(F.col("end") / width).alias("stretch"))
            .agg(F.min("end"), F.max("end"), F.count("*"))
            .collect()  # at most about GRID rows, whatever the number of groups
        )
        ends.refine(spans, [tuple(r)[1:] for r in found])
        low, high = ends.smallest_capacity(shards, hopeful=True), ends.smallest_capacity(shards)
        spans = _spans_to_refine(ends, low, high, shards) if low < high else []
    return ends.cuts(high, shards)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's shard (0 to ``shards`` - 1) and its slot in the shard, counted from 0.

    A document's ``size`` is its text in UTF-8 plus ``HEADER_BYTES``.  Documents with equal texts
    share a shard; a null text counts as an empty one.  Repeated rows and null ids are documents of
    their own.  With fewer groups than shards, or an empty table, some shards stay empty.  A single
    group above an even share makes its shard that large, and the other shards stay even.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ordered = checkpointed(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.md5(text.cast("binary")).alias("text_key"),
        )
        .orderBy("text_key", "doc_id")  # a large group is spread over many parts
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    )
    parts = ordered.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
    )
    so_far = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = checkpointed(
        ordered.withColumn("size_so_far", F.sum("size").over(so_far))
        .join(F.broadcast(offsets), "part")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "text_key",
            (F.col("size_before") + F.col("size_so_far")).alias("end"),
            (F.col("rows_before") + F.col("place").bitwiseAND((1 << _ROW_BITS) - 1)).alias("row"),
        )
    )
    total = running.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    group_ends = running.groupBy("text_key").agg(F.max("end").alias("end")).select("end")
    cuts = minimax_cuts(group_ends, total, shards) if total else []
    sharded = running.withColumn("shard", reduce(add, (F.when(F.col("end") > c, 1).otherwise(0) for c in cuts), F.lit(0)))
    first = sharded.groupBy("shard").agg(F.min("row").alias("first_row"))  # one row for each shard
    return sharded.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int"), (F.col("row") - F.col("first_row")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The documents in ``shards`` shards of near-equal bytes; equal texts stay together.

    ``law`` names what is kept even; ``grown_shard`` is null, as this law moves rows between any
    shards when their number changes.
    """
    return assign_shards(read_corpus(spark, data_dir), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
