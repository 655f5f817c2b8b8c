"""Near-duplicate texts: all links of a Jaccard join over word shingles, as connected groups.

1.  Each text becomes its set of distinct shingles (hashes of five words in a row).  Texts with equal
    sets are one class, and one of them stands for it from here on.
2.  MinHash bands bring possible partners into one cohort.  A band is ``ROWS`` minima and there are
    ``BANDS`` of them, so a pair at the threshold shares none with a chance of one in a million, and
    pairs that only share a passage hardly ever meet.  Texts that share a band are chained to the
    smallest of them, never paired with each other.
3.  In each cohort a signature tree is joined with itself.  A node holds the OR of its texts' token
    bitmaps and the range of their set sizes; the traversal goes on only into pairs of nodes whose
    largest possible overlap can still reach the threshold, and the pairs left are compared exactly.
    Pairs that are connected already need no look.

A cohort too large for one task is cut into blocks, each joined by itself together with the cohort's
first text.  Only texts that this leaves unconnected to the first text are then joined with the other
blocks, two blocks to a task, which finds every link that still matters for the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm.arrow import list_array, small_batches
from roomtally.llm.components import connected_components
from roomtally.llm.tables import checkpointed, read_corpus
from roomtally.llm.word_hashes import mixed, ngram_hashes, words_of

SHINGLE_WORDS = 5
# Two texts link when their sets' intersection is at least this share (in hundredths) of the union.
SIMILARITY = 80
BANDS, ROWS = 48, 6
# Shingles that a task holds at a time, unless two texts alone have more.
BLOCK_SHINGLES = 4_000_000
BITMAP_BITS, FANOUT = 4096, 8

_random = np.random.default_rng(7)
_FLIPS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; a text of fewer than ``n`` words is one shingle."""
    words = words_of(texts)
    grams = ngram_hashes(words.hashes, n)
    sets = []
    for count, end in zip(words.counts.tolist(), words.ends.tolist()):
        if count >= n:
            sets.append(np.unique(grams[end - count : end - n + 1]))
        else:
            sets.append(ngram_hashes(words.hashes[end - count : end], count) if count else np.empty(0, np.uint64))
    return sets


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS`` keys for each of the non-empty ``sets``."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    short = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for i in range(band * ROWS, (band + 1) * ROWS):
            key = mixed(key + np.minimum.reduceat((short ^ _FLIPS[i]) * _FACTORS[i], starts))
        keys[:, band] = key
    return keys


def describe_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, two digests of the set, and its band keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 << 20):
            sets = shingle_sets(batch.column("text"))
            full = [i for i, s in enumerate(sets) if len(s)]
            bands = [np.empty(0, np.int64)] * len(sets)
            if full:
                for i, keys in zip(full, band_keys([sets[i] for i in full])):
                    bands[i] = keys.view(np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest_a": pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    "digest_b": pa.array(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    "bands": list_array(bands, np.int64),
                }
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(describe, "id long, n_shingles long, digest_a long, digest_b long, bands array<long>")


class Groups:
    """Which items are connected so far, and the links that connected them."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def connect(self, a: int, b: int) -> None:
        if self.root[a] != self.root[b]:
            self.root[self.root == self.root[b]] = self.root[a]
            self.links.append((a, b))


def _reaches(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets whose sizes add up to ``sizes`` can reach the threshold with this overlap."""
    return (100 + SIMILARITY) * overlap >= SIMILARITY * sizes


class SignatureTree:
    """Levels of nodes from the texts (level 0) up to one root.

    A node has the OR of its texts' bitmaps, their smallest and largest set size, and the most
    shingles that one of them loses to shared bits.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), BITMAP_BITS), bool)
        for row, s in zip(bits, sets):
            row[s % np.uint64(BITMAP_BITS)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        lost = sizes - bits.sum(axis=1)
        self.levels = [(packed, sizes, sizes, lost)]
        while len(self.levels[-1][1]) > 1:
            packed, low, high, lost = self.levels[-1]
            firsts = np.arange(0, len(low), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(packed, firsts),
                    np.minimum.reduceat(low, firsts),
                    np.maximum.reduceat(high, firsts),
                    np.maximum.reduceat(lost, firsts),
                )
            )

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        packed, low, high, lost = self.levels[level]
        shared = np.bitwise_count(packed[a] & packed[b]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(shared + np.minimum(lost[a], lost[b]), np.minimum(high[a], high[b]))
        return _reaches(overlap, low[a] + low[b])

    def candidates(self, level: int | None = None, a=None, b=None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of texts (each once) that the bitmaps and sizes can't rule out, part by part."""
        if level is None:
            level, a, b = len(self.levels) - 1, np.zeros(1, int), np.zeros(1, int)
        for at in range(0, len(a), 4096):
            x, y = a[at : at + 4096], b[at : at + 4096]
            keep = self._possible(level, x, y)
            x, y = x[keep], y[keep]
            if level == 0:
                yield x[x < y], y[x < y]
                continue
            width = len(self.levels[level - 1][1])
            steps = np.arange(FANOUT)
            left = np.broadcast_to((x * FANOUT)[:, None, None] + steps[:, None], (len(x), FANOUT, FANOUT)).ravel()
            right = np.broadcast_to((y * FANOUT)[:, None, None] + steps, (len(x), FANOUT, FANOUT)).ravel()
            inside = (left < width) & (right < width) & (left <= right)
            yield from self.candidates(level - 1, left[inside], right[inside])


def join_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which the join's links connect, and no more than needed."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ordered = [sets[i] for i in order]
    groups = Groups(len(ordered))
    joined, ends = np.concatenate(ordered), np.cumsum([len(s) for s in ordered])
    sizes = np.diff(ends, prepend=0)
    # Large groups of copies collapse by a look from one text at all others.
    for hub in range(0, len(ordered), max(1, len(ordered) // 16)) if len(ordered) > 16 else ():
        hit = ordered[hub][np.minimum(np.searchsorted(ordered[hub], joined), sizes[hub] - 1)] == joined
        overlap = np.add.reduceat(hit, ends - sizes, dtype=np.int64)
        for other in np.flatnonzero(_reaches(overlap, sizes + sizes[hub])):
            groups.connect(hub, int(other))
    for left, right in SignatureTree(ordered).candidates():
        apart = groups.root[left] != groups.root[right]
        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            if groups.root[a] != groups.root[b]:
                overlap = len(np.intersect1d(ordered[a], ordered[b], assume_unique=True))
                if _reaches(overlap, sizes[a] + sizes[b]):
                    groups.connect(a, b)
    return [(int(order[a]), int(order[b])) for a, b in groups.links]


def _join_block(block: pa.Table) -> pa.Table:
    """Join the texts of one block; ``a`` links to ``b``, and a lone ``a`` is cut off from the first text."""
    block = block.combine_chunks()
    sets = shingle_sets(_one_chunk(block.column("text")))
    ids = block.column("id").to_numpy()
    links = join_sets(sets)
    a, b = [ids[i] for i, _ in links], [ids[j] for _, j in links]
    if block.column("blocks")[0].as_py() > 1:
        near, grown = {block.column("cohort")[0].as_py()}, True
        while grown:
            more = {x for pair in zip(a, b) for x in pair if near & set(pair)} - near
            near, grown = near | more, bool(more)
        strays = [i for i in ids if i not in near]
        a, b = a + strays, b + [None] * len(strays)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _one_chunk(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id``: the smallest id that links lead to.

    A null or empty text, or one of white space, has no shingles and links with nothing.  Rows that
    share an id are one text for the links.  A row without an id is its own: its component is null.
    """
    described = checkpointed(describe_sets(docs, id_col, text_col))
    digests = ["n_shingles", "digest_a", "digest_b"]
    full = described.where("n_shingles > 0 and id is not null")
    classes = full.groupBy(*digests).agg(F.min("id").alias("standing"))
    standing = full.join(classes, [*digests]).where("id = standing").dropDuplicates(["id"])

    banded = standing.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    chained = banded.join(shared, "band").where("id != hub").select("id", "hub").distinct()
    cohorts = connected_components(chained, "id", "hub", "id", "cohort")
    sized = cohorts.join(standing.select("id", "n_shingles"), "id")
    # A task may hold two blocks of a large cohort.
    shares = F.sum("n_shingles") / BLOCK_SHINGLES
    blocks = sized.groupBy("cohort").agg(F.when(shares <= 1, 1).otherwise(F.ceil(2 * shares)).cast("long").alias("blocks"))
    own_block = F.when(F.col("id") == F.col("cohort"), -1).otherwise(F.pmod(F.xxhash64("id"), F.col("blocks")))
    members = checkpointed(cohorts.join(blocks, "cohort").withColumn("block", own_block))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = texts.join(members, "id")
    first = placed.where("block = -1").drop("block").withColumn("block", every_block)
    found = checkpointed(
        placed.where("block >= 0").unionByName(first).groupBy("cohort", "block").applyInArrow(_join_block, "a long, b long")
    )
    links = found.where("b is not null")
    strays = found.where("b is null").select(F.col("a").alias("id")).distinct()
    if not strays.isEmpty():
        marked = members.where("blocks > 1 and block >= 0").join(strays.withColumn("stray", F.lit(True)), "id", "left")
        left_open = marked.where("stray").select("cohort", F.col("block").alias("other"), F.lit(True).alias("open")).distinct()
        met = marked.withColumn("other", every_block).where("other != block").join(left_open, ["cohort", "other"], "left")
        pairs = met.where("stray or open").select("id", "cohort", "blocks", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        rejoined = texts.join(pairs, "id").groupBy("cohort", "low", "high").applyInArrow(_join_block, "a long, b long")
        links = links.unionByName(rejoined.where("b is not null"))

    components = connected_components(links, "a", "b", "standing", "component")
    return (
        described.select("id", *digests)
        .join(classes, digests, "left")
        .join(components, "standing", "left")
        .select("id", "n_shingles", F.coalesce("component", "standing", "id").alias("component_id"))
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and the group of near duplicates it belongs to."""
    return near_duplicate_groups(read_corpus(spark, data_dir)).withColumnRenamed("id", "doc_id")
