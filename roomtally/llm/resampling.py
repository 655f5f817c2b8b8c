"""Draw documents that read like a target collection: importance resampling on hashed n-grams.

All runs of one to three words are features, hashed into buckets.  A bucket that is more common in the
target than in the corpus gains, another one loses, and a document's weight adds up its features' gains.
Noise drawn from the document's id then makes a draw of the highest scores a sample in proportion to
the weights, the same one in each run.

The words are worked out with Arrow's own functions, a batch at a time.  Each word gets a number, a pair
of neighbouring numbers is a longer n-gram, and its checksum goes on from the shorter one's, once for
each distinct pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm.arrow import small_batches
from roomtally.llm.tables import checkpointed, read_corpus
from roomtally.operators.ordering import global_position

BUCKETS, LONGEST = 10_000, 3
# Percent of the documents with enough words that are drawn, and the draw's seed.
PERCENT, MIN_WORDS, SEED = 5, 20, 42
# Anything in ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each feature, the place of its text in ``texts``, and each text's number of words.

    A null text has no words.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=SEPARATORS)
    parts, owners = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.not_equal(parts, "")
    encoded, owners = parts.filter(filled).dictionary_encode(), owners.filter(filled).to_numpy()
    words = encoded.indices.to_numpy().astype(np.int64)
    vocabulary = [b" " + word for word in encoded.dictionary.cast(pa.binary()).to_pylist()]

    grams, checksums = words, np.array([crc32(word[1:]) for word in vocabulary], np.int64)
    buckets, places = [checksums[words] % BUCKETS], [owners]
    for n in range(2, LONGEST + 1):
        if len(words) < n:
            break
        pairs = pa.array(grams[: len(words) - n + 1] * len(vocabulary) + words[n - 1 :]).dictionary_encode()
        starts, ends = np.divmod(pairs.dictionary.to_numpy(), len(vocabulary))
        checksums = np.fromiter(
            map(crc32, map(vocabulary.__getitem__, ends.tolist()), checksums[starts].tolist()), np.int64, len(ends)
        )
        grams = pairs.indices.to_numpy().astype(np.int64)
        inside = owners[n - 1 :] == owners[: len(grams)]
        buckets.append(checksums[grams[inside]] % BUCKETS)
        places.append(owners[n - 1 :][inside])
    return np.concatenate(buckets), np.concatenate(places), np.bincount(owners, minlength=len(texts))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches, "text"):
            counts += np.bincount(hashed_features(batch.column("text"))[0], minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": counts[filled]})

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n  # at most one row for each bucket
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's log ratio of target to corpus share, each with one more feature in every bucket,
    in whole thousandths."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * in_corpus / ((s + 1.0) * in_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` of rows with ``id`` and ``text``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            buckets, places, n_words = hashed_features(batch.column("text"))
            weights = np.zeros(batch.num_rows, np.int64)
            order = np.argsort(places, kind="stable")
            held, first = np.unique(places[order], return_index=True)
            if len(held):
                weights[held] = np.add.reduceat(gains[buckets[order]], first)
            n_features = np.bincount(places, minlength=batch.num_rows)
            columns = [batch.column("id"), *(pa.array(x, pa.int64()) for x in (n_words, n_features, weights))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def draw_noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in whole thousandths from a hash of the id; null without one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.ln(-F.ln((number + 0.5) / F.lit(float(1 << 32)))))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and its ``rank`` in the draw, null if
    it isn't drawn.  ``target`` has its texts in ``text``.

    ``percent`` of the documents with ``MIN_WORDS`` words or more are drawn, rounded down; equal scores go to
    the smaller id.  A text that is null or has no words has no features and weighs 0.  A row without an id
    has no score and is drawn last.  Repeated rows are drawn each.  Either table may be empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text")), bucket_counts(target.select("text")))
    scored = checkpointed(weighed(texts, gains).withColumn("score", F.col("weight") + draw_noise("id", seed)))
    enough = F.col("n_words") >= MIN_WORDS
    drawn = percent * scored.where(enough).count() // 100
    placed = global_position(scored, [enough.desc(), F.desc_nulls_last("score"), F.col("id")], "rank", "long")
    return placed.select(
        F.col("id").alias("doc_id"), "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its weight, and the draw of those that read like the benchmark's items."""
    return resample(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
