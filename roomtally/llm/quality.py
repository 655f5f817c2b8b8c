"""Text quality without hand-made labels.

A few heuristics look at each text and call it good, bad, or neither.  They overlap and err, so
expectation maximisation estimates how each of them votes on good and on bad texts, from how often
they agree.  That gives every text a probability of being good.  A linear scorer over hashed byte
triples then learns these probabilities, and so also judges texts on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DoubleType, StructField, StructType

from roomtally.llm.arrow import small_batches
from roomtally.llm.tables import read_corpus
from roomtally.llm.word_hashes import text_bytes, words_of

BINS = 1 << 12
# Texts that the linear scorer is fitted on, about; taken by their hashed ids.
SAMPLE_TEXTS = 5_000

# Each heuristic's measure is good up to the first number and bad from the second; between, it abstains.
HEURISTICS = {
    "shouting": (0.15, 0.5),  # capitals among letters
    "symbols": (0.02, 0.08),  # signs other than common punctuation among bytes
    "repetition": (0.05, 0.3),  # words equal to the word before
    "sameness": (0.7, 0.85),  # words that the text has already had
    "table_marks": (0.01, 0.15),  # bars for each word
    "long_words": (9.0, 16.0),  # bytes a word
    "few_words": (-20.0, -3.0),  # number of words, counted down
}

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122))
_SYMBOL = np.isin(_BYTES, list(b"!\"#$%&*+/<=>@[\\]^_`{|}~"))


def _sums(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set in each stretch that stops at ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends], prepend=0)


def measures(texts: pa.Array) -> np.ndarray:
    """A row for each text with the measure of each heuristic."""
    data, ends = text_bytes(texts)
    words = words_of(texts)
    n_bytes, n_words = np.maximum(np.diff(ends, prepend=0), 1), np.maximum(words.counts, 1)
    repeated = np.zeros(len(words.hashes), bool)
    repeated[1:] = words.hashes[1:] == words.hashes[:-1]
    stretches = np.split(words.hashes, words.ends[:-1]) if len(ends) else []
    distinct = np.array([len(np.unique(x)) or 1 for x in stretches], float)
    return np.column_stack(
        [
            _sums(_UPPER[data], ends) / np.maximum(_sums(_LETTER[data], ends), 1),
            _sums(_SYMBOL[data], ends) / n_bytes,
            _sums(repeated, words.ends) / n_words,
            1 - distinct / n_words,
            _sums(data == ord("|"), ends) / n_words,
            n_bytes / n_words,
            -words.counts.astype(float),
        ]
    )


def votes(texts: pa.Array) -> np.ndarray:
    """1 (good), -1 (bad) or 0 (neither) from each heuristic on each text."""
    found = measures(texts)
    good, bad = np.array(list(HEURISTICS.values())).T
    return (found <= good).astype(np.int8) - (found >= bad).astype(np.int8)


def hashed_features(texts: pa.Array) -> np.ndarray:
    """For each text, the root of the share of its byte triples in each bin, and of its sameness."""
    data, ends = text_bytes(texts)
    n = len(ends)
    codes = np.zeros(len(data), np.uint32)
    codes[2:] = (data[:-2].astype(np.uint32) << 16) | (data[1:-1].astype(np.uint32) << 8) | data[2:]
    codes = (codes * np.uint32(2_654_435_761)) >> np.uint32(20)
    place = codes + np.repeat(np.arange(n) * BINS, np.diff(ends, prepend=0))
    counts = np.bincount(place, minlength=n * BINS).reshape(n, BINS)
    shares = counts / np.maximum(np.diff(ends, prepend=0), 1)[:, None]
    return np.sqrt(np.column_stack([shares, measures(texts)[:, 3]])).astype(np.float32)


def with_votes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column for each heuristic's vote."""
    kept = docs.drop(*HEURISTICS)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, 2 << 20):
            cast = votes(batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(v) for v in cast.T)], [*batch.schema.names, *HEURISTICS])

    return kept.mapInArrow(vote, StructType([*kept.schema, *(StructField(h, ByteType()) for h in HEURISTICS)]))


def estimate_voters(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Share of good texts, and how each heuristic votes on bad and on good texts.

    ``patterns`` holds each combination of votes once and ``counts`` how often it was cast.  The
    second result has the probability of a vote (+1) by [class, heuristic, vote].  A text with a bad
    vote starts as bad, which fixes which class is which.
    """
    cast = patterns[:, :, None] == np.array([-1, 0, 1])
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        table = np.einsum("cp,phv->chv", weight, cast) + 0.5
        table /= table.sum(axis=2, keepdims=True)
        prior = weight[1].sum() / counts.sum()
        good = good_probability(prior, table, patterns)
    return float(prior), table


def good_probability(prior: float, table: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """The probability that a text with these votes is good."""
    logs = np.log(table)[:, np.arange(patterns.shape[1]), patterns + 1].sum(axis=2) + np.log([[1 - prior], [prior]])
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))


def fit_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 600) -> np.ndarray:
    """Weights (the constant last) of a logistic scorer for the probabilities ``good``."""
    x = np.column_stack([features, np.ones(len(features), np.float32)])
    good = good.astype(np.float32)
    rate = np.float32(4 / np.square(np.linalg.norm(x, axis=1)).max())
    w, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for k in range(rounds):  # accelerated gradient steps
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - good) / len(x) + np.float32(1e-6) * ahead
        w, last = ahead - rate * slope, w
        ahead = w + np.float32(k / (k + 3)) * (w - last)
    return w


def fit_quality(docs: DataFrame, sample: int = SAMPLE_TEXTS, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Fit the scorer: votes of all texts, then features of about ``sample`` of them."""
    cast = with_votes(docs.select(text_col), text_col).groupBy(*HEURISTICS).count()
    rows = np.array([tuple(r) for r in cast.collect()], np.int64).reshape(-1, len(HEURISTICS) + 1)
    if not len(rows):
        return np.zeros(BINS + 2)
    patterns, counts = rows[:, :-1], rows[:, -1]
    prior, table = estimate_voters(patterns, counts)

    def learn_from(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, 2 << 20):
            texts = batch.column(text_col)
            good = good_probability(prior, table, votes(texts).astype(np.int64))
            features = [row.tobytes() for row in hashed_features(texts).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(good), pa.array(features, pa.binary())], ["good", "features"])

    share = min(1.0, sample / counts.sum())
    chosen = docs.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(1_000_000)) < round(share * 1_000_000))
    learned = chosen.select(text_col).mapInArrow(learn_from, "good double, features binary").limit(2 * sample).toPandas()
    if learned.empty:
        return np.zeros(BINS + 2)
    features = np.frombuffer(b"".join(learned.features), np.float16).reshape(len(learned), -1).astype(np.float32)
    return fit_scorer(features, learned.good.to_numpy())


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 (junk) to 1 (good) for the whole of each text; null is empty."""
    kept = docs.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, 2 << 20):
            place = (hashed_features(batch.column(text_col)) @ weights[:-1] + weights[-1]).astype(float)
            scores = pa.array(1 / (1 + np.exp(-np.clip(place, -50, 50))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return kept.mapInArrow(score, StructType([*kept.schema, StructField(score_col, DoubleType())]))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether it is good (1) or junk (0)."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
