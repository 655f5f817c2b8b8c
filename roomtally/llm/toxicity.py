"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into symbols.  Five transducers read these one after another and are
composed into one: insults and threats become attacks, a negation before an attack turns it down, and so
does reported speech, as a quoted insult is not the writer's.  A target (a person spoken to or about)
anywhere in the clause raises it.  What counts is a clause that matches as a whole, not a word by itself.

The lexicon's insults are word stems.  Besides the given ones it learns stems from labelled
texts, so that inflected insults of any language are found.  A logistic curve over the clause weights
turns them into a score from 0 to 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from roomtally.llm.arrow import small_batches
from roomtally.llm.tables import checkpointed, read_corpus
from roomtally.llm.transducers import Transducer, compose

INSULTS = ("clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
THREATS = ("kill", "hurt you", "destroy you", "beat you", "burn you", "hunt you", "shoot")
TARGETS = frozenset("you your you're he she they them these those people everyone".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't doesn't cannot nobody".split())
REPORTS = frozenset("said says wrote writes called reported quoted claimed alleged".split())
# The symbols that single words are read as.
ROLES = {word: role for role, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for word in words}

# Labelled texts that the grammar is fitted on at most; those with the smallest hashed ids are taken.
SAMPLE_TEXTS = 20_000
STEM_LENGTHS = (4, 5, 6, 7)
# A learned stem is this many times likelier in toxic texts (as a logarithm) and in this share of them.
STEM_LOG_ODDS, STEM_SHARE = 3.0, 0.005
THRESHOLD = 0.3

_CLAUSE_END = re.compile(r"[.!?;:\n]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Grammar:
    """Word weights, factors of the transducers, and the curve from a text's clause weights to its score."""

    insults: tuple[tuple[str, float], ...] = tuple((w, 4.0) for w in INSULTS)
    threats: tuple[tuple[str, float], ...] = tuple((w, 3.0) for w in THREATS)
    target_factor: float = 1.25
    negated_factor: float = 0.5
    reported_factor: float = 0.5
    curve: tuple[float, ...] = field(default=(-3.0, 1.0, 0.0))  # constant, strongest clause, all clauses

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Scores for rows of (strongest clause, sum of all clauses as a logarithm)."""
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + weights @ np.array(self.curve[1:]), -30, 30)))

    def transducers(self) -> tuple[Transducer, ...]:
        """Insults, threats, negation, reported speech and targets, each reading what the one before it writes."""
        return (
            Transducer({(0, "insult"): (0, "attack", 1.0)}),
            Transducer({(0, "threat"): (0, "attack", 1.0)}),
            Transducer({(0, "negation"): (1, "negation", 1.0), (1, "attack"): (1, "denied", self.negated_factor)}, (1.0, 1.0)),
            Transducer({(0, "report"): (1, "report", 1.0), (1, "attack"): (1, "quoted", self.reported_factor)}, (1.0, 1.0)),
            Transducer({(0, "target"): (1, "target", 1.0)}, (1.0, self.target_factor)),
        )


@lru_cache(maxsize=4)
def composed(grammar: Grammar) -> Transducer:
    """All transducers of the grammar as one."""
    return reduce(compose, grammar.transducers())


@lru_cache(maxsize=4)
def _lexicon(grammar: Grammar) -> ahocorasick.Automaton:
    """Finds the stems that may start an insult or threat, in one pass over a text."""
    automaton = ahocorasick.Automaton()
    for symbol, stems in (("threat", grammar.threats), ("insult", grammar.insults)):
        for stem, weight in stems:
            automaton.add_word(stem, (len(stem), weight, symbol))
    automaton.make_automaton()
    return automaton


def clause_symbols(clause: str, hits: dict[int, tuple[float, str]]) -> Iterator[tuple[str, float]]:
    """The symbols of a lower-case clause with their weights; ``hits`` has the insults and threats by place."""
    for match in _WORD.finditer(clause):
        role = ROLES.get(match.group())
        if role:
            yield role, 0.0
        if match.start() in hits:
            weight, symbol = hits[match.start()]
            yield symbol, weight


def text_weights(grammar: Grammar, text: str) -> tuple[float, float]:
    """The strongest clause of a text, and log(1 + sum) over all its clauses."""
    text = text.lower()
    clauses: dict[tuple[int, int], dict[int, tuple[float, str]]] = {}
    span = (0, 0)
    for last, (length, weight, symbol) in _lexicon(grammar).iter(text):
        start = last - length + 1
        if start and text[start - 1].isalpha():
            continue
        if not span[0] <= start < span[1]:
            left = max(text.rfind(mark, span[1], start) for mark in ".!?;:\n") + 1
            right = _CLAUSE_END.search(text, last + 1)
            span = (max(left, span[1]), right.start() if right else len(text))
        hits = clauses.setdefault(span, {})
        hits[start - span[0]] = max((weight, symbol), hits.get(start - span[0], (0.0, "")))
    weights = [composed(grammar).weigh(clause_symbols(text[a:b], hits)) for (a, b), hits in clauses.items()]
    return (max(weights), float(np.log1p(sum(weights)))) if weights else (0.0, 0.0)


def with_clause_weights(
    docs: DataFrame, grammar: Grammar, text_col: str = "text", names: tuple[str, str] = ("strongest_clause", "all_clauses")
) -> DataFrame:
    """``docs`` with the weights of the strongest clause and of all clauses, in columns called ``names``.

    A null or empty text has 0 in both.
    """
    kept = docs.drop(*names)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            found = [text_weights(grammar, text or "") for text in batch.column(text_col).to_pylist()]
            both = np.array(found, float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, both[:, 0], both[:, 1]], [*batch.schema.names, *names])

    return kept.mapInArrow(weigh, StructType([*kept.schema, *(StructField(n, DoubleType()) for n in names)]))


def _long_word():
    """The long word with the smallest hash: the same one in a text and most of its near copies, seldom in others."""
    long_words = F.filter(F.split("text", r"\s+"), lambda w: F.length(w) >= 8)
    return F.coalesce(F.array_min(F.transform(long_words, lambda w: F.xxhash64(w))), F.xxhash64("text"))


def _learned_stems(labelled: DataFrame) -> list[tuple[str, float]]:
    """Word stems that are far likelier in toxic texts, the shortest of each family."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    by_length = F.transform(words, lambda w: F.array(*(F.substring(w, 1, n) for n in STEM_LENGTHS)))
    stems = F.array_distinct(F.flatten(by_length))
    sizes = dict(labelled.groupBy("toxic").agg(F.sum("share")).collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    counted = (
        labelled.select("toxic", "share", F.explode(stems).alias("stem"))
        .where(F.length("stem") >= STEM_LENGTHS[0])
        .groupBy("stem")
        .agg(F.sum(F.col("toxic") * F.col("share")).alias("bad"), F.sum((1 - F.col("toxic")) * F.col("share")).alias("good"))
        .where(F.col("bad") >= max(3.0, STEM_SHARE * toxic))  # so there are few, whatever the texts
        .select("stem", odds.alias("odds"))
        .where(F.col("odds") >= STEM_LOG_ODDS)
    )
    kept: dict[str, float] = {}
    for stem, weight in sorted(counted.collect(), key=lambda r: (len(r[0]), r[0])):
        if not any(stem[:n] in kept for n in STEM_LENGTHS if n < len(stem)):
            kept[stem] = round(weight, 3)
    return sorted(kept.items())


def _fit_curve(weights: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a little shrinkage; each row counts by its ``share``."""
    x = np.column_stack([np.ones(len(weights)), weights])
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(b)), x.T @ (share * (toxic - p)) - 0.5 * b)
        b += np.clip(step, -5, 5)
    return tuple(b.tolist())


def fit_grammar(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> Grammar:
    """Fit a grammar on at most ``sample`` labelled documents (``labels``: doc_id, toxic 0/1).

    A text and its copies count as one between them, so that no single text teaches its own words.  Rows
    with a null label or id are left out.  With no toxic or no clean text among the labelled
    ones, the given stems and curve are used.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(sample)
    )
    # At most ``sample`` ids are sent to the scan of the texts.
    labelled = checkpointed(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .dropDuplicates(["doc_id", "toxic"])
        .select("toxic", "text", _long_word().alias("long_word"))
    )
    copies = labelled.groupBy("toxic", "long_word").agg((1 / F.count("*")).alias("share"))
    labelled = labelled.join(F.broadcast(copies), ["toxic", "long_word"])
    if labelled.select("toxic").distinct().count() < 2:
        return Grammar()
    stems = [x for x in _learned_stems(labelled) if not any(x[0].startswith(w) for w in INSULTS)]
    grammar = Grammar(insults=(*Grammar().insults, *stems))
    rows = with_clause_weights(labelled, grammar).select("strongest_clause", "all_clauses", "toxic", "share").toPandas().to_numpy(float)
    return Grammar(insults=grammar.insults, curve=_fit_curve(rows[:, :2], rows[:, 2], rows[:, 3]))


def score_toxicity(docs: DataFrame, grammar: Grammar, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 (higher: likelier toxic) from the whole of each text."""
    constant, *factors = grammar.curve
    kept = docs.drop(score_col)
    longest = max(kept.columns, key=len)
    names = (f"{longest}_strongest", f"{longest}_all")  # longer than any column that is there
    place = F.lit(constant) + sum(F.col(f"`{c}`") * f for c, f in zip(names, factors))
    return (
        with_clause_weights(kept, grammar, text_col, names)
        .withColumn(score_col, 1 / (1 + F.exp(-place)))
        .select(*kept.columns, score_col)
    )


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from: those outside the fold that is held out for testing."""
    return labels.where(~held_out("doc_id"))


def held_out(id_col: str):
    """True for the quarter of the ids that no label is learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, by a grammar fitted outside the held-out fold."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    grammar = fit_grammar(docs, training_labels(read_corpus(spark, data_dir, "labels")))
    return score_toxicity(docs, grammar).select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
