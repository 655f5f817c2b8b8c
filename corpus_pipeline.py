"""From raw documents to training text: drop toxic documents, repeated lines, near duplicates and
benchmark contamination, then encode what is left.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.  All but
the last return the columns of the documents.  ``run`` writes each stage's result before the next one
reads it, so a lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm import byte_bpe, decontamination, jaccard_join, line_dedup, toxicity
from roomtally.llm.tables import read_corpus
from roomtally.sources.storage import run_dir, write_and_read


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, ``others``, so that no stage meets a name of its own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*(others or [F.lit(0)])).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return packed.select(*(c if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the grammar, fitted on the labelled ones, scores below the threshold."""
    grammar = toxicity.fit_grammar(docs, toxicity.training_labels(read_corpus(spark, data_dir, "labels")))
    return _unpacked(toxicity.score_toxicity(_packed(docs), grammar).where(F.col("score") < toxicity.THRESHOLD), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each repeated line only where it comes first; documents left with nothing else go."""
    cleaned = line_dedup.drop_repeated_lines(_packed(docs)).where("dropped_lines = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        counted = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("others.n_chars"))
        cleaned = cleaned.withColumn("others", F.col("others").withField("n_chars", counted.cast(docs.schema["n_chars"].dataType)))
    return _unpacked(cleaned, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A document that is there more than once, with the same id and text, stays once.
    """
    groups = jaccard_join.near_duplicate_groups(docs)
    extra = groups.where("id != component_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    checked = decontamination.contamination(_packed(docs), read_corpus(spark, data_dir, "benchmark"))
    return _unpacked(checked.where(~F.col("contaminated")), docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, in ``ids``, instead of their texts."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(docs, ranks).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the encoded documents."""
    docs = read_corpus(spark, data_dir)
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
