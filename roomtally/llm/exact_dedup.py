"""Find texts that are equal but for the case of A-Z, and keep one document of each group.

A page that was copied a million times must not land in one task.  So frequent digests are found first,
in one pass with a bounded number of counters (Misra-Gries), and counted exactly.  Those that really are
frequent are few, whatever the size of the corpus: every task gets them and settles their copies where
it reads them.  Only the other digests, each with a small share of the rows, are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.llm.tables import checkpointed, read_corpus

# A text is frequent if it has more than this share of the rows; at most 1 / share texts are.
FREQUENT_SHARE = 0.001


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def frequent_digests(digests: DataFrame, share: float) -> DataFrame:
    """``digest``, largest ``top_id`` and number of ``copies`` of the digests above ``share`` of the rows."""
    rows = digests.count()
    # The counters miss no digest above the share, but hold some below it as well.
    held = digests.select(F.hex("digest").alias("digest")).freqItems(["digest"], share)
    candidates = held.select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest"))
    counted = digests.join(F.broadcast(candidates), "digest").groupBy("digest")
    return counted.agg(F.max("doc_id").alias("top_id"), F.count("*").alias("copies")).where(F.col("copies") > share * rows)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id`` (the id that stays for its text), ``group_size``,
    ``kept`` and the normalised text's ``text_sha256``.

    The largest id of a group stays.  A null text equals an empty one.  Of rows that repeat both id and
    text one is kept, and a row without an id only if no row of its group has one.  Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    digests = checkpointed(docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest")))
    marked = digests.join(F.broadcast(frequent_digests(digests, frequent_share)), "digest", "left")

    beaten = F.col("top_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") < F.col("top_id")))
    removed = marked.where(beaten).select("doc_id", "digest", F.col("top_id").alias("keep_id"), "copies", F.lit(False).alias("kept"))
    group = Window.partitionBy("digest")
    place = F.row_number().over(group.orderBy(F.desc_nulls_last("doc_id")))
    shuffled = marked.where(~beaten).select(
        "doc_id",
        "digest",
        F.max("doc_id").over(group).alias("keep_id"),
        F.coalesce("copies", F.count("*").over(group)).alias("copies"),
        (place == 1).alias("kept"),
    )
    return removed.unionByName(shuffled).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_duplicates(read_corpus(spark, data_dir))


# DuckDB statement of what equal_documents returns.
EQUAL_DOCUMENTS_SQL = f"""
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)"""
