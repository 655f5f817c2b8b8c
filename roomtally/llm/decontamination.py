"""Find benchmark passages in a training corpus by a positional inverted index.

The index holds postings (term, document, position) of the training tokens.  It is built for the
terms that a search starts from: each benchmark window is looked up by its rarest terms, rarity being
counted over the whole corpus.  A posting less the term's place in the window says where the window
would start, so the lists of its terms are intersected on that start.  The few starts that all lists
agree on are then checked word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.llm.tables import checkpointed, read_corpus
from roomtally.operators.joins import broadcast_if_small

WINDOW_WORDS = 13
# Rarest terms of a window whose posting lists are intersected.
RAREST_TERMS = 3
# A document is contaminated when at least one word in so many is hit.
CONTAMINATED_ONE_IN = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What parts words: ASCII other than digits and letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Search terms that are sent to every executor; a benchmark with more is joined by a shuffle.
BROADCAST_TERMS = 1_000_000
# Keys of documents to check that are sent to every executor; more are joined by a shuffle.
BROADCAST_DOCS = 1_000_000


def words_of(text: str | Column) -> Column:
    """The words of a text as they are written; none for a null text."""
    return F.coalesce(F.array_remove(F.split(text, _BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def in_lower_case(word: str | Column) -> Column:
    """A word with A-Z, and no other letters, in lower case."""
    return F.translate(word, _UPPER, _LOWER)


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id``, ``window`` and its words ``phrase``: each run of ``WINDOW_WORDS`` words of an item.

    A shorter item is one window; one without words or without an id has none.
    """
    words = items.select(F.col(id_col).cast("string").alias("item_id"), F.transform(words_of(text_col), in_lower_case).alias("words"))
    last = F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0))
    phrases = words.where("size(words) > 0 and item_id is not null").select(
        "item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, WINDOW_WORDS))).alias("phrase")
    )
    return phrases.distinct().withColumn("window", F.xxhash64("phrase"))


def search_terms(docs: DataFrame, windows: DataFrame, text_col: str = "text") -> DataFrame:
    """For each window its ``RAREST_TERMS`` rarest words in ``docs``: ``term`` and ``offset``.

    Terms ignore case in all alphabets, which is cheap; the check of a match is exact.
    """
    phrases = windows.select("window", "phrase").distinct()
    terms = phrases.select("window", F.posexplode(F.transform("phrase", lambda w: F.lower(w))).alias("offset", "term"))
    wanted = broadcast_if_small(terms.select("term").distinct(), BROADCAST_TERMS)
    counts = docs.select(F.explode(words_of(text_col)).alias("word")).select(F.lower("word").alias("term")).join(wanted, "term").groupBy("term").count()
    rarest = Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "offset")
    ranked = terms.join(counts, "term", "left").withColumn("rank", F.row_number().over(rarest))
    return ranked.where(F.col("rank") <= RAREST_TERMS).select("window", "term", "offset")


def positional_index(docs: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """Postings of ``terms`` in ``docs`` (with a ``doc_key``): term, doc_key, position and n_words.

    The last word of each document is always there, with a null term if it is none of them, so ``n_words``
    tells the length of every document that has words.
    """
    words = docs.select("doc_key", words_of(text_col).alias("words"))
    each = words.select("doc_key", "words", F.posexplode("words").alias("position", "word"))
    wanted = broadcast_if_small(terms.select("term").distinct(), BROADCAST_TERMS)
    return (
        each.join(wanted, F.lower("word") == F.col("term"), "left")
        .where(F.col("term").isNotNull() | (F.col("position") == F.size("words") - 1))
        .select("term", "doc_key", "position", F.size("words").cast("long").alias("n_words"))
    )


def phrase_matches(docs: DataFrame, index: DataFrame, windows: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """Every place where a window occurs word for word: doc_key, window, start and length."""
    phrases = windows.select("window", "phrase").distinct()
    asked = terms.groupBy("window").agg(F.count("*").alias("asked"))
    starts = index.join(terms, "term").withColumn("start", F.col("position") - F.col("offset")).where("start >= 0")
    agreed = checkpointed(
        starts.groupBy("doc_key", "window", "start").count().join(asked, "window").where("count = asked").drop("count", "asked")
    )
    found_in = broadcast_if_small(agreed.select("doc_key").distinct(), BROADCAST_DOCS)
    words = docs.join(found_in, "doc_key").dropDuplicates(["doc_key"]).select("doc_key", words_of(text_col).alias("words"))
    there = F.transform(F.slice("words", F.col("start") + 1, F.size("phrase")), in_lower_case)
    both = agreed.join(phrases, "window").join(words, "doc_key")
    return both.where(there == F.col("phrase")).select("doc_key", "window", "start", F.size("phrase").alias("length"))


def proximity_matches(index: DataFrame, items: DataFrame, distance: int) -> DataFrame:
    """Documents where all terms of an item lie within ``distance`` words: item_id, doc_key, start.

    ``items`` has a row for each ``item_id`` and ``term``; the terms must be in the index.  ``start``
    is the first place of a term from which all the others follow in time.
    """
    wanted = items.select("item_id", "term").distinct()
    needed = wanted.groupBy("item_id").agg(F.count("*").alias("needed"))
    places = index.join(wanted, "term").select("item_id", "doc_key", "position", "term")
    ahead = Window.partitionBy("item_id", "doc_key").orderBy("position").rangeBetween(0, distance - 1)
    near = places.withColumn("terms", F.size(F.collect_set("term").over(ahead))).join(needed, "item_id")
    return near.where("terms = needed").groupBy("item_id", "doc_key").agg(F.min("position").alias("start"))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, n_hit, found_items (sorted) and contaminated; columns so named are replaced.

    A word is hit when it lies in any occurrence of an item's window.  Null and empty texts have no
    words and are clean.  Equal rows get equal results, and so does each row of a repeated id by its
    own text.
    """
    kept = docs.drop("n_words", "n_hit", "found_items", "contaminated")
    key = f"{max(kept.columns, key=len)}_key"  # longer than any column that is there
    keyed = kept.withColumn(key, F.xxhash64(id_col, text_col))
    windows = checkpointed(item_windows(items))
    terms = checkpointed(search_terms(docs, windows, text_col))
    once = keyed.select(F.col(f"`{key}`").alias("doc_key"), text_col)
    index = checkpointed(positional_index(once, terms, text_col))
    lengths = index.groupBy("doc_key").agg(F.max("n_words").alias("n_words"))
    postings = index.where("term is not null").select("term", "doc_key", "position").distinct()
    matches = checkpointed(phrase_matches(once, postings, windows, terms, text_col))

    earlier = Window.partitionBy("doc_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.select("doc_key", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    new_from = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.col("start")))
    hits = spans.withColumn("hit", F.greatest(F.col("end") - new_from, F.lit(0))).groupBy("doc_key").agg(F.sum("hit").alias("n_hit"))
    found = (
        matches.select("doc_key", "window")
        .distinct()
        .join(windows.select("window", "item_id"), "window")
        .groupBy("doc_key")
        .agg(F.array_sort(F.collect_set("item_id")).alias("found_items"))
    )
    none = F.array().cast("array<string>")
    return (
        keyed.join(lengths.join(hits.join(found, "doc_key"), "doc_key", "left").withColumnRenamed("doc_key", key), key, "left")
        .withColumn("n_words", F.coalesce("n_words", F.lit(0)))
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)))
        .withColumn("found_items", F.coalesce("found_items", none))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words")))
        .drop(key)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words found in benchmark items, and whether it is contaminated."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return contamination(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found_items").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
