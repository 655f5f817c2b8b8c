"""Remove lines that repeat across a corpus, word for word or nearly so.

1.  Lines are normalised (lower case, white space folded), and equal ones become one.
2.  Each line gets a sketch: the smallest hashes of its pairs of neighbouring words.  Near copies share
    most of it.  Two hashes that stand side by side in the sketch, or with one between them, name a
    bucket; lines that merely use the same words hardly ever meet in one.
3.  In each bucket all lines are compared with one of them.  Lines that this leaves
    unconnected to it are then compared with all others of the bucket, unless other buckets have
    connected them.  A pair counts when the edit similarity of its words is high enough.
4.  Connected lines are one group, and its first occurrence in the corpus stays.

All of it is DataFrame work.  Before texts are fetched, a pair must pass a test on 256 bits for each
line that tell whether the words of each hash value are odd in number: an edit changes two at most.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.llm.components import connected_components
from roomtally.llm.tables import checkpointed, read_corpus
from roomtally.operators.joins import broadcast_if_small
from roomtally.sources.storage import run_dir, write_and_read

# Hundredths of a line's words that must be the same.
EDIT_SIMILARITY = 80
# Lines of fewer words must be equal, as one changed word is more than a fifth of them.
MIN_FUZZY_WORDS = 5
# Hashes in a line's sketch.
SKETCH = 9
# Lines whose keys are sent to every executor when their texts are fetched.
BROADCAST_LINES = 1_000_000

# White space other than the plain space and the line feed: of one byte, and of more.
_SHORT_SPACES = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f"
_LONG_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# Numbers of 64 bits that hold the parities of a line's words.
_PARITIES = ["parity_0", "parity_1", "parity_2", "parity_3"]
# The first of the characters that stand for words when lines are compared, and how many there are.
_FIRST_CHARACTER, _CHARACTERS = 0x4E00, 20_000


def normalised(line: str | Column) -> Column:
    """``line`` in lower case, with one space for each stretch of white space and none outside."""
    line = F.col(line) if isinstance(line, str) else line
    holds_one = lambda spaces: reduce(or_, (F.contains(line, F.lit(space)) for space in spaces))
    # Few lines need the regular expression, which takes far longer than these searches.
    to_fold = holds_one(["  ", *_SHORT_SPACES]) | ((F.octet_length(line) != F.length(line)) & holds_one(_LONG_SPACES))
    folded = F.regexp_replace(line, f"[ {_SHORT_SPACES}{_LONG_SPACES}]+", " ")
    return F.lower(F.trim(F.when(to_fold, folded).otherwise(line)))


def corpus_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """A row for each line that isn't blank: doc_id, doc_key, place, line_key and its text ``line``."""
    # Normalised inside the explode, as a filter on the result would otherwise do it a second time.
    every = F.transform(F.split(text_col, "\n"), normalised)
    lines = docs.select("doc_id", "doc_key", F.posexplode(every).alias("place", "line"))
    return lines.where("line != ''").withColumn("line_key", F.xxhash64("line"))


def with_sketches(lines: DataFrame) -> DataFrame:
    """``lines`` with ``n_words`` and ``sketch`` instead of the text ``line``."""
    hashed = lines.withColumn("hashes", F.transform(F.split("line", " "), lambda word: F.hash(word))).drop("line")
    edge = F.array(F.lit(0))
    pairs = F.zip_with(F.concat(edge, "hashes"), F.concat("hashes", edge), lambda a, b: F.hash(a, b))
    sketch = F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH)
    return hashed.withColumns({"n_words": F.size("hashes"), "sketch": sketch}).drop("hashes")


def line_buckets(sketched: DataFrame) -> DataFrame:
    """``line_key`` and ``buckets`` of the distinct lines of enough words."""
    columns = [F.try_element_at("sketch", F.lit(i + 1)).alias(f"m{i}") for i in range(SKETCH)]
    flat = sketched.where(F.col("n_words") >= MIN_FUZZY_WORDS).select("line_key", *columns)
    # Equal lines have equal sketches; numbers, unlike arrays, are combined before the shuffle without a sort.
    distinct = flat.groupBy("line_key").agg(*(F.min(c).alias(c) for c in flat.columns[1:]))
    near = [(i, j) for j in range(1, SKETCH) for i in (j - 1, j - 2) if i >= 0]
    buckets = (F.when(F.col(f"m{j}").isNotNull(), F.xxhash64(f"m{i}", f"m{j}")) for i, j in near)
    return distinct.select("line_key", F.array_compact(F.array(*buckets)).alias("buckets"))


def comparable_lines(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line_key``, ``n_words``, the parity bits and ``words`` of the lines whose keys are ``wanted``.

    ``words`` has one character for each word of the line, so that edit distances count words.
    Different words have the same character once in ``_CHARACTERS`` times.
    """
    texts = lines.select("line_key", "line").join(broadcast_if_small(wanted, BROADCAST_LINES), "line_key").dropDuplicates(["line_key"])
    hashed = texts.select("line_key", F.transform(F.split("line", " "), lambda word: F.xxhash64(word)).alias("hashes"))
    none, last = F.lit(0).cast("long"), F.lit(len(_PARITIES) - 1)
    # Each word turns one bit in one of the numbers.
    turned = F.transform("hashes", lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(word, 8).bitwiseAND(F.lit(63)).cast("int")))
    hashed = hashed.withColumn("turned", turned)
    parity = lambda n: F.aggregate(
        F.filter("turned", lambda _, i: F.get("hashes", i).bitwiseAND(last) == n), none, lambda bits, bit: bits.bitwiseXOR(bit)
    )
    code = F.transform("hashes", lambda word: F.hex(F.pmod(word, F.lit(_CHARACTERS)) + _FIRST_CHARACTER))
    return hashed.select(
        "line_key",
        F.size("hashes").alias("n_words"),
        *(parity(n).alias(name) for n, name in enumerate(_PARITIES)),
        F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE").alias("words"),
    )


def allowed_edits(a_words: Column, b_words: Column) -> Column:
    """How many words may differ between lines of so many words."""
    return F.floor(F.greatest(a_words, b_words) * (100 - EDIT_SIMILARITY) / 100).cast("int")


def _met_pairs(some: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs ``a_key``, ``b_key`` of unconnected lines in one bucket that may be similar enough."""
    a, b = some.alias("a"), others.alias("b")
    allowed = allowed_edits(F.col("a.n_words"), F.col("b.n_words"))
    changed = reduce(add, (F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in _PARITIES))
    possible = (F.abs(F.col("a.n_words") - F.col("b.n_words")) <= allowed) & (changed <= 2 * allowed)
    met = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component")) & possible)
    keys = F.col("a.line_key"), F.col("b.line_key")
    return met.select(F.least(*keys).alias("a_key"), F.greatest(*keys).alias("b_key")).distinct()


def similar_pairs(candidates: DataFrame, comparable: DataFrame) -> DataFrame:
    """The pairs among ``candidates`` whose lines have few enough edits between them."""
    words = comparable.select("line_key", "words")
    both = candidates.join(words.toDF("a_key", "a_words"), "a_key").join(words.toDF("b_key", "b_words"), "b_key")
    allowed = allowed_edits(F.length("a_words"), F.length("b_words"))
    # With a limit, only the middle of the edit table is filled, and pairs beyond the limit give -1.
    alike = F.call_function("levenshtein", F.col("a_words"), F.col("b_words"), allowed) >= 0
    return checkpointed(both.where(alike).select("a_key", "b_key"))


def line_groups(lines: DataFrame, sketched: DataFrame) -> DataFrame:
    """``line_key`` and ``group_key`` for all lines that have a near copy with another text.

    ``sketched`` is what ``with_sketches`` makes of ``lines``; it is read once, and so are the texts.
    """
    buckets = line_buckets(sketched).select("line_key", F.explode("buckets").alias("bucket"))
    in_bucket = Window.partitionBy("bucket")
    hub = F.min_by("line_key", F.hash("bucket", "line_key")).over(in_bucket).alias("hub")
    shared = checkpointed(buckets.select("*", hub, F.count("*").over(in_bucket).alias("n")).where("n > 1").drop("n"))
    comparable = checkpointed(comparable_lines(lines, shared.select("line_key").distinct()))
    met = checkpointed(shared.join(comparable.drop("words"), "line_key"))

    alone = met.withColumn("component", F.col("line_key"))
    links = similar_pairs(_met_pairs(alone.where("line_key = hub"), alone), comparable)

    components = connected_components(links, "a_key", "b_key", "line_key", "component")
    connected = met.join(components, "line_key", "left").withColumn("component", F.coalesce("component", "line_key"))
    hubs = connected.where("line_key = hub").select("bucket", F.col("component").alias("hub_component"))
    others = checkpointed(connected.where("line_key != hub").join(hubs, "bucket"))
    apart = others.where("component != hub_component")
    links = links.union(similar_pairs(_met_pairs(apart, others), comparable))
    return connected_components(links, "a_key", "b_key", "line_key", "group_key")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each repeated line left only where it comes first, by document id and place.

    Blank lines stay, and so do null and empty texts.  Rows without an id come first.  Equal rows count
    as one document and are treated alike.  A document that loses all its lines has an empty text.
    ``dropped_lines`` tells how many lines went; it replaces a column of that name.
    """
    kept = docs.drop("dropped_lines")
    keyed = kept.withColumn("_row_key", F.xxhash64(id_col, text_col))
    lines = corpus_lines(keyed.select(F.col(id_col).alias("doc_id"), F.col("_row_key").alias("doc_key"), F.col(text_col).alias("text")))
    sketched = write_and_read(with_sketches(lines), run_dir(docs.sparkSession, "line-sketches"))  # smaller than a checkpoint
    groups = line_groups(lines, sketched)
    placed = sketched.select("line_key", "doc_id", "doc_key", "place")
    repeated = placed.join(groups, "line_key", "left").withColumn("group_key", F.coalesce("group_key", "line_key"))
    first = repeated.groupBy("group_key").agg(F.min(F.struct("doc_id", "doc_key", "place")).alias("first"), F.count("*").alias("n"))
    gone = repeated.join(first.where("n > 1").drop("n"), "group_key").where(
        (F.col("doc_key") != F.col("first.doc_key")) | (F.col("place") != F.col("first.place"))
    )
    dropped = gone.groupBy(F.col("doc_key").alias("_row_key")).agg(F.collect_set("place").alias("_gone"))
    every = F.split(text_col, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), "_gone")
    lines_left = F.transform(left, lambda place: F.get(every, place))
    return (
        keyed.join(dropped, "_row_key", "left")
        .withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(lines_left, "\n")))
        .withColumn("dropped_lines", F.greatest(F.size("_gone"), F.lit(0)))
        .select(*kept.columns, "dropped_lines")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that it is the first to have."""
    return drop_repeated_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
