"""Token files with random access: ids in directly addressable codes.

Each id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of every id, level 1 the
next chunk of the ids that have one, and so on.  A bitmap beside each level marks the ids that go
on, and a directory with the number of marks before each stretch of the bitmap tells where an id's
next chunk lies.  Any token is read by one look at each level, without decoding its neighbours, and
frequent small ids take one chunk only.

A token file is a Parquet table of segments in ascending document order.  A segment is the payload
described here with the ids of its documents and their token counts; its payload is not compressed
any further.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomtally.llm.arrow import small_batches
from roomtally.llm.tables import read_corpus
from roomtally.operators.joins import broadcast_if_small
from roomtally.sources.storage import run_dir

END_ID = 2
# Bits of a bitmap for each entry of its directory.
STRETCH = 512
# Bytes of text in a segment, unless one text is longer.
SEGMENT_BYTES = 12 << 20
# Words whose ids a Python worker keeps at hand, and as many older ones.
CACHED_WORDS = 200_000
SEGMENT_SCHEMA = "part int, segment int, doc_ids array<bigint>, n_tokens array<bigint>, payload binary"


def pack_ids(ids: np.ndarray) -> bytes:
    """The payload for ``ids`` (unsigned 32-bit)."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(more, np.arange(0, len(more), STRETCH), dtype=np.int64) if len(more) else np.empty(0)
        before = (np.cumsum(marks) - marks).astype("<u8")
        levels.append((len(rest), (rest & 0xFF).astype(np.uint8).tobytes(), bitmap.tobytes(), before.tobytes()))
        rest = rest[more] >> 8
    head = struct.pack(f"<B{len(levels)}Q", len(levels), *(x[0] for x in levels))
    return head + b"".join(chain.from_iterable(x[1:] for x in levels))


def _levels(payload: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, bitmap and directory of each level, as views into the payload."""
    count = payload[0]
    at = 1 + 8 * count
    for n in struct.unpack_from(f"<{count}Q", payload, 1):
        sizes = (n, -(-n // 8), 8 * -(-n // STRETCH))
        chunks, bitmap, before = (
            np.frombuffer(payload, np.uint8, size, at + sum(sizes[:i])) for i, size in enumerate(sizes)
        )
        yield chunks, bitmap, before.view("<u8") if len(before) else np.empty(0, "<u8")
        at += sum(sizes)


def unpack_ids(payload: bytes) -> np.ndarray:
    """All ids of a payload."""
    levels = list(_levels(memoryview(payload)))
    ids = np.empty(0, np.uint32)
    for chunks, bitmap, _ in reversed(levels):
        values = chunks.astype(np.uint32)
        values[np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)] |= ids << 8
        ids = values
    return ids


def token_at(payload: bytes, position: int) -> int:
    """The id at ``position``, read from one place of each level that it reaches."""
    value = 0
    for shift, (chunks, bitmap, before) in enumerate(_levels(memoryview(payload))):
        value |= int(chunks[position]) << (8 * shift)
        if not bitmap[position >> 3] >> (position & 7) & 1:
            break
        start = position // STRETCH
        bits = np.unpackbits(bitmap[start * STRETCH // 8 : (position >> 3) + 1], bitorder="little")
        position = int(before[start]) + int(bits[: position - start * STRETCH].sum())
    return value


class WordEncoder:
    """Encodes texts word by word, for tokenizers that drop white space.

    No token crosses a space then, so each distinct word is encoded once and looked up afterwards.
    The tokenizer must also ignore case and split words from the points and commas behind them.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a worker for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def word_ids(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of each of the distinct ``words``."""
        if len(self.known) > CACHED_WORDS:  # words in use come back from the older ones
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        found = [known.get(word) or older.get(word) for word in words]
        new = [i for i, code in enumerate(found) if code is None]
        for i, code in zip(new, self.tokenizer.encode_batch_fast([words[i] for i in new], add_special_tokens=False)):
            found[i] = tuple(code.ids)
        known.update(zip(words, found))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each text."""
        # Spaces where tokens end anyway, and one case, leave far fewer distinct words.
        spaced = pc.replace_substring(pc.ascii_lower(pc.fill_null(texts, "")), "\n", " ")
        words = pc.split_pattern(pc.replace_substring_regex(spaced, "([a-z])([.,]) ", r"\1 \2 "), " ")
        coded = words.flatten().dictionary_encode()
        each = self.word_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, each), np.int64, len(each))
        ids = np.fromiter(chain.from_iterable(each), np.uint32, lengths.sum())
        index = coded.indices.to_numpy()
        n = lengths[index]
        ends = np.cumsum(n)
        # Where each word's ids lie in ``ids``, less where they go to, repeated for each id.
        shift = np.repeat((np.cumsum(lengths) - lengths)[index] - (ends - n), n)
        word_ends = np.cumsum(pc.list_value_length(words).to_numpy())
        text_ends = np.concatenate([[0], ends])[word_ends]
        return ids[shift + np.arange(len(shift))], np.diff(text_ends, prepend=0)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; each Python worker keeps it from task to task."""
    return WordEncoder(path)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, add ``end_id`` to each, and write the segments to the new folder ``path``.

    Null and empty texts are a lone ``end_id``; null ids come first, and rows that share an id are
    kept side by side.  The documents are range-partitioned by id, so the files follow each other
    in that order and each is written by a task of its own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for segment, batch in enumerate(small_batches(batches, "text", SEGMENT_BYTES)):
            ids, n = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(n), end_id)
            columns = {
                "part": pa.array([batch.column("part")[0].as_py()], pa.int32()),
                "segment": pa.array([segment], pa.int32()),
                "doc_ids": pa.array([batch.column("doc_id")], pa.list_(pa.int64())),
                "n_tokens": pa.array([n + 1], pa.list_(pa.int64())),
                "payload": pa.array([pack_ids(ids)], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    segments = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, SEGMENT_SCHEMA)
    segments.write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its id, the place of its first token among all, and its tokens as stored.

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers, the end id included.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    counts = segments.groupBy("part", "segment").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    parts = counts.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("ahead", F.coalesce(F.sum("n").over(in_part), F.lit(0))).join(
        parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "part"
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                counts = batch.column("n_tokens")[row].values.to_numpy()
                ends = np.cumsum(counts)
                ids = unpack_ids(batch.column("payload")[row].as_buffer()).astype("<u4", copy=False)
                offsets = np.concatenate([[0], ends]).astype(np.int32) * 4
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array(np.full(len(counts), batch.column("part")[row].as_py(), np.int32)),
                        "segment": pa.array(np.full(len(counts), batch.column("segment")[row].as_py(), np.int32)),
                        "doc_id": batch.column("doc_ids")[row].values,
                        "ahead_in_segment": pa.array(ends - counts),
                        "tokens": pa.Array.from_buffers(
                            pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())]
                        ),
                    }
                )

    rows = segments.mapInArrow(decode, "part int, segment int, doc_id bigint, ahead_in_segment bigint, tokens binary")
    places = starts.select("part", "segment", (F.col("before") + F.col("ahead")).alias("start"))
    return rows.join(broadcast_if_small(places), ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("ahead_in_segment")).alias("start"), "tokens"
    )


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read the files back, and describe what they hold."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = run_dir(spark, "tokens")
    write_token_files(read_corpus(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"), path)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )
