"""Byte-level BPE: texts to token ids by a local rank file, and ids back to the very bytes.

A rank file holds one token a line: its bytes in base 64, a space, and its id.  Each match of the
split pattern is encoded by itself, and special tokens are never made.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from roomtally.llm.arrow import int_lists, list_array, small_batches
from roomtally.llm.tables import read_corpus

# Contractions, then words, numbers and other signs with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded piece by piece.
PIECE_CHARS = 1 << 17
# White space as the split pattern has it, in runs that are too long for its search.
_LONG_SPACE = re.compile("[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
# Between two word characters, a single space always starts a new match of the split pattern.
_SAFE_BOUNDARY = re.compile(r"(?<=\w) (?=\w)")


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file; each Python worker reads the file once."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters whose ids, joined, are those of the whole."""
    start = 0
    while len(text) - start > size:
        boundary = _SAFE_BOUNDARY.search(text, start + size)
        if not boundary:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text of any length and content."""
    pieces, start = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
        # The run is one match, without its last character if more text follows.
        end = run.end() - (run.end() < len(text))
        pieces += [encoding.encode_to_numpy(p, disallowed_special=()) for p in safe_pieces(text[start : run.start()])]
        pieces.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        start = end
    pieces += [encoding.encode_to_numpy(p, disallowed_special=()) for p in safe_pieces(text[start:])]
    return pieces[0] if len(pieces) == 1 else np.concatenate(pieces)


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text_col`` in ``ids_col``, which replaces a column of that name.

    A null or empty text has no ids.  Rows are encoded where they lie, without a shuffle;
    ``ranks_path`` must be readable on every executor.
    """
    kept = docs.drop(ids_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in small_batches(batches, text_col):
            ids = [encode_text(encoding, text or "") for text in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, list_array(ids, np.int32)], [*batch.schema.names, ids_col])

    return kept.mapInArrow(encode, StructType([*kept.schema, StructField(ids_col, ArrayType(IntegerType()))]))


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that ``ids_col`` stands for in ``bytes_col``.

    The bytes are not read as UTF-8, so ids cut off inside a character decode as well.  Null ids
    give no bytes.
    """
    kept = encoded.drop(bytes_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            texts = [encoding.decode_bytes(ids) for ids in int_lists(batch.column(ids_col))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, bytes_col]
            )

    return kept.mapInArrow(decode, StructType([*kept.schema, StructField(bytes_col, BinaryType())]))


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of the ids and of the bytes decoded from them."""
    decoded = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary and decoded again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(read_corpus(spark, data_dir), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
