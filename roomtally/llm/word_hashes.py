"""Words of many texts at once, as 64-bit hashes worked out on the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_random = np.random.default_rng(20_250_101)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64) << np.uint64(1) | np.uint64(1)
_PLACE_FACTORS = _random.integers(1, 1 << 63, 4096, np.uint64) << np.uint64(1) | np.uint64(1)
_WORD_FACTORS = _random.integers(1, 1 << 63, 64, np.uint64) << np.uint64(1) | np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32  # A-Z
# Space and the control characters from tab to carriage return.
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """``hashes`` of all words in order; text ``i`` has those from ``ends[i - 1]`` up to ``ends[i]``."""

    hashes: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the ends of the texts in them; a null text is empty."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    if data is None or not len(filled):
        return np.empty(0, np.uint8), np.zeros(len(filled), np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def words_of(texts: pa.Array) -> Words:
    """Hashes of the words (runs of anything but white space), with A-Z in lower case."""
    data, text_ends = text_bytes(texts)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(text_ends), np.int64))
    inside = ~_WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = np.concatenate([[0], text_ends[:-1]])
    text_starts = text_starts[text_starts < len(data)]
    first[text_starts] = inside[text_starts]  # no word goes on into the next text
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(np.empty(0, np.uint64), np.zeros(len(text_ends), np.int64))
    places = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(starts, prepend=0, append=len(data)))
    values = _BYTE_VALUES[_LOWER[data]] * _PLACE_FACTORS[places & 4095]
    values[~inside] = 0
    return Words(mixed(np.add.reduceat(values, starts)), np.searchsorted(starts, text_ends))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each ``n`` words in a row; texts aren't told apart here."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        total += hashes[i : i + len(total)] * _WORD_FACTORS[i]
    return mixed(total + np.uint64(n))
