"""Small helpers for functions that Spark calls with Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of ``column`` text, or of one row.

    What a task holds at a time then depends on its longest text only.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        piece = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def list_array(parts: list[np.ndarray], kind: np.dtype) -> pa.ListArray:
    """One list for each array in ``parts``, without a Python object for each value."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(x) for x in parts], out=offsets[1:])
    values = np.concatenate(parts).astype(kind, copy=False) if parts else np.empty(0, kind)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def int_lists(column: pa.ListArray) -> Iterator[list[int]]:
    """The lists of a column of whole numbers; a null list is empty."""
    filled = pc.list_value_length(column).fill_null(0).to_numpy()
    values = column.flatten().to_numpy()
    for end, length in zip(np.cumsum(filled), filled):
        yield values[end - length : end].tolist()
