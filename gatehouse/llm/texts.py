"""Text columns as flat byte arrays, so that per-character work runs in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text in each slice stays near ``limit`` bytes."""
    for batch in batches:
        text = batch.column(column)
        ends = np.cumsum(np.asarray(text_lengths(text)))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_lengths(column: pa.Array) -> np.ndarray:
    """Bytes of each text, 0 for null."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts one after another, offset of each text and the end); null is empty."""
    lengths = text_lengths(column)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    data = b"".join(x.encode() for x in column.to_pylist() if x)
    return np.frombuffer(data, np.uint8), offsets


def byte_table(characters: str) -> np.ndarray:
    """256 flags: 1 for the given ASCII characters."""
    table = np.zeros(256, np.uint8)
    table[list(characters.encode())] = 1
    return table


def segment_sums(values: np.ndarray, starts: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum of values from each start to the next (starts ascend and don't repeat)."""
    return np.add.reduceat(values, starts, dtype=dtype) if len(starts) else np.zeros(0, dtype)
