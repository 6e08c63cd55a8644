"""Utilities for ragged NumPy arrays (flat values plus offsets) and their Arrow equivalents."""

import io
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, dtype)
    np.cumsum(lengths, dtype=dtype, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split ``values`` into runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def row_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def batch_by_weight(
    items: Iterable, weight_fn: Callable[[Any], int], limit: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total weight reaches ``limit``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, treating nulls as empty."""
    column = _combine_chunks(column)
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary column, treating nulls as empty."""
    column = _combine_chunks(column).cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column as UTF-8. Nulls become empty strings and invalid bytes become U+FFFD."""
    encoded = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") if text else "" for text in encoded]


def to_bytes(record: Any) -> bytes:
    """Serialize a dataclass of arrays to NumPy's ``.npz`` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **vars(record))
    return buffer.getvalue()


def from_bytes(record_type: type, content: bytes) -> Any:
    """Deserialize a dataclass written by :func:`to_bytes`."""
    return record_type(**np.load(io.BytesIO(content)))


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
