"""Helpers for ragged arrays within a task, stored as a flat array of values plus row offsets.

Row `i` is `values[offsets[i]:offsets[i + 1]]`, matching Arrow's layout.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Processing chunks of this size keeps temporary arrays small, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    is_non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(is_non_empty), *values.shape[1:]), dtype)
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], axis=0, dtype=dtype
    )
    return sums


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of true values. Runs never span rows."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def unpack(
    array: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy numeric view of non-null strings or binaries, and the row offsets."""
    is_large_type = pa.types.is_large_string(array.type) or pa.types.is_large_binary(
        array.type
    )
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large_type else np.int32)
    offsets = offsets[array.offset : array.offset + len(array) + 1].astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array; the inverse of `unpack`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_rows(elements: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each row's strings or binaries into a single binary value."""
    values, element_offsets = unpack(elements)
    return pack(values, element_offsets[offsets])


def iter_chunk_slices(array: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of strings or binaries, each with at most `max_bytes` or one oversized value."""
    _, offsets = unpack(array)
    start = 0
    while start < len(array):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `targets` found in `sorted_values`, and their positions in that array."""
    if not len(sorted_values):
        return np.zeros(len(targets), bool), np.zeros(0, np.int64)
    positions = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    found = sorted_values[positions] == targets
    return found, positions[found]
