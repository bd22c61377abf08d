"""NumPy helpers for ragged arrays: many short lists stored as one flat array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB
_UINT64_MASK = 2**64 - 1
_MIX_CHUNK_SIZE = 2**14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers, returning ``uint64`` values."""
    return _mix64_inplace(values.view(np.uint64).copy())


def mix64_scalar(value: int) -> int:
    """Compute :func:`mix64` of a single integer's low 64 bits, avoiding the array overhead."""
    bits = value & _UINT64_MASK
    bits = (bits ^ bits >> 30) * _MIX_MULTIPLIER_1 & _UINT64_MASK
    bits = (bits ^ bits >> 27) * _MIX_MULTIPLIER_2 & _UINT64_MASK
    return bits ^ bits >> 31


def hash_columns(columns) -> np.ndarray:
    """Compute a 64-bit hash per row across equal-length 64-bit columns."""
    hashes = np.full(columns[0].shape, GOLDEN_GAMMA)
    for column in columns:
        hashes += column.view(np.uint64)
        _mix64_inplace(hashes)
    return hashes


def _mix64_inplace(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place, in chunks that fit in the CPU cache."""
    flat = values.reshape(-1)
    for start in range(0, len(flat), _MIX_CHUNK_SIZE):
        bits = flat[start : start + _MIX_CHUNK_SIZE]
        bits ^= bits >> 30
        bits *= _MIX_MULTIPLIER_1
        bits ^= bits >> 27
        bits *= _MIX_MULTIPLIER_2
        bits ^= bits >> 31
    return values


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. ``np.unique`` is several times slower on integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices in ascending order. Values must be non-negative."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    offsets = run_offsets(downcast[order])
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield int(downcast[order[start]]), order[start:end]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the bytes of one list per row."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow binary or string array without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def from_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), sizes_to_offsets(sizes)
