"""Read-only lookup tables from 64-bit hashes to integers, stored as memory-mapped sorted arrays.

A table has one shard file per hash bucket. The leading bits of a hash select a slot of about 16
keys in the shard's slot directory, so each key only stores the next 32 bits. The false positive
rate is about one in 200 million lookups, regardless of table size. Exact tables store full hashes.
Values are highly repetitive, so they are dictionary-encoded.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd

from offerlens.llm.array_files import read_arrays, write_arrays
from offerlens.llm.arrays import hash_columns, positions_by_value, run_offsets

_SLOT_BITS = 4


def write_shard(
    folder: str, stem: str, hashes: np.ndarray, values: np.ndarray, exact: bool
) -> str:
    """Write one bucket's distinct hashes and their values to a shard and return its file name.

    ``values`` has one row per field and one column per hash.
    """
    order = np.argsort(hashes)
    n_bits = max(len(hashes).bit_length() - _SLOT_BITS - 1, 1)
    slots, keys = _split_hashes(hashes[order], n_bits, exact)
    codes, uniques = pd.factorize(hash_columns(values))
    first_indices = run_offsets(np.maximum.accumulate(codes))[:-1]
    arrays = {
        "directory": np.searchsorted(slots, np.arange(2**n_bits + 1)).astype(np.int32),
        "keys": keys,
        "codes": codes.astype(np.min_scalar_type(len(uniques) - 1))[order],
        "values": values.take(first_indices, axis=1),
    }
    return write_arrays(folder, stem, ".hashes", arrays)


@dataclass(frozen=True)
class HashTable:
    """Table metadata, including each bucket's shard file. Empty buckets have no file."""

    name: str
    n_buckets: int
    n_fields: int
    files: Mapping[int, str]


class MappedTable:
    """A worker-side table reader. Shards are memory-mapped lazily and share the page cache."""

    def __init__(self, folder: str, table: HashTable) -> None:
        self._folder = folder
        self._table = table
        self._shards = {}

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return a unique integer id for each hash, or -1 if it is not in the table."""
        ids = np.full(len(hashes), -1)
        for bucket, query_indices, positions in self._find(hashes):
            ids[query_indices] = positions * self._table.n_buckets + bucket
        return ids

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a value matrix and each hash's column index. Missing hashes map to zeros."""
        values = [np.zeros((self._table.n_fields, 1), np.int64)]
        n_values = 1
        value_indices = np.zeros(len(hashes), np.int32)
        for bucket, query_indices, positions in self._find(hashes):
            shard = self._shards[bucket]
            shard_values = shard["values"]
            codes = shard["codes"][positions]
            if shard_values.shape[1] > len(codes):
                shard_values = shard_values.take(codes, axis=1)
                codes = np.arange(len(codes))
            value_indices[query_indices] = codes + np.int32(n_values)
            values.append(shard_values)
            n_values += shard_values.shape[1]
        return np.hstack(values), value_indices

    def _find(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each bucket with the input indices and shard positions of the hashes found in it."""
        for bucket, query_indices in positions_by_value(
            hashes % np.uint64(self._table.n_buckets)
        ):
            if bucket not in self._table.files:
                continue
            if bucket not in self._shards:
                self._shards[bucket] = read_arrays(
                    self._folder, self._table.files[bucket]
                )
            shard = self._shards[bucket]
            positions, is_found = _search_slots(
                shard["directory"], shard["keys"], hashes[query_indices]
            )
            yield bucket, query_indices[is_found], positions[is_found]


def _split_hashes(
    hashes: np.ndarray, n_bits: int, exact: bool
) -> tuple[np.ndarray, np.ndarray]:
    keys = hashes if exact else (hashes >> (32 - n_bits)).astype(np.uint32)
    return (hashes >> (64 - n_bits)).view(np.int64), keys


def _search_slots(
    directory: np.ndarray, keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search in each hash's slot and return positions and a match mask."""
    slots, query_keys = _split_hashes(
        hashes, (len(directory) - 1).bit_length() - 1, keys.itemsize == 8
    )
    before_first = directory[slots].astype(np.int64) - 1
    last = directory[1:][slots].astype(np.int64) - 1
    positions = before_first
    for power in reversed(range(int((last - before_first).max()).bit_length())):
        probes = np.minimum(positions + 2**power, last)
        positions = positions + (probes - positions) * (keys[probes] <= query_keys)
    return positions, (positions > before_first) & (keys[positions] == query_keys)
