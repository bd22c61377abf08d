"""Exact distributed counts of n-grams of token ids.

A record holds an n-gram's token ids followed by its counts. Each batch is pre-aggregated on the map
side, then hash-partitioned on the full n-gram. This avoids skew from both frequent n-grams and words
that precede many different words.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.arrays import hash_columns, run_offsets
from offerlens.llm.hash_arrays import HashTable, write_shard
from offerlens.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    Buckets,
    coalesce_records,
    pack,
    unpack,
)
from offerlens.llm.tasks import LARGE_ROW_WRITE_OPTIONS, Columns, map_partitions
from offerlens.sources.scratch import Workspace

Source = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]

RECORDS_PER_BUCKET = 2**19
_COUNTS_SCHEMA = (
    f"{PACKED_RECORDS_SCHEMA}, n_distinct bigint, total bigint, spectrum array<bigint>"
)
_SPECTRUM = range(1, 5)


@dataclass(frozen=True)
class Counts:
    """Materialised counts of distinct n-grams, stored as one packed block per bucket.

    Attributes:
        width: Token ids per n-gram.
        total: Sum of the first count field.
        spectrum: Counts of counts: the number of n-grams whose first count is 1, 2, 3 and 4.
        n_counts: Count fields per n-gram.
    """

    parcels: DataFrame
    buckets: Buckets
    width: int
    n_distinct: int
    total: int
    spectrum: tuple[int, ...]
    n_counts: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        source: Source,
        width: int,
        buckets: Buckets,
        workspace: Workspace,
    ) -> "Counts":
        """Aggregate the records that ``source`` yields from each partition's batches."""
        partial_counts = map_partitions(
            df,
            partial(_emit_partial_counts, source, width, buckets),
            PACKED_RECORDS_SCHEMA,
        )
        aggregated = workspace.store(
            buckets.gather(
                partial_counts, partial(_aggregate_bucket, width), _COUNTS_SCHEMA
            ),
            LARGE_ROW_WRITE_OPTIONS,
        )
        stat_columns = [
            "n_distinct",
            "total",
            *(F.element_at("spectrum", n) for n in _SPECTRUM),
        ]
        stats = aggregated.agg(
            *(F.zeroifnull(F.sum(column)) for column in stat_columns)
        )
        n_distinct, total, *spectrum = stats.first()
        packed_df = aggregated.select("bucket", "parcel")
        return cls(packed_df, buckets, width, n_distinct, total, tuple(spectrum))

    def shortened(
        self,
        derive: Callable[[np.ndarray], np.ndarray],
        n_counts: int,
        workspace: Workspace,
    ) -> "Counts":
        """Aggregate the (n-1)-gram records that ``derive`` produces from these counts.

        Each derived record has ``n_counts`` count fields.
        """
        buckets = Buckets.holding(
            self.parcels.sparkSession, self.n_distinct, RECORDS_PER_BUCKET
        )
        source = partial(_derive_records, derive)
        counts = Counts.of(self.parcels, source, self.width - 1, buckets, workspace)
        return replace(counts, n_counts=n_counts)


def write_table(
    sources: Sequence[Counts], folder: str, name: str, exact: bool = False
) -> HashTable:
    """Outer-join counts and write them as sorted arrays, keyed by each n-gram's ``hash_columns``.

    All sources must have the same width and buckets. An n-gram missing from a source gets a count
    of 0 for that source.
    """
    source_dfs = (
        counts.parcels.toDF("bucket", f"parcel{n}") for n, counts in enumerate(sources)
    )
    joined_df = reduce(
        lambda left, right: left.join(right, "bucket", "full"), source_dfs
    )
    n_counts = [counts.n_counts for counts in sources]
    write_partition = partial(_write, folder, name, sources[0].width, n_counts, exact)
    shard_files = map_partitions(
        joined_df, write_partition, "bucket bigint, file string"
    ).collect()
    return HashTable(name, sources[0].buckets.count, sum(n_counts), dict(shard_files))


def sum_by_tuple(records: np.ndarray, width: int) -> np.ndarray:
    """Group records by n-gram and sum their counts. The result is sorted by n-gram."""
    keys = records[0]
    for ids in records[1:width]:
        base = int(ids.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + ids
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    sums = [np.add.reduceat(counts[order], starts) for counts in records[width:]]
    return np.vstack([records[:width].take(order[starts], axis=1), *sums])


def _emit_partial_counts(
    source: Source, width: int, buckets: Buckets, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for records in coalesce_records(source(batches), RECORDS_PER_BUCKET):
        records = sum_by_tuple(records, width)
        yield buckets.parcels(records, hash_columns(records[:width]))


def _aggregate_bucket(
    width: int, bucket: int, parts: Iterator[np.ndarray]
) -> Iterator[Columns]:
    acc = []
    for records in coalesce_records(parts, 2 * RECORDS_PER_BUCKET):
        acc = [sum_by_tuple(np.hstack([*acc, records]) if acc else records, width)]
    counts = acc[0][width]
    spectrum = [int((counts == n).sum()) for n in _SPECTRUM]
    yield [bucket], [pack(acc[0])], [len(counts)], [int(counts.sum())], [spectrum]


def _derive_records(
    derive: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    return (
        derive(unpack(block))
        for batch in batches
        for block in batch["parcel"].to_pylist()
    )


def _write(
    folder: str,
    name: str,
    width: int,
    n_counts: list[int],
    exact: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for bucket, *blocks in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        sources = [
            unpack(block) if block else np.empty((width + n, 0), np.int64)
            for block, n in zip(blocks, n_counts)
        ]
        codes, hashes = pd.factorize(
            np.concatenate([hash_columns(x[:width]) for x in sources])
        )
        codes_by_source = np.split(
            codes, np.cumsum([records.shape[1] for records in sources])
        )
        values = [np.zeros((n, len(hashes)), np.int64) for n in n_counts]
        for source_values, records, source_codes in zip(
            values, sources, codes_by_source
        ):
            source_values[:, source_codes] = records[width:]
        yield [bucket], [
            write_shard(folder, f"{name}-{bucket}", hashes, np.vstack(values), exact)
        ]
