"""Shuffle large numbers of small integer records as compressed binary blocks.

One Spark row per word takes several times the size of the corpus. Instead, each task packs its
records for a bucket into a single binary block (the ``parcel`` column), and Spark shuffles the
blocks. Records are stored in an int64 array of shape ``(n_fields, n_records)``.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.arrays import positions_by_value
from offerlens.llm.tasks import Columns, map_partitions
from offerlens.session import get_num_tasks

PACKED_RECORDS_SCHEMA = "bucket bigint, parcel binary"
_HEADER = struct.Struct("<IB")
_REPACK_BATCH_SIZE = 2**19


def pack(records: np.ndarray) -> bytes:
    """Split records into byte planes and compress them into a block.

    The first field is delta-encoded, so compression is best when it is sorted in ascending order.
    """
    fields = records.copy(order="C")
    fields[0, 1:] = np.diff(records[0])
    used_bits = np.bitwise_or.reduce(fields.view(np.uint64), axis=1).tolist()
    widths = bytes((bits.bit_length() + 7) // 8 for bits in used_bits)
    field_bytes = fields.view(np.uint8).reshape(*fields.shape, 8)
    planes = b"".join(
        field[:, :width].T.copy() for field, width in zip(field_bytes, widths)
    )
    return (
        _HEADER.pack(fields.shape[1], len(fields))
        + widths
        + zstandard.compress(planes, 1)
    )


def unpack(block: bytes) -> np.ndarray:
    """Decode the records in a block produced by :func:`pack`."""
    n_records, n_fields = _HEADER.unpack_from(block)
    body_offset = _HEADER.size + n_fields
    widths = block[_HEADER.size : body_offset]
    content = np.frombuffer(zstandard.decompress(block[body_offset:]), np.uint8)
    planes = iter(content.reshape(sum(widths), n_records))
    field_bytes = np.zeros((n_fields, n_records, 8), np.uint8)
    for field, width in zip(field_bytes, widths):
        for byte_index in range(width):
            field[:, byte_index] = next(planes)
    records = field_bytes.view(np.int64).reshape(n_fields, n_records)
    np.cumsum(records[0], out=records[0])
    return records


def coalesce_records(
    chunks: Iterable[np.ndarray], min_records: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive chunks into arrays of at least ``min_records``, except the last."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= min_records:
            combined = np.hstack(buffer)
            buffer = []
            n_buffered = 0
            yield combined
    if buffer:
        yield np.hstack(buffer)


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning into numbered buckets, each read in full by a single task.

    A batch is split into at most ``fan_out`` blocks, so blocks stay large regardless of the bucket
    count. With more buckets than that, records are first shuffled by bucket range, and each further
    shuffle narrows the range.
    """

    count: int
    fan_out: int = 1024

    @classmethod
    def holding(
        cls, spark: SparkSession, n_records: int | None, records_per_bucket: int
    ) -> "Buckets":
        """Create enough buckets for ``n_records``, with at least one bucket per core."""
        return cls(
            max(
                spark.sparkContext.defaultParallelism,
                (n_records or 0) // records_per_bucket,
            )
        )

    def parcels(self, records: np.ndarray, hashes: np.ndarray) -> Columns:
        """Hash-partition and pack records inside a task, in ``PACKED_RECORDS_SCHEMA`` format."""
        bucket_ids = (hashes % np.uint64(self.count)).view(np.int64)
        return _pack_by_bucket(records, bucket_ids, self._strides()[0])

    def gather(
        self,
        packed_df: DataFrame,
        reducer: Callable[[int, Iterator[np.ndarray]], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks, then call ``reducer`` with each bucket's id and chunks of records."""
        n_partitions = min(self.count, get_num_tasks(packed_df.sparkSession))

        def shuffle_by_bucket(df: DataFrame, stride: int) -> DataFrame:
            # Spread each bucket range across partitions. Salting with the source partition id
            # ensures that a retried task picks the same target.
            target = (F.col("bucket") + F.spark_partition_id() % stride) % n_partitions
            with_target = df.withColumn("target", target.cast("int"))
            repartitioned = with_target.repartitionById(n_partitions, "target").drop(
                "target"
            )
            return repartitioned.sortWithinPartitions("bucket")

        def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for bucket, chunks in _group_by_bucket(batches):
                yield from reducer(bucket, chunks)

        strides = self._strides()
        for stride, next_stride in zip(strides, strides[1:]):
            packed_df = map_partitions(
                shuffle_by_bucket(packed_df, stride),
                partial(_rebucket, next_stride),
                PACKED_RECORDS_SCHEMA,
            )
        return map_partitions(shuffle_by_bucket(packed_df, 1), reduce_partition, schema)

    def _strides(self) -> list[int]:
        """Return the number of buckets per block for each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def _pack_by_bucket(
    records: np.ndarray, bucket_ids: np.ndarray, stride: int
) -> Columns:
    if stride > 1:
        records = np.vstack([records, bucket_ids % stride])
    groups = list(positions_by_value(bucket_ids // stride))
    return (
        [range_index * stride for range_index, _ in groups],
        [pack(records.take(indices, axis=1)) for _, indices in groups],
    )


def _rebucket(stride: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for first_bucket, chunks in _group_by_bucket(batches):
        for records in coalesce_records(chunks, _REPACK_BATCH_SIZE):
            yield _pack_by_bucket(records[:-1], first_bucket + records[-1], stride)


def _group_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for bucket, group in groupby(rows, itemgetter(0)):
        yield bucket, (unpack(block) for _, block in group)
