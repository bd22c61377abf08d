"""Incremental Parquet tables, written in increasing batch order by a single writer at a time.

Each batch goes to a new directory, and readers see only directories with a success marker.
Writes are therefore atomic and idempotent: an interruption never exposes a partial batch, and a
replayed batch is skipped. Nothing is overwritten: compaction writes a new directory that supersedes
its inputs.
"""

from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens.sources import filesystem
from offerlens.sources.stages import SUCCESS_MARKER, write_stage

_BATCH = "_batch"
_DELETED = "_deleted"


class Part(NamedTuple):
    """A committed directory that holds ``n_batches`` batches, from ``first`` to ``last``."""

    last: int
    n_batches: int
    first: int
    folder: str

    @classmethod
    def at(cls, path: str) -> "Part":
        """Parse a part's metadata from its directory name."""
        _, last_batch_id, _, *compaction_fields = path.rpartition("/")[2].split("_")
        return cls(
            int(last_batch_id), *map(int, compaction_fields or (1, last_batch_id)), path
        )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with tiered compaction.

    Whenever ``fan_in`` parts hold the same number of batches they are compacted, so the part count
    and write amplification grow only logarithmically with the number of batches.
    Each part is partitioned by the ``partitions`` columns to allow partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    partitions: tuple[str, ...] = ()
    fan_in: int = 8
    _written: set[str] = field(default_factory=set, init=False, compare=False)

    def parts(self, since: int | None = None) -> list[Part]:
        """List non-superseded parts in order, optionally those ending at or after ``since``."""
        marker_pattern = filesystem.join(self.path, "batch_*", SUCCESS_MARKER)
        committed_parts = (
            Part.at(m.rpartition("/")[0])
            for m in filesystem.glob_paths(self.spark, marker_pattern)
        )
        active_parts = []
        for part in sorted(committed_parts, reverse=True):
            if not active_parts or part.last < active_parts[0].first:
                active_parts.insert(0, part)
        return [part for part in active_parts if since is None or part.last >= since]

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, if any."""
        return max((part.last for part in self.parts()), default=None)

    def has(self, batch_id: int) -> bool:
        """Return whether a committed part covers the batch ID."""
        return any(part.first <= batch_id for part in self.parts(since=batch_id))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless already committed. The latest batch always has its own part."""
        if self.has(batch_id):
            return
        while len(tail := self.parts()[-self.fan_in :]) == self.fan_in > 1:
            if tail[0].n_batches != tail[-1].n_batches:
                break
            suffix = f"_{self.fan_in * tail[0].n_batches}_{tail[0].first}"
            self._write(self._read(tail).hint("rebalance"), tail[-1].last, suffix)
        self._write(df.to(StructType.fromDDL(self.schema)), batch_id, "")

    def read(self, since: int | None = None) -> DataFrame:
        """Read all active parts, or only those ending at or after batch ``since``."""
        return self._read(self.parts(since))

    def read_earlier(self) -> DataFrame:
        """Read all batches except the latest."""
        return self._read(self.parts()[:-1])

    def clean_up(self, since: int | None = None) -> None:
        """Delete the parts written by this instance that ``read(since)`` does not need.

        Pre-existing directories are never deleted.
        """
        retained_names = {part.folder.rpartition("/")[2] for part in self.parts(since)}
        for name in self._written - retained_names:
            filesystem.remove(self.spark, filesystem.join(self.path, name))
            self._written.remove(name)

    def _write(self, df: DataFrame, last_batch_id: int, suffix: str) -> None:
        name = f"batch_{last_batch_id}_{uuid4().hex}{suffix}"
        output_df = df.hint("rebalance", *self.partitions) if self.partitions else df
        part_path = filesystem.join(self.path, name)
        write_stage(output_df, part_path, replace=False, partitions=self.partitions)
        self._written.add(name)

    def _read(self, parts: list[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema)
        part_paths = [part.folder for part in parts]
        if self.partitions:
            return reduce(DataFrame.unionByName, map(reader.parquet, part_paths))
        return reader.parquet(*part_paths)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A batch writes only its changes, without reading the table. A new snapshot is written once at
    least ``max_pending`` batches are pending and their total size reaches the current snapshot's,
    so compaction cost is also proportional to the volume of changes.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    max_pending: int = 10

    @cached_property
    def _snapshots(self) -> AppendTable:
        snapshots_dir = filesystem.join(self.path, "snapshots")
        return AppendTable(self.spark, snapshots_dir, self.schema, fan_in=1)

    @cached_property
    def _changes(self) -> AppendTable:
        changes_schema = f"{self.schema}, {_DELETED} boolean, {_BATCH} bigint"
        return AppendTable(
            self.spark, filesystem.join(self.path, "changes"), changes_schema
        )

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, if any."""
        parts = self._snapshots.parts() + self._changes.parts()
        return max((part.last for part in parts), default=None)

    def next_batch(self) -> int:
        """Return the next batch ID, for callers that do not supply their own."""
        last_batch_id = self.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def has(self, batch_id: int) -> bool:
        """Return whether a batch was committed. Batches removed by cleanup are not tracked."""
        return self._snapshots.has(batch_id) or self._changes.has(batch_id)

    def read(self) -> DataFrame:
        """Read the table as of its latest committed batch."""
        snapshot_batch_id = self._snapshots.last_batch()
        snapshot = self._snapshots.read(since=snapshot_batch_id)
        if snapshot_batch_id == self.last_batch():
            return snapshot
        return self._apply(
            snapshot,
            self._changes.read(since=snapshot_batch_id).where(
                F.col(_BATCH) > snapshot_batch_id
            ),
        )

    def merge(self, batch_id: int, upserts: DataFrame) -> None:
        """Upsert rows by key, unless the batch is already committed."""
        self._commit(batch_id, upserts.withColumn(_DELETED, F.lit(False)))

    def replace(self, batch_id: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Upsert ``new_df`` and delete the keys that are in ``old_df`` but not in ``new_df``."""
        if self.last_batch() is None:
            self.merge(batch_id, new_df)
            return
        old_keys = old_df.select(F.struct(*self.key).alias("_key"))
        upserts = new_df.withColumns(
            {"_key": F.struct(*self.key), _DELETED: F.lit(False)}
        )
        changes = old_keys.join(upserts.drop(*self.key), "_key", "full").fillna(
            {_DELETED: True}
        )
        self._commit(batch_id, changes.select("*", "_key.*").drop("_key"))

    def clean_up(self) -> None:
        """Delete the superseded snapshots and changes written by this instance."""
        snapshot_batch_id = self._snapshots.last_batch()
        self._snapshots.clean_up(since=snapshot_batch_id)
        self._changes.clean_up(since=snapshot_batch_id)

    def _commit(self, batch_id: int, changes: DataFrame) -> None:
        if self.has(batch_id):
            return
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {last_batch_id} in {self.path}"
            )
        changes = changes.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
        if last_batch_id is None:
            self._snapshots.append(batch_id, changes.where(~F.col(_DELETED)))
        elif self._is_outweighed():
            self._snapshots.append(batch_id, self._apply(self.read(), changes))
        else:
            self._changes.append(batch_id, changes)

    def _is_outweighed(self) -> bool:
        snapshot_part = self._snapshots.parts()[-1]
        pending_parts = self._changes.parts(since=snapshot_part.last)
        if sum(part.n_batches for part in pending_parts) < self.max_pending:
            return False
        pending_bytes = sum(
            filesystem.size(self.spark, part.folder) for part in pending_parts
        )
        return pending_bytes >= filesystem.size(self.spark, snapshot_part.folder)

    def _apply(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.key).orderBy(F.desc(_BATCH))
        upserts = changes.withColumn("_age", F.row_number().over(latest_first)).where(
            (F.col("_age") == 1) & ~F.col(_DELETED)
        )
        join_condition = [
            F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in self.key
        ]
        unchanged = base_df.alias("old").join(
            changes.alias("new"), join_condition, "left_anti"
        )
        return unchanged.unionByName(upserts.select(*base_df.columns))
