"""Event history, partitioned so that an incremental batch reads only the events it can affect.

Events after a receipt's expiry cannot change its match or overlaps. Events are therefore
partitioned by account hash bucket and by the period in which they expire (stop being open). A
batch prunes the partitions of unrelated buckets and of periods before its earliest event. There is
no lateness limit: a late-arriving event just extends the lookback.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.skew import HotKeys
from offerlens.sources.incremental import AppendTable
from offerlens.sources.scratch import Workspace

# Partition layout. Times beyond the last period are clamped to it.
_N_BUCKETS = 4
_DAYS_PER_PERIOD = 4
_LAST_PERIOD = 11


class History:
    """Append-only store of events with ``account_id``, ``time`` and nullable offer ``duration``."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        table_schema = f"{schema}, period int, bucket int"
        self.table = AppendTable(spark, path, table_schema, ("period", "bucket"))

    def append(self, batch_id: int, events: DataFrame) -> None:
        """Append a batch idempotently, skipping it if it was already written."""
        partition_cols = {"period": _period_index(_open_until()), "bucket": _bucket()}
        self.table.append(batch_id, events.withColumns(partition_cols))

    def still_open(self, keys: Sequence[str], workspace: Workspace) -> DataFrame:
        """Return the latest batch plus events not yet expired at its earliest time for each key."""
        if len(self.table.parts()) == 1:
            return self.table.read()
        start_times = self._newest().groupBy(*keys).agg(F.min("time").alias("since"))
        return workspace.store(self.open_since(workspace.store(start_times), keys))

    def with_context(
        self,
        workspace: Workspace,
        lookback_fn: Callable[[Column], Column] = lambda time: time,
    ) -> DataFrame:
        """Return the events the latest batch can affect, plus all events that overlap them.

        ``lookback_fn`` maps a new event's time to an ``affected_from`` at or before that time.
        Events from prior batches get their account's minimum. ``is_affected`` flags events open at
        or after ``affected_from``. New events always qualify, so they skip the lookup and copy.
        """
        latest_batch = self._newest()
        if len(self.table.parts()) == 1:
            events = latest_batch.withColumn("affected_from", F.lit(float("-inf")))
        else:
            new_events = latest_batch.withColumn(
                "affected_from", lookback_fn(F.col("time"))
            )
            events = self._context_of(new_events, workspace).unionByName(new_events)
        return events.withColumn("is_affected", _open_until() >= F.col("affected_from"))

    def open_since(
        self,
        start_times: DataFrame,
        keys: Sequence[str],
        events: DataFrame | None = None,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Return the events open at or after their key's ``since`` value in ``start_times``.

        Pass ``events`` to scan a subset of the batches, and ``hot_keys`` to skip hot key detection.
        """
        events = self.table.read() if events is None else events
        hot_keys = HotKeys.find(self._newest(), *keys) if hot_keys is None else hot_keys
        min_periods = (
            start_times.groupBy(_bucket())
            .agg(F.min(_period_index(F.col("since"))))
            .collect()
        )
        partition_filters = (
            (F.col("bucket") == b) & (F.col("period") >= p) for b, p in min_periods
        )
        candidates = events.where(reduce(operator.or_, partition_filters, F.lit(False)))
        return hot_keys.join(candidates, start_times, "inner").where(
            _open_until() >= F.col("since")
        )

    def _context_of(self, new_events: DataFrame, workspace: Workspace) -> DataFrame:
        """Return prior-batch events that ``new_events`` can affect, plus those overlapping them."""
        keys = ["account_id"]
        prior_events = self.table.read_earlier()
        hot_keys = HotKeys.find(new_events, *keys)
        interval_start = F.col("time") + F.least("duration", F.lit(0.0))

        def find_open_events(events: DataFrame) -> DataFrame:
            start_times = events.groupBy(*keys).agg(
                F.min("affected_from").alias("affected_from"),
                F.min(F.least(interval_start, "affected_from")).alias("since"),
            )
            return self.open_since(
                workspace.store(start_times), keys, prior_events, hot_keys
            ).drop("since")

        affected = find_open_events(new_events)
        return workspace.store(find_open_events(affected))

    def _newest(self) -> DataFrame:
        return self.table.read(since=self.table.last_batch())


def _bucket() -> Column:
    return F.pmod(F.xxhash64("account_id"), F.lit(_N_BUCKETS))


def _open_until() -> Column:
    return F.col("time") + F.greatest("duration", F.lit(0.0))


def _period_index(time: Column) -> Column:
    clamped = F.least(
        F.greatest(time / _DAYS_PER_PERIOD, F.lit(0.0)), F.lit(float(_LAST_PERIOD))
    )
    return clamped.cast("int")
