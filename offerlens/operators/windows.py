"""Running sums and lead values over ordered groups of any size.

A Spark window processes each group in a single task. That is the cheapest plan for many small
groups, and is what :data:`DEFAULT_WINDOWS` does. For heavily skewed groups, :data:`SLICED_WINDOWS`
computes the same result in parallel: it range-partitions the rows into slices, applies the window
within each slice, and carries one row across each slice boundary. Both strategies share an
interface, so operators work with either.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offerlens.session import get_num_tasks
from offerlens.sources.scratch import checkpoint

Order = Sequence[Column | str]

_SLICE = "_slice"
_GROUP = "_group"
_BOUNDARY = "_border"


class RunningMax(NamedTuple):
    """A term aggregated as a running maximum instead of a sum; null until a non-null value."""

    value: Column


Term = Column | RunningMax


class Windows:
    """Window strategy for groups that each fit in a single task."""

    def within(
        self, rows: DataFrame, keys: Sequence[str], transform: Callable[..., DataFrame]
    ) -> DataFrame:
        """Apply ``transform(rows, windows)``, whose steps must all group by at least ``keys``.

        The rows are repartitioned once by the first key, so later steps on it need no shuffle.
        """
        return transform(rows.repartition(keys[0]), self)

    def settle(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` if this strategy's :meth:`once_per` reads them several times."""
        return rows

    def condense(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum the non-key columns by ``keys`` if that is worth a shuffle. A no-op by default."""
        return rows

    def once_per(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame, Column], DataFrame],
    ) -> DataFrame:
        """Apply ``transform(rows, copies)``, which adds columns that are equal for equal ``keys``.

        Strategies for which it is worth a join pass only the distinct keys to ``transform``, with
        ``copies`` as the row count per key. Rows with a null key may then get null results.
        """
        return transform(rows, F.lit(1))

    def running_sums(
        self, rows: DataFrame, keys: Sequence[str], order: Order, **terms: Term
    ) -> DataFrame:
        """Add each term's running sum per group, including the current row. Nulls count as 0."""
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        totals = {
            name: _aggregate_term(term).over(running_window)
            for name, term in terms.items()
        }
        zero_filled = {
            name: F.zeroifnull(name)
            for name in terms
            if not isinstance(terms[name], RunningMax)
        }
        return rows.withColumns(totals).withColumns(zero_filled)

    def next_value(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        value: Column,
        name: str,
    ) -> DataFrame:
        """Add the next row's ``value`` in ascending ``order``, or null for a group's last row."""
        return rows.withColumn(
            name, F.lead(value).over(Window.partitionBy(*keys).orderBy(*order))
        )


class RepartitionedWindows(Windows):
    """Window strategy that repartitions by the first key into a fixed number of partitions.

    By default, Spark sizes these tasks by compressed bytes, although each holds its rows in memory
    once per sort. Rows that are already partitioned this way are not shuffled again.
    """

    def __init__(self, n_partitions: int) -> None:
        self.n_partitions = n_partitions

    def within(
        self, rows: DataFrame, keys: Sequence[str], transform: Callable[..., DataFrame]
    ) -> DataFrame:
        return transform(self._deal(rows, keys), self)

    def running_sums(
        self, rows: DataFrame, keys: Sequence[str], order: Order, **terms: Term
    ) -> DataFrame:
        return super().running_sums(self._deal(rows, keys), keys, order, **terms)

    def next_value(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        value: Column,
        name: str,
    ) -> DataFrame:
        return super().next_value(self._deal(rows, keys), keys, order, value, name)

    def _deal(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.repartition(self.n_partitions, keys[0])


class SlicedWindows(Windows):
    """Window strategy for groups that are too large for a single task.

    If given, ``n_rows`` determines the number of slices. Otherwise Spark chooses it.
    """

    def __init__(self, n_rows: int | None = None) -> None:
        self.n_rows = n_rows

    def running_sums(
        self, rows: DataFrame, keys: Sequence[str], order: Order, **terms: Term
    ) -> DataFrame:
        sliced = self._cut(rows, keys, order)
        local_sums = super().running_sums(
            _repartition_by_slice(sliced), [_SLICE, *keys], order, **terms
        )
        slice_totals = _aggregate_per_slice(
            sliced,
            keys,
            **{name: _aggregate_term(term) for name, term in terms.items()}
        )
        preceding_window = _slice_order_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggs, output_columns = [], {}
        for name, term in terms.items():
            local = F.col(name)
            prefix = F.col(_BOUNDARY)[name]
            is_max = isinstance(term, RunningMax)
            prefix_aggs.append(
                (F.max if is_max else F.sum)(local).over(preceding_window).alias(name)
            )
            output_columns[name] = (
                F.greatest(local, prefix) if is_max else local + F.zeroifnull(prefix)
            )
        has_preceding = F.count("*").over(preceding_window) > 0
        boundaries = slice_totals.withColumn(
            _BOUNDARY, F.when(has_preceding, F.struct(*prefix_aggs))
        )
        return _join_slice_boundaries(local_sums, keys, boundaries, output_columns)

    def next_value(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        value: Column,
        name: str,
    ) -> DataFrame:
        # Wrap in a struct to distinguish a null value in the next row from having no next row.
        wrapped = F.struct(value.alias("value"))
        sliced = self._cut(rows, keys, order)
        local_leads = super().next_value(
            _repartition_by_slice(sliced), [_SLICE, *keys], order, wrapped, name
        )
        first_values = _aggregate_per_slice(
            sliced, keys, head=F.min_by(wrapped, F.struct(*order))
        )
        boundaries = first_values.withColumn(
            _BOUNDARY, F.lead("head").over(_slice_order_window())
        )
        return _join_slice_boundaries(
            local_leads, keys, boundaries, {name: F.coalesce(name, _BOUNDARY)["value"]}
        )

    def _cut(self, rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
        """Add a slice ID to each row. Range bounds are sampled, so checkpoint to keep it stable."""
        n_slices = (
            []
            if self.n_rows is None
            else [get_num_tasks(rows.sparkSession, self.n_rows)]
        )
        range_partitioned = rows.repartitionByRange(*n_slices, *keys, *order)
        return checkpoint(range_partitioned.withColumn(_SLICE, F.spark_partition_id()))


DEFAULT_WINDOWS = Windows()
SLICED_WINDOWS = SlicedWindows()


def number_rows(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add consecutive row numbers from 1, using one shuffle. ``order`` must have no ties."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {_SLICE: F.spark_partition_id(), name: F.monotonically_increasing_id()}
    sliced = checkpoint(sorted_df.withColumns(id_columns))
    sizes = _aggregate_per_slice(sliced, [], n=F.count("*"), last=F.max(name))
    offsets = sizes.withColumn(
        _BOUNDARY, F.sum("n").over(_slice_order_window()) - F.col("last")
    )
    return _join_slice_boundaries(
        sliced, [], offsets, {name: F.col(name) + F.col(_BOUNDARY)}
    )


def number_by_hash(
    rows: DataFrame, row_hash: Column, tiebreaker: str, name: str
) -> DataFrame:
    """Like :func:`number_rows`, but ordered by a 64-bit hash, with no sampling or checkpoint.

    The leading bits of the hash split the rows into evenly sized slices, a few per task.
    """
    n_bits = (8 * get_num_tasks(rows.sparkSession)).bit_length()
    sliced = rows.withColumn(_SLICE, F.shiftrightunsigned(row_hash, 64 - n_bits))
    local_row_number = F.row_number().over(
        Window.partitionBy(_SLICE).orderBy(row_hash, tiebreaker)
    )
    sizes = _aggregate_per_slice(sliced, [], n=F.count("*"))
    offsets = sizes.withColumn(
        _BOUNDARY, F.sum("n").over(_slice_order_window()) - F.col("n")
    )
    numbered = sliced.withColumn(name, local_row_number)
    return _join_slice_boundaries(
        numbered, [], offsets, {name: F.col(name) + F.col(_BOUNDARY)}
    )


def _aggregate_term(term: Term) -> Column:
    return F.max(term.value) if isinstance(term, RunningMax) else F.sum(term)


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Put each slice in its own partition. By default, a window could hash several to one task."""
    return sliced.repartitionById(max(1, sliced.rdd.getNumPartitions()), _SLICE)


def _group_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a single value with null-safe equality.

    With no keys, the result is always true because slice IDs start at 0. A literal would trigger
    Spark's unpartitioned window warning, even though that window has only one row per slice.
    """
    return F.struct(*keys) if keys else F.col(_SLICE) >= 0


def _aggregate_per_slice(
    sliced: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    grouped = sliced.groupBy(_SLICE, _group_key(keys).alias(_GROUP))
    return grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def _slice_order_window() -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(_SLICE)


def _join_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    boundaries: DataFrame,
    output_columns: dict[str, Column],
) -> DataFrame:
    """Broadcast-join the boundary values to each slice and compute the output columns.

    Only one group can span a slice boundary, so the broadcast has at most one row per slice, which
    is one per task.
    """
    non_null_boundaries = boundaries.where(F.col(_BOUNDARY).isNotNull()).select(
        _SLICE, _GROUP, _BOUNDARY
    )
    return (
        rows.join(F.broadcast(non_null_boundaries), _SLICE, "left")
        .withColumn(
            _BOUNDARY, F.when(F.col(_GROUP) == _group_key(keys), F.col(_BOUNDARY))
        )
        .withColumns(output_columns)
        .drop(_SLICE, _GROUP, _BOUNDARY)
    )
