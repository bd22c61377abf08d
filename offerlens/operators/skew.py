"""Skew-aware joins and windows for data where one key, such as a guest account, has most rows.

Hot key detection only affects how work is distributed, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from offerlens.operators.windows import (
    DEFAULT_WINDOWS,
    RepartitionedWindows,
    SlicedWindows,
    Windows,
)
from offerlens.session import get_min_tasks, get_num_tasks
from offerlens.sources.scratch import checkpoint

HOT_KEY_ROWS_SETTING = "spark.offerlens.hotKeyRows"
BROADCAST_BYTES_SETTING = "spark.offerlens.broadcastBytes"

_DEFAULT_HOT_KEY_ROWS = 100_000
_DEFAULT_BROADCAST_BYTES = 16 * 2**20
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 4096
_SALTS_PER_SHARE = 16
_SALT = "_salt"
_COPIES = "_copies"

Transform = Callable[..., DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The values of a key that have too many rows for one task.

    Attributes:
        key: The key columns.
        salts: Mapping from each hot key's hash to its number of salt buckets, largest first.
        n_rows: Estimated row count of the table; 0 if it is too small to have hot keys.
    """

    key: tuple[str, ...]
    salts: Mapping[int, int]
    n_rows: int

    @classmethod
    def find(cls, df: DataFrame, *key: str) -> "HotKeys":
        """Sample ``df`` to find keys that would each fill more than half a shuffle partition.

        Keys with fewer than ``spark.offerlens.hotKeyRows`` rows are not worth splitting. Keys with
        less than 1/4096 of all rows are also skipped, which bounds the number of hot keys.
        """
        spark = df.sparkSession
        min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
        min_sampled_rows = min(min_rows, _SAMPLED_ROWS_PER_HOT_KEY)
        top_counts = (
            df.select(*key)
            .sample(min_sampled_rows / min_rows, seed=0)
            .rollup(F.xxhash64(*key))
            .agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_sampled_rows)
            .orderBy(F.desc("n"))
            .take(_MAX_HOT_KEYS + 1)
        )
        counts = dict(top_counts)
        n_sampled = counts.pop(None, 0)
        n_rows = n_sampled * min_rows // min_sampled_rows
        n_partitions = max(get_num_tasks(spark), get_min_tasks(spark, n_rows))
        sampled_per_partition = n_sampled / min(n_partitions, _MAX_HOT_KEYS // 2)
        skew_ratios = {
            key_hash: n / sampled_per_partition
            for key_hash, n in counts.items()
            if 2 * n > sampled_per_partition
        }
        salts = {
            key_hash: int(_SALTS_PER_SHARE * ratio)
            for key_hash, ratio in skew_ratios.items()
        }
        return cls(key, salts, n_rows)

    def __bool__(self) -> bool:
        return bool(self.salts)

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(f'`{column}`' for column in self.key)})"

    @property
    def _is_hot(self) -> Column:
        return F.expr(f"{self._hash} IN ({', '.join(map(str, self.salts))})")

    @property
    def _n_salts(self) -> Column:
        entries = ", ".join(f"{key_hash}L, {n}" for key_hash, n in self.salts.items())
        return F.when(self._is_hot, F.expr(f"map({entries})[{self._hash}]")).otherwise(
            1
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` if there are hot keys, since :meth:`windowed` then reads it twice."""
        return checkpoint(df) if self else df

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        is_hot = self._is_hot if self else F.lit(False)
        return df.where(~is_hot), df.where(is_hot)

    def windowed(self, transform: Transform, *dfs: DataFrame) -> DataFrame:
        """Run ``transform(*dfs, windows)`` with separate strategies for regular and hot keys."""
        windows = self._ordinary_windows(dfs[0].sparkSession)
        if not self:
            return transform(*dfs, windows)
        regular_dfs, hot_dfs = zip(*map(self.split, dfs), strict=True)
        return transform(*regular_dfs, windows).unionByName(
            transform(*hot_dfs, _HotKeyWindows(self.n_rows))
        )

    def apart(
        self,
        transform: Callable[[DataFrame, "HotKeys"], DataFrame],
        df: DataFrame,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Run ``transform(df, hot_keys)`` separately on regular and hot keys and union the results.

        Every step of ``transform`` must process each key independently. ``materialize`` stores the
        hot rows once; otherwise each step would split its input again and scan the full table for
        every pass over those rows.
        """
        if not self:
            return transform(df, self)
        regular_df, hot_df = self.split(df)
        no_hot_keys = HotKeys(self.key, {}, self.n_rows)
        all_hot_keys = _AllKeysHot(self.key, self.salts, self.n_rows)
        return transform(regular_df, no_hot_keys).unionByName(
            transform(materialize(hot_df), all_hot_keys)
        )

    def join(self, facts: DataFrame, dimension: DataFrame, how: str) -> DataFrame:
        """Join on the key, salting hot keys to distribute their fact rows across tasks.

        ``dimension`` must have few rows per key, because its hot key rows are replicated for every
        salt. For the same reason, ``how`` must be an inner join or any type of left join.
        """
        join_keys = list(self.key)
        if not self:
            return facts.join(dimension, join_keys, how)
        salt = F.pmod(F.hash(*facts.columns), self._n_salts)
        replicated = dimension.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), self._n_salts - 1))
        )
        return (
            facts.withColumn(_SALT, salt)
            .join(replicated, [*join_keys, _SALT], how)
            .drop(_SALT)
        )

    def _ordinary_windows(self, spark: SparkSession) -> Windows:
        """Choose the strategy for regular keys; Spark sizes the tasks if one per core is enough."""
        n_partitions = get_min_tasks(spark, self.n_rows)
        is_large = n_partitions > spark.sparkContext.defaultParallelism
        return RepartitionedWindows(n_partitions) if is_large else DEFAULT_WINDOWS


class _AllKeysHot(HotKeys):
    """A :class:`HotKeys` for DataFrames that contain only hot keys and so need no splitting."""

    def windowed(self, transform: Transform, *dfs: DataFrame) -> DataFrame:
        return transform(*dfs, _HotKeyWindows(self.n_rows))


class _HotKeyWindows(SlicedWindows):
    """Window strategy that never shuffles all rows of a hot key into one partition."""

    def within(
        self, rows: DataFrame, keys: Sequence[str], transform: Transform
    ) -> DataFrame:
        """Slice only the groups still skewed under the finer ``keys``, as most become small."""
        hot_keys = HotKeys.find(rows, *keys)
        regular_df, hot_df = hot_keys.split(rows)
        regular_result = transform(
            regular_df.repartition(
                get_num_tasks(rows.sparkSession, hot_keys.n_rows), *keys
            ),
            DEFAULT_WINDOWS,
        )
        return (
            regular_result.unionByName(
                transform(hot_df, SlicedWindows(hot_keys.n_rows))
            )
            if hot_keys
            else regular_result
        )

    def settle(self, rows: DataFrame) -> DataFrame:
        return checkpoint(rows)

    def condense(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(*sums)

    def once_per(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame, Column], DataFrame],
    ) -> DataFrame:
        results = transform(
            rows.groupBy(*keys).agg(F.count("*").alias(_COPIES)), F.col(_COPIES)
        )
        return HotKeys.find(rows, *keys).join(rows, results.drop(_COPIES), "left")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    size = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return size


def fits_broadcast(spark: SparkSession, n_bytes: int | None) -> bool:
    """Return whether ``n_bytes`` is within the ``spark.offerlens.broadcastBytes`` threshold."""
    threshold = int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (n_bytes or 0) <= threshold


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join a dimension with one row per key, broadcasting it if small and salting otherwise.

    Choosing the strategy adds a scan of each side, so both should be materialized or cheap to
    compute.
    """
    n_bytes = dimension.agg(F.sum(estimate_row_bytes(dimension))).first()[0]
    if fits_broadcast(facts.sparkSession, n_bytes):
        return facts.join(F.broadcast(dimension), list(on), "left")
    return HotKeys.find(facts, *on).join(facts, dimension, "left")


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores ahead of a step that multiplies the row count."""
    return df.repartition(get_num_tasks(df.sparkSession), *key)
