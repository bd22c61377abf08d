"""Test that sliced window operators match a sequential scan of each sorted group."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from offerlens.operators.windows import (
    SLICED_WINDOWS,
    DEFAULT_WINDOWS,
    RunningMax,
    number_rows,
)
from tests.helpers import assert_same_rows, make_df

SCHEMA = "key string, place int, value bigint"
parametrize_windows = pytest.mark.parametrize(
    "windows", [DEFAULT_WINDOWS, SLICED_WINDOWS], ids=["whole", "sliced"]
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 90 + [f"key {i % 25}" for i in range(60)]
    positions = rng.sample(range(1000), len(keys))
    return [
        (key, pos, rng.choice([None, None, -3, 1, 7]))
        for key, pos in zip(keys, positions)
    ]


def group_rows_by_key(rows, reverse=False):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]), reverse=reverse)
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@parametrize_windows
def test_running_sums(strained_spark, rows, windows):
    df = make_df(strained_spark, rows, SCHEMA)
    actual = windows.running_sums(df, ["key"], [F.desc("place")], total=F.col("value"))
    expected = [
        (*row, total)
        for group in group_rows_by_key(rows, reverse=True)
        for row, total in zip(group, accumulate(row[2] or 0 for row in group))
    ]
    assert_same_rows(actual, expected)


@parametrize_windows
def test_running_max(strained_spark, rows, windows):
    running_max = RunningMax(F.when(F.col("value") == 7, F.col("place")))
    df = make_df(strained_spark, rows, SCHEMA)
    actual = windows.running_sums(df, ["key"], ["place"], top=running_max)
    expected = [
        (
            *row,
            max((pos for _, pos, value in group[: n + 1] if value == 7), default=None),
        )
        for group in group_rows_by_key(rows)
        for n, row in enumerate(group)
    ]
    assert_same_rows(actual, expected)


@parametrize_windows
def test_next_value_does_not_skip_nulls(strained_spark, rows, windows):
    df = make_df(strained_spark, rows, SCHEMA)
    actual = windows.next_value(df, ["key"], ["place"], F.col("value"), "next")
    expected = [
        (*row, next_value)
        for group in group_rows_by_key(rows)
        for row, next_value in zip(group, [row[2] for row in group[1:]] + [None])
    ]
    assert_same_rows(actual, expected)


def test_number_rows(strained_spark, rows):
    actual = number_rows(make_df(strained_spark, rows, SCHEMA), ["place"], "position")
    sorted_rows = sorted(rows, key=lambda row: row[1])
    assert_same_rows(actual, [(*row, n) for n, row in enumerate(sorted_rows, start=1)])


def test_large_group_is_split_across_partitions(strained_spark):
    sums_df = SLICED_WINDOWS.running_sums(
        strained_spark.range(10_000), [], ["id"], n=F.lit(1)
    )
    partitions = (
        sums_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("n")).collect()
    )
    assert max(n_rows for _, n_rows, _ in partitions) < 3000
    assert max(total for _, _, total in partitions) == 10_000


def test_sliced_windows_recover_from_shuffle_file_loss(strained_spark, rows):
    df = make_df(strained_spark, rows, SCHEMA)
    sums_df = SLICED_WINDOWS.running_sums(df, ["key"], ["place"], total=F.col("value"))
    expected = sums_df.collect()
    spark_env = strained_spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(sums_df.collect(), expected)


@pytest.mark.parametrize("n_rows", [0, 1])
def test_fewer_rows_than_slices(strained_spark, n_rows):
    df = strained_spark.range(n_rows)
    sums_df = SLICED_WINDOWS.running_sums(df, [], ["id"], n=F.lit(1))
    assert_same_rows(number_rows(sums_df, ["id"], "position"), [(0, 1, 1)] * n_rows)
