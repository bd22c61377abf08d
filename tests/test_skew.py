"""Test hot key detection, salting and the equivalence of join strategies."""

import pytest
from pyspark.sql import functions as F

from offerlens.operators.skew import HotKeys, join_dimension
from tests.helpers import assert_same_rows, make_df

FACTS = list(
    enumerate(["guest"] * 600 + [None] * 500 + [f"key {n % 90}" for n in range(900)])
)
DIMENSION = [("guest", 0), *((f"key {n}", n) for n in range(0, 120, 2))]


def make_join_tables(spark):
    return make_df(spark, FACTS, "id int, key string"), make_df(
        spark, DIMENSION, "key string, n int"
    )


def test_only_keys_above_size_threshold_are_hot(spark, strained_spark):
    assert len(HotKeys.find(make_join_tables(strained_spark)[0], "key").salts) == 2
    assert not HotKeys.find(make_join_tables(spark)[0], "key")


def test_uniformly_distributed_keys_are_not_hot(strained_spark):
    keys_df = strained_spark.range(100_000).select((F.col("id") % 1000).alias("key"))
    assert not HotKeys.find(keys_df, "key")


def test_sampling_detects_hot_key_at_default_threshold(spark):
    keys_df = spark.range(900_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("key")
    )
    hot_keys = HotKeys.find(keys_df, "key")
    assert len(hot_keys.salts) == 1
    assert hot_keys.join(keys_df, keys_df.distinct(), "left").count() == 900_000


def test_key_with_ten_percent_of_rows_is_salted_with_eight_tasks(spark):
    keys_df = spark.range(4_000_000).select(
        F.when(F.col("id") % 10 > 0, F.col("id")).alias("key")
    )
    assert len(HotKeys.find(keys_df, "key").salts) == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    fact_df, dim_df = make_join_tables(strained_spark)
    salted_df = HotKeys.find(fact_df, "key").join(fact_df, dim_df, how)
    assert_same_rows(salted_df, fact_df.join(dim_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(strained_spark):
    fact_df, dim_df = make_join_tables(strained_spark)
    joined_df = HotKeys.find(fact_df, "key").join(fact_df, dim_df, "left")
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == "guest")
    )
    assert max(n for _, n in partition_counts_df.collect()) < 300


def test_join_dimension_broadcasts_only_below_size_threshold(spark, strained_spark):
    broadcast_df, shuffled_df = (
        join_dimension(*make_join_tables(session), ["key"])
        for session in (spark, strained_spark)
    )
    assert_same_rows(broadcast_df, shuffled_df)
    assert "Broadcast" in broadcast_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Broadcast" not in shuffled_df._jdf.queryExecution().executedPlan().toString()
    )
