"""Test that IDs and random draws are unbiased and independent of input order and partitioning."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.functions import draws
from offerlens.operators import identity
from offerlens.queries import baselines, cohorts_sql, preparation, preparation_sql
from tests.helpers import assert_same_rows, run_sql, collect_tuples


def rank_correlation(pdf, x, y):
    return pdf[[x, y]].dropna().rank().corr().iloc[0, 1]


def test_event_ids_are_unique_and_rows_are_preserved(spark, awkward_dir):
    events = preparation.assign_event_ids(spark, awkward_dir).toArrow()
    expected = run_sql(preparation_sql.CLEAN_EVENTS, awkward_dir)
    assert len(set(events["transaction_id"].to_pylist()) - {None}) == expected.num_rows
    assert_same_rows(
        events.drop_columns("transaction_id"), expected.drop_columns("transaction_id")
    )


def test_ids_and_positions_are_independent_of_partitioning(
    spark, strained_spark, awkward_dir
):
    repartitioned_df = preparation.clean_events(
        strained_spark, awkward_dir
    ).repartition(7)
    ids = identity.assign_event_ids(repartitioned_df.drop("transaction_id"))
    assert_same_rows(ids, preparation.assign_event_ids(spark, awkward_dir))
    positions = identity.shuffle_events(repartitioned_df)
    assert_same_rows(positions, preparation.shuffled_events(spark, awkward_dir))


def test_duplicate_events_do_not_cause_partition_skew(strained_spark):
    duplicates_df = strained_spark.range(1005).select(
        F.lit(None).cast("string").alias("event")
    )
    with_ids_df = identity.assign_event_ids(duplicates_df, block_size=10)
    ids, partition_ids = zip(
        *collect_tuples(with_ids_df.select("transaction_id", F.spark_partition_id()))
    )
    assert len(ids) == len(set(ids)) == 1005
    assert max(Counter(partition_ids).values()) < 300


def test_shuffled_events_are_an_unbiased_permutation(spark, data_dir):
    shuffled = preparation.shuffled_events(spark, data_dir).toArrow()
    expected = run_sql(preparation_sql.CLEAN_EVENTS, data_dir)
    assert_same_rows(shuffled.drop_columns("position"), expected)
    events = shuffled.to_pandas()
    assert sorted(events.position) == list(range(1, len(events) + 1))
    for column in ("transaction_id", "time_since_test_start"):
        assert (
            abs(rank_correlation(events, "position", column)) < 5 / len(events) ** 0.5
        )


def test_folds_are_balanced_and_grouped_by_account(spark, data_dir):
    folds = baselines.assign_folds(spark, data_dir).toPandas()
    table = run_sql(cohorts_sql.TRAINING_TABLE, data_dir).to_pandas()
    train = table[(table.split == "train") & table.target.notna()]
    assert sorted(folds.transaction_id) == sorted(train.transaction_id)
    accounts = folds[["account_id", "account_fold"]].drop_duplicates()
    assert accounts.account_id.is_unique
    for fold_ids in (folds.fold, accounts.account_fold):
        assert np.bincount(fold_ids) == pytest.approx(
            [len(fold_ids) / 3] * 3, abs=2 * len(fold_ids) ** 0.5
        )


def test_random_baseline_is_uniform_and_uncorrelated(spark, data_dir):
    baseline = baselines.random_baseline(spark, data_dir).toPandas()
    sampling_error = len(baseline) ** -0.5
    assert baseline.random_score.between(0, 1, inclusive="left").all()
    assert (
        np.abs(np.sort(baseline.random_score) - np.linspace(0, 1, len(baseline))).max()
        < 2.5 * sampling_error
    )
    for column in ("transaction_id", "target"):
        assert (
            abs(rank_correlation(baseline, "random_score", column)) < 5 * sampling_error
        )


def test_poisson_counts_have_mean_and_variance_one(spark):
    count = draws.poisson_count(draws.random_fraction("test", 1, "id"))
    moments = spark.range(200_000).agg(F.avg(count), F.var_pop(count)).first()
    assert tuple(moments) == pytest.approx((1, 1), abs=0.02)
