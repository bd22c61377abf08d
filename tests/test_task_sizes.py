"""Test that larger logs increase task count rather than task size, without changing results."""

import re

import pytest

from offerlens import Campaign
from offerlens.operators.skew import HOT_KEY_ROWS_SETTING
from offerlens.queries import (
    cohorts_sql,
    lifecycle,
    lifecycle_sql,
    streams,
    streams_sql,
)
from offerlens.session import MAX_TASK_ROWS_CONF, get_num_tasks
from offerlens.sources.incremental import KeyedTable
from tests.helpers import assert_same_rows, get_physical_plan, run_sql, get_shuffle_keys


@pytest.fixture(scope="module")
def small_tasks(spark, awkward_dir):
    """A session whose per-task row limit splits the log into two tasks per core."""
    n_rows = Campaign.from_tables(spark, awkward_dir).log.count()
    session = spark.newSession()
    session.conf.set(
        MAX_TASK_ROWS_CONF, n_rows // (2 * spark.sparkContext.defaultParallelism)
    )
    session.conf.set(HOT_KEY_ROWS_SETTING, n_rows * 2 // 3)
    return session


@pytest.fixture
def merge_plans(monkeypatch):
    """Capture the physical plan of each batch of changes committed to a KeyedTable."""
    plans, original_commit = [], KeyedTable._commit

    def commit_spy(table, batch, changes):
        plans.append(get_physical_plan(changes))
        original_commit(table, batch, changes)

    monkeypatch.setattr(KeyedTable, "_commit", commit_spy)
    return plans


def get_fixed_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each account_id shuffle that AQE cannot coalesce."""
    return [
        int(n)
        for n in re.findall(r"\(account_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    ]


def test_task_count_scales_beyond_shuffle_partitions(spark):
    assert [get_num_tasks(spark, n_rows) for n_rows in (10**9, 6 * 10**9)] == [
        4000,
        24_000,
    ]


def test_matching_and_spend_each_repartition_once(small_tasks, awkward_dir):
    campaign = Campaign.from_tables(small_tasks, awkward_dir)
    task_counts = get_fixed_partition_counts(get_physical_plan(campaign.labels()))
    assert (
        len(task_counts) == 2
        and min(task_counts) > small_tasks.sparkContext.defaultParallelism
    )
    assert get_shuffle_keys(get_physical_plan(campaign.treated())) == ["account_id"]
    assert_same_rows(
        campaign.training_table(), run_sql(cohorts_sql.TRAINING_TABLE, awkward_dir)
    )


def test_large_micro_batch_is_labelled_with_more_tasks(
    small_tasks, awkward_dir, merge_plans
):
    labels = streams.stream_window_spend(small_tasks, awkward_dir)
    task_counts = get_fixed_partition_counts(*merge_plans)
    assert (
        len(task_counts) == 2
        and min(task_counts) > small_tasks.sparkContext.defaultParallelism
    )
    assert_same_rows(labels, run_sql(streams_sql.STREAM_WINDOW_SPEND, awkward_dir))


def test_stream_backfill_avoids_sorting_receipts_by_id(
    small_tasks, awkward_dir, merge_plans
):
    labels = streams.stream_window_spend(small_tasks, awkward_dir)
    join_keys = set(re.findall(r"Left keys \[\d+\]: \[(\w+)#", *merge_plans))
    assert join_keys == {"account_id", "offer_id"}
    assert_same_rows(labels, run_sql(streams_sql.STREAM_WINDOW_SPEND, awkward_dir))


def test_upsert_detects_changes_without_extra_shuffle(
    small_tasks, awkward_dir, merge_plans
):
    actual = lifecycle.lifecycle_upsert(small_tasks, awkward_dir)
    assert {tuple(get_shuffle_keys(plan)) for plan in merge_plans} == {
        ("account_id", "account_id")
    }
    assert not any("Join" in plan for plan in merge_plans)
    assert_same_rows(actual, run_sql(lifecycle_sql.LIFECYCLE_UPSERT, awkward_dir))
