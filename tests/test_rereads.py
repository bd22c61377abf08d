"""Test that jobs avoid redundant scans of large tables without changing their results."""

import re

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens import Campaign
from offerlens.operators.matching import TIMELINE_SCHEMA
from offerlens.plans import upserts
from offerlens.plans.history import History
from offerlens.queries import lifecycle_sql, streams_sql
from offerlens.sources.incremental import KeyedTable
from offerlens.sources.scratch import Workspace
from offerlens.streaming.lifecycle import LiveLabels
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def merge_plans(monkeypatch):
    """Capture the physical plan of each batch of changes committed to a ``KeyedTable``."""
    plans, original_commit = [], KeyedTable._commit

    def commit_spy(table, batch_id, changes_df):
        plans.append(get_physical_plan(changes_df))
        original_commit(table, batch_id, changes_df)

    monkeypatch.setattr(KeyedTable, "_commit", commit_spy)
    return plans


def count_history_scans(plan: str) -> int:
    return len(re.findall(r"Location: .*/history/batch_", plan))


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Return the rows of ``df`` unchanged, incrementing ``rows_read`` each time a row is read."""

    def increment_counter() -> bool:
        rows_read.add(1)
        return True

    return df.where(F.udf(increment_counter, "boolean").asNondeterministic()())


def test_with_context_does_not_copy_new_events(spark, tmp_path):
    # Synthetic events with offer durations of 2 days, 7 days, null or a negative value.
    existing_rows = [
        ("a", "short", 1, 0.0, 0, 2.0),
        ("a", "short", 2, 3.0, 0, 2.0),
        ("a", "week", 3, 4.0, 0, 7.0),
        ("a", None, 4, 10.0, 1, None),
        ("b", "short", 5, 7.0, 0, 2.0),
        ("c", "week", 6, 9.0, 0, 7.0),
    ]
    new_rows = [
        ("a", "week", 7, 10.0, 1, 7.0),
        ("a", "week", 7, 10.0, 1, 7.0),
        ("b", "backwards", 8, 10.0, 0, -1.5),
        ("d", None, 9, 10.0, 0, None),
    ]
    history = History(spark, f"{tmp_path}/history", TIMELINE_SCHEMA)
    for batch_id, rows in enumerate([existing_rows, new_rows]):
        history.append(batch_id, make_df(spark, rows, TIMELINE_SCHEMA))
    with Workspace(spark, "test") as workspace:
        events_df = history.with_context(workspace)
        expected = [(n, n not in (2, 5)) for n in (2, 3, 4, 5, 7, 7, 8, 9)]
        assert_same_rows(events_df.select("transaction_id", "is_affected"), expected)
        scratch_files = [
            file for file in events_df.inputFiles() if "/history/" not in file
        ]
        copied_df = spark.read.parquet(*scratch_files).select("transaction_id")
        assert sorted(collect_tuples(copied_df)) == [(2,), (3,), (4,), (5,)]


def test_upsert_with_hot_accounts_scans_history_once_per_state(
    strained_spark, awkward_dir, tmp_path, merge_plans
):
    table = upserts.lifecycle_table(strained_spark, str(tmp_path))
    campaign = Campaign.from_tables(strained_spark, awkward_dir)
    assert upserts.upsert_lifecycle(campaign, table, days_per_load=21) == [0, 1]
    assert [count_history_scans(plan) for plan in merge_plans] == [2, 2]
    assert not any("Subquery" in plan for plan in merge_plans)
    statement = lifecycle_sql.LIFECYCLE_UPSERT.replace("load_day / 7", "load_day / 21")
    assert_same_rows(table.read(), run_sql(statement, awkward_dir))


def test_labelling_shares_one_history_scan_for_hot_account_processing(
    strained_spark, awkward_dir, tmp_path, monkeypatch
):
    campaign = Campaign.from_tables(strained_spark, awkward_dir)
    job = LiveLabels(strained_spark, str(tmp_path), campaign.catalog)
    is_late = F.col("record_id") % 10 == 0
    initial_df, late_df = (
        job.prepare(campaign.log.where(condition)) for condition in (~is_late, is_late)
    )
    rows_read = strained_spark.sparkContext.accumulator(0)
    with_context = job.history.with_context
    with monkeypatch.context() as patch:
        patch.setattr(
            job.history,
            "with_context",
            lambda *args: with_read_counter(with_context(*args), rows_read),
        )
        job.apply(initial_df, 0)
    # Two scans detect hot accounts and popular offers, and one materializes the hot rows. The
    # remaining scans are for matching, exposure, controls and purchases.
    assert 0 < rows_read.value <= 7 * initial_df.count()
    job.apply(late_df, 1)
    assert_same_rows(
        job.table.read(), run_sql(streams_sql.STREAM_WINDOW_SPEND, awkward_dir)
    )
