"""Streams end in the batch result although rows come in random order and the job is stopped."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from offerlens import Campaign
from offerlens.modeling.features import filter_labelled
from offerlens.modeling.learners import Boosting
from offerlens.modeling.model import TrainingSet
from offerlens.operators.matching import TIMELINE_SCHEMA, select_timeline_columns
from offerlens.plans.history import History
from offerlens.queries import preparation_sql, streams_sql
from offerlens.schema import FEATURES, TIME
from offerlens.session import run_concurrently
from offerlens.sources.scratch import checkpoint
from offerlens.sources.tables import CAMPAIGN_LOG, EVENT_LINES
from offerlens.streaming.ingest import EventIngest
from offerlens.streaming.lifecycle import LiveLabels, LiveLifecycle
from offerlens.streaming.scoring import ProfileStore, ReceiptScoring
from offerlens.streaming.totals import AccountActivity, DailyTotals
from tests.helpers import assert_same_rows, make_df, get_physical_plan, run_sql


@pytest.fixture(scope="module")
def campaign(spark, awkward_dir):
    return Campaign.from_tables(spark, awkward_dir)


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path):
    """Feed a table in three random parts. The job dies once, after it has stored the second."""

    def run(table, job_class, *arguments):
        rows = pq.read_table(table.path(awkward_dir))
        order = random.Random(3).sample(range(rows.num_rows), rows.num_rows)
        inbox = Path(table.path(tmp_path))
        inbox.mkdir()
        for part, chosen in enumerate([order[:1500], order[1500:-150], order[-150:]]):
            pq.write_table(rows.take(chosen), inbox / f"{part}.parquet")

        class Dying(job_class):
            def apply(self, rows, batch):
                super().apply(rows, batch)
                if batch == 1:
                    raise RuntimeError("made-up failure")

        source = table.stream(spark, str(tmp_path), files_per_batch=1)
        folder = f"{tmp_path}/job"
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            Dying(spark, folder, *arguments).catch_up(source)
        job = job_class(spark, folder, *arguments)
        job.catch_up(source)
        return job

    return run


def test_event_ingest(run_with_a_stop, awkward_dir):
    job = run_with_a_stop(EVENT_LINES, EventIngest)
    events = job.table.read().drop("file_name")
    assert_same_rows(events, run_sql(preparation_sql.INGEST_EVENTS, awkward_dir))
    assert_same_rows(job.tally(), run_sql(streams_sql.STREAM_EVENT_INGEST, awkward_dir))


def test_daily_totals(run_with_a_stop, awkward_dir):
    job = run_with_a_stop(CAMPAIGN_LOG, DailyTotals)
    assert_same_rows(
        job.table.read(), run_sql(streams_sql.STREAM_DAILY_TOTALS, awkward_dir)
    )


def test_a_log_partitioned_by_load_day_can_be_streamed(spark, awkward_dir, tmp_path):
    log = pq.read_table(CAMPAIGN_LOG.path(awkward_dir))
    pq.write_to_dataset(log, CAMPAIGN_LOG.path(tmp_path), partition_cols=["load_day"])
    job = DailyTotals(spark, f"{tmp_path}/job")
    job.catch_up(CAMPAIGN_LOG.stream(spark, str(tmp_path), files_per_batch=25))
    assert_same_rows(
        job.table.read(), run_sql(streams_sql.STREAM_DAILY_TOTALS, awkward_dir)
    )


def test_account_activity(run_with_a_stop, awkward_dir):
    job = run_with_a_stop(CAMPAIGN_LOG, AccountActivity)
    assert_same_rows(
        job.table.read(), run_sql(streams_sql.STREAM_ACCOUNT_ACTIVITY, awkward_dir)
    )


def test_late_events_correct_earlier_matches(run_with_a_stop, campaign, awkward_dir):
    job = run_with_a_stop(CAMPAIGN_LOG, LiveLifecycle, campaign.catalog)
    assert_same_rows(
        job.table.read(), run_sql(streams_sql.STREAM_OFFER_LIFECYCLE, awkward_dir)
    )


def test_late_events_withdraw_labels(spark, run_with_a_stop, campaign, awkward_dir):
    job = run_with_a_stop(CAMPAIGN_LOG, LiveLabels, campaign.catalog)
    assert_same_rows(
        job.table.read(), run_sql(streams_sql.STREAM_WINDOW_SPEND, awkward_dir)
    )
    assert (
        not spark.read.parquet(f"{job.table.path}/changes/*")
        .where("_deleted")
        .isEmpty()
    )


def test_many_batches_with_late_events_and_a_restart(
    spark, campaign, awkward_dir, tmp_path
):
    log = pq.read_table(CAMPAIGN_LOG.path(awkward_dir)).sort_by("load_day")
    size = log.num_rows // 12 + 1

    def feed(job_class):
        folder = tmp_path / job_class.__name__
        inbox = Path(CAMPAIGN_LOG.path(folder))
        inbox.mkdir(parents=True)
        for arrivals in (range(3), range(3, 12)):
            for part in arrivals:
                pq.write_table(log.slice(part * size, size), inbox / f"{part}.parquet")
            job = job_class(spark, f"{folder}/job", campaign.catalog)
            job.catch_up(CAMPAIGN_LOG.stream(spark, str(folder), files_per_batch=1))
        return job

    jobs = run_concurrently(spark, feed, [LiveLifecycle, LiveLabels])
    statements = streams_sql.STREAM_OFFER_LIFECYCLE, streams_sql.STREAM_WINDOW_SPEND
    for job, statement in zip(jobs, statements):
        assert_same_rows(job.table.read(), run_sql(statement, awkward_dir))
        assert [part.n_batches for part in job.history.table.parts()] == [8, 1, 1, 1, 1]
        # The second run has removed what it superseded, except for the first run's three batches.
        assert len(list(Path(job.history.table.path).iterdir())) == 5 + 3


def test_a_batch_opens_only_the_folders_of_its_accounts_and_days(
    spark, campaign, tmp_path
):
    history = History(spark, str(tmp_path), TIMELINE_SCHEMA)
    history.append(0, campaign.timeline)
    starts = make_df(spark, [("guest", 25.0)], "account_id string, since double")
    recent = history.open_since(starts, ["account_id"])
    assert re.search(
        r"PartitionFilters: .*bucket#\d+ = \d.*period#\d+ >= 6",
        get_physical_plan(recent),
    )
    is_open = "account_id = 'guest' AND time + greatest(duration, 0) >= 25"
    assert_same_rows(
        select_timeline_columns(recent),
        select_timeline_columns(campaign.timeline.where(is_open)),
    )


def test_receipts_are_scored_as_in_a_batch(run_with_a_stop, campaign, tmp_path):
    training = TrainingSet.prepare(
        checkpoint(filter_labelled(campaign.training_table())), FEATURES
    )
    model = training.boost(Boosting(n_estimators=2, min_child_samples=5))
    model.save(tmp_path / "model")
    arguments = (tmp_path / "model", campaign.catalog, campaign.profiles)
    scores = run_with_a_stop(CAMPAIGN_LOG, ReceiptScoring, *arguments).table.read()
    receipts = campaign.with_features(campaign.matches).withColumn(
        TIME, F.col("received_at")
    )
    assert_same_rows(scores, model.score(receipts).select(*scores.columns))


def test_a_batch_reads_only_the_buckets_of_its_own_profiles(spark):
    rows = [(f"account {n}", n) for n in range(5000)]
    profiles = ProfileStore(make_df(spark, rows, "account_id string, age int"))
    asked = [("account 7",), ("account 7",), ("account 4000",), ("stranger",), (None,)]
    events = make_df(spark, asked, "account_id string")
    found = profiles.of(events)
    assert "PushedFilters: [In(_bucket" in get_physical_plan(found)
    assert_same_rows(found, [rows[7], rows[4000]])
    assert profiles.of(events.limit(0)).isEmpty()
