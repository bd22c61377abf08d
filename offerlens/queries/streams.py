"""Streaming queries. Each runs until all available input in the data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans.campaign import Campaign
from offerlens.queries.models import fit_trainer
from offerlens.sources.scratch import make_scratch_path
from offerlens.sources.tables import CAMPAIGN_LOG, EVENT_LINES
from offerlens.streaming.ingest import EventIngest
from offerlens.streaming.lifecycle import LiveLabels, LiveLifecycle
from offerlens.streaming.scoring import ReceiptScoring
from offerlens.streaming.totals import AccountActivity, DailyTotals


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON events and return the accepted and quarantined line counts per file."""
    job = EventIngest(spark, make_scratch_path(spark, "stream"))
    job.catch_up(EVENT_LINES.stream(spark, data_dir))
    return job.tally()


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, spend and rewards by event-time day and type, including late events."""
    job = DailyTotals(spark, make_scratch_path(spark, "stream"))
    job.catch_up(CAMPAIGN_LOG.stream(spark, data_dir))
    return job.table.read()


def stream_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity, spend and most recent offer."""
    job = AccountActivity(spark, make_scratch_path(spark, "stream"))
    job.catch_up(CAMPAIGN_LOG.stream(spark, data_dir))
    return job.table.read()


def stream_offer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally match each receipt to its view and completion events."""
    catalog = Campaign.from_tables(spark, data_dir).catalog
    job = LiveLifecycle(spark, make_scratch_path(spark, "stream"), catalog)
    job.catch_up(CAMPAIGN_LOG.stream(spark, data_dir))
    return job.table.read()


def stream_window_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cohort rows and their spend labels."""
    catalog = Campaign.from_tables(spark, data_dir).catalog
    job = LiveLabels(spark, make_scratch_path(spark, "stream"), catalog)
    job.catch_up(CAMPAIGN_LOG.stream(spark, data_dir))
    return job.table.read()


def stream_score_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it to predict spend for each incoming receipt."""
    model_path = make_scratch_path(spark, "model")
    fit_trainer(spark, data_dir).model.save(model_path)
    campaign = Campaign.from_tables(spark, data_dir)
    stream_dir = make_scratch_path(spark, "stream")
    job = ReceiptScoring(
        spark, stream_dir, model_path, campaign.catalog, campaign.profiles
    )
    job.catch_up(CAMPAIGN_LOG.stream(spark, data_dir))
    return job.table.read()
