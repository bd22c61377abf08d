"""Queries that reconstruct the lifecycle of each received offer."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import attribution, matching, overlaps, track_record
from offerlens.operators.lifecycle import add_effective_end, add_next_view_gap
from offerlens.plans import data_job, upserts
from offerlens.plans.campaign import Campaign
from offerlens.sources.scratch import make_scratch_path


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with a non-null account and time, including offers not in the catalog."""
    return matching.receipts(Campaign.from_tables(spark, data_dir).events)


def offer_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts of catalog offers with their expiry times."""
    return matching.get_receipts_with_expiry(
        Campaign.from_tables(spark, data_dir).timeline
    )


def tagged_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts (kind 0), views (1) and completions (2) used for matching."""
    return Campaign.from_tables(spark, data_dir).timeline


def ordered_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the timeline events in matching order within each account and offer."""
    campaign = Campaign.from_tables(spark, data_dir)
    return matching.order_timeline(campaign.timeline, campaign.hot_accounts)


def match_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt with its matched view, if any."""
    campaign = Campaign.from_tables(spark, data_dir)
    return matching.match_responses(
        campaign.timeline, campaign.hot_accounts, [matching.VIEW]
    )


def match_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt with its matched view and completion, if any."""
    return Campaign.from_tables(spark, data_dir).matches


def effective_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receipt's effective end time, both uncapped and capped at the horizon."""
    campaign = Campaign.from_tables(spark, data_dir)
    return add_effective_end(campaign.matches, campaign.experiment).select(
        "transaction_id", overlaps.period_end().alias("period_end"), "offer_ended_at"
    )


def overlap_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each receipt, count the other receipts of the same account that overlap it."""
    lifecycle = Campaign.from_tables(spark, data_dir).lifecycle
    return lifecycle.select("account_id", "transaction_id", "n_overlapping_offers")


def offer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each receipt's lifecycle: view, completion, expiry and overlap count."""
    campaign = Campaign.from_tables(spark, data_dir)
    return data_job.store_lifecycle(campaign, make_scratch_path(spark, "processed"))


def lifecycle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lifecycle incrementally, tracking each row's first and last-changed load."""
    table = upserts.lifecycle_table(spark, make_scratch_path(spark, "lifecycle"))
    upserts.upsert_lifecycle(Campaign.from_tables(spark, data_dir), table)
    return table.read()


def next_view_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each offer's end and the view of the account's next offer."""
    campaign = Campaign.from_tables(spark, data_dir)
    gaps = add_next_view_gap(
        campaign.matches, campaign.hot_accounts, campaign.experiment
    )
    time_columns = ["received_at", "next_viewed_at", "offer_ended_at", "days_between"]
    return gaps.select("transaction_id", "account_id", *time_columns)


def offer_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of offers was active concurrently for the same account."""
    campaign = Campaign.from_tables(spark, data_dir)
    return overlaps.offer_pair_overlap(
        campaign.matches, campaign.hot_accounts, campaign.catalog.has_negative_duration
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the customer's most recently viewed active offer, if any."""
    campaign = Campaign.from_tables(spark, data_dir)
    return attribution.attribute_purchases(
        campaign.events, campaign.matches, campaign.hot_accounts
    )


def receipt_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time purchase and response features from events before each receipt."""
    campaign = Campaign.from_tables(spark, data_dir)
    matches = campaign.matches
    hot_accounts = campaign.hot_accounts
    return track_record.receipt_history_features(matches, campaign.events, hot_accounts)
