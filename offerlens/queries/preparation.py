"""Queries that ingest and clean offers, profiles and events."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.experiment import Experiment
from offerlens.functions.values import parse_compact_date
from offerlens.operators import cleaning, identity
from offerlens.plans import ingest, upserts
from offerlens.plans.campaign import Campaign
from offerlens.schema import TIME
from offerlens.sources import json_lines, tables
from offerlens.sources.scratch import checkpoint, make_scratch_path


def _ingest_export(
    export: ingest.Export, spark: SparkSession, data_dir: str
) -> DataFrame:
    return export.ingest(spark, data_dir, make_scratch_path(spark, "ingest"))


def scan_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw offers from the JSON export, keyed by ``offer_id``. Bad input is quarantined."""
    return _ingest_export(ingest.OFFERS, spark, data_dir).withColumnRenamed(
        "id", "offer_id"
    )


def scan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read profiles from the JSON export, keyed by ``account_id``, and parse registration dates."""
    profiles = _ingest_export(ingest.PROFILES, spark, data_dir).withColumnRenamed(
        "id", "account_id"
    )
    return profiles.withColumn(
        "registered_on", parse_compact_date(profiles.registered_on)
    )


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events with their nested payload from the JSON export. Bad lines are quarantined."""
    return _ingest_export(ingest.EVENTS, spark, data_dir)


def ingest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offer dimension from the JSON export."""
    return cleaning.clean_offers(_ingest_export(ingest.OFFERS, spark, data_dir))


def ingest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the JSON export."""
    return cleaning.clean_profiles(_ingest_export(ingest.PROFILES, spark, data_dir))


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event table from the JSON export, using line IDs as event IDs."""
    return cleaning.clean_events(scan_events(spark, data_dir))


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer dimension with one flag per channel."""
    return Campaign.from_tables(spark, data_dir).offers


def clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension with unknown ages set to null and account age derived."""
    return Campaign.from_tables(spark, data_dir).profiles


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event table with the payload flattened into top-level columns."""
    return Campaign.from_tables(spark, data_dir).events


def channel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's ID with one flag per channel."""
    offers = tables.OFFER_CATALOG.read(spark, data_dir).withColumnRenamed(
        "id", "offer_id"
    )
    return cleaning.channel_flags(offers.select("offer_id", "channels"))


def known_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age, replacing the unknown-age sentinel with null."""
    ages = tables.ACCOUNT_PROFILES.read(spark, data_dir).select("id", "age")
    return cleaning.clear_unknown_age(
        cleaning.deduplicate_profiles(ages), Experiment().unknown_age
    )


def account_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since registration for each account."""
    dates = tables.ACCOUNT_PROFILES.read(spark, data_dir).select("id", "registered_on")
    return cleaning.add_account_age(
        cleaning.deduplicate_profiles(dates), Experiment().as_of
    )


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the event log's payload, preserving its record IDs and load days."""
    return cleaning.flatten_payload(tables.CAMPAIGN_LOG.read(spark, data_dir))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each exported event's time to a number, including times quoted as strings."""
    parsed = json_lines.parse_events(
        tables.EVENT_LINES.read(spark, data_dir), f"{TIME} string"
    )
    event_times = json_lines.accepted_events(checkpoint(parsed)).select(
        "record_id", TIME
    )
    return cleaning.coerce_types(event_times, ids=["record_id"], numbers=[TIME])


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, content-based event IDs for logs without a primary key."""
    return identity.assign_event_ids(
        clean_events(spark, data_dir).drop("transaction_id")
    )


def shuffled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all events in a reproducible random order."""
    return identity.shuffle_events(clean_events(spark, data_dir))


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer JSON export into the stored customer dimension and return the result."""
    table = upserts.profile_table(spark, make_scratch_path(spark, "profiles"))
    table.merge(0, clean_profiles(spark, data_dir))
    return upserts.upsert_profiles(table, ingest_profiles(spark, data_dir))
