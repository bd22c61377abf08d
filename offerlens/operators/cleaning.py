"""Cleaning of raw offers, profiles and events into the pipeline's three base tables.

Anomalous rows are not dropped, and strings are never trimmed or case-folded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import Experiment
from offerlens.functions.values import (
    parse_id,
    parse_number,
    parse_compact_date,
    finite_or_null,
)
from offerlens.schema import CHANNEL_FLAGS, CHANNELS, PROFILE_ATTRIBUTES, PURCHASE, TIME

EVENT_CONTENT_COLUMNS = (
    "account_id",
    "event",
    TIME,
    "offer_id",
    "transaction_amount",
    "offer_reward",
)


def channel_flags(offers: DataFrame) -> DataFrame:
    """Replace the ``channels`` array with a 0/1 flag per channel, null if membership is unknown."""
    flags = {
        flag: F.array_contains("channels", channel).cast("int")
        for channel, flag in zip(CHANNELS, CHANNEL_FLAGS, strict=True)
    }
    return offers.withColumns(flags).drop("channels")


def clean_offers(raw_offers: DataFrame) -> DataFrame:
    """Build the offer dimension from raw offers."""
    return raw_offers.select(
        F.col("id").alias("offer_id"),
        "offer_type",
        finite_or_null(F.col("duration")).alias("duration"),
        "min_value",
        "discount_value",
        "channels",
    ).transform(channel_flags)


def clear_unknown_age(profiles: DataFrame, placeholder: int) -> DataFrame:
    """Replace the placeholder for an unknown age with null."""
    return profiles.withColumn("age", F.nullif("age", F.lit(placeholder)))


def add_account_age(profiles: DataFrame, as_of: date) -> DataFrame:
    """Replace the sign-up date with the account age in days, negative if it is after ``as_of``."""
    age_days = F.datediff(F.lit(as_of), parse_compact_date(F.col("registered_on")))
    return profiles.withColumn("account_age", age_days).drop("registered_on")


def deduplicate_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Deduplicate raw profiles by ``account_id``. Rows sharing an id are assumed identical."""
    return raw_profiles.withColumnRenamed("id", "account_id").dropDuplicates(
        ["account_id"]
    )


def clean_profiles(
    raw_profiles: DataFrame, experiment: Experiment = Experiment()
) -> DataFrame:
    """Build the customer dimension from raw profiles."""
    return (
        deduplicate_profiles(raw_profiles)
        .transform(clear_unknown_age, experiment.unknown_age)
        .transform(add_account_age, experiment.as_of)
        .withColumn("credit_card_limit", finite_or_null(F.col("credit_card_limit")))
        .select("account_id", *PROFILE_ATTRIBUTES)
    )


def flatten_payload(raw_events: DataFrame) -> DataFrame:
    """Flatten the payload into top-level columns, preferring ``offer id`` over ``offer_id``."""
    payload = F.col("value")
    flattened_cols = {
        TIME: finite_or_null(F.col(TIME)),
        "offer_id": F.coalesce(payload["offer id"], payload["offer_id"]),
        "transaction_amount": finite_or_null(payload["amount"]),
        "offer_reward": finite_or_null(payload["reward"]),
    }
    return raw_events.withColumns(flattened_cols).drop("value")


def clean_events(raw_events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build the event table, retaining ``passthrough_cols``. Supports streaming DataFrames.

    ``transaction_id`` identifies events of every type, not only purchases.
    """
    event_id = F.col("record_id").alias("transaction_id")
    return flatten_payload(raw_events).select(
        event_id, *EVENT_CONTENT_COLUMNS, *passthrough_cols
    )


def coerce_types(df: DataFrame, ids: list[str], numbers: list[str]) -> DataFrame:
    """Parse id and numeric columns that an external tool converted to strings or floats."""
    parsed_ids = {name: parse_id(F.col(name)) for name in ids}
    return df.withColumns(
        parsed_ids | {name: parse_number(F.col(name)) for name in numbers}
    )


def has_account_and_time() -> Column:
    """Return whether an event has the non-null account id and time that a timeline requires."""
    return F.col("account_id").isNotNull() & F.col(TIME).isNotNull()


def filter_purchases(events: DataFrame) -> DataFrame:
    """Return only the purchase events."""
    return events.where(F.col("event") == PURCHASE)
