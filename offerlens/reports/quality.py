"""Data quality checks for offers, profiles, events and event matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import Experiment
from offerlens.functions.values import parse_compact_date
from offerlens.operators.cleaning import EVENT_CONTENT_COLUMNS, filter_purchases
from offerlens.operators.matching import COMPLETION, VIEW
from offerlens.operators.windows import number_rows
from offerlens.schema import COMPLETED, PURCHASE, TIME, VIEWED


def sorted_catalog(raw_offers: DataFrame) -> DataFrame:
    """Return the raw offers with a row number ordered by type, channels and id."""
    offers = raw_offers.withColumnRenamed("id", "offer_id")
    return number_rows(
        offers, ["offer_type", "channels", "offer_id"], "position"
    ).select(
        "offer_id",
        "position",
        "offer_type",
        "channels",
        "duration",
        "min_value",
        "discount_value",
    )


def registration_range(raw_profiles: DataFrame) -> DataFrame:
    """Return the earliest and latest registration dates, ignoring unparseable values."""
    signup_date = parse_compact_date(F.col("registered_on"))
    return raw_profiles.agg(
        F.min(signup_date).alias("first_registered_on"),
        F.max(signup_date).alias("last_registered_on"),
    )


def count_accounts_by(raw_profiles: DataFrame, *keys: Column | str) -> DataFrame:
    """Count distinct accounts in the raw profiles, grouped by ``keys``."""
    return raw_profiles.groupBy(*keys).agg(F.count_distinct("id").alias("n_accounts"))


def missing_patterns(raw_profiles: DataFrame, experiment: Experiment) -> DataFrame:
    """Count accounts by missing-value pattern: sentinel age, null card limit and null gender."""
    return count_accounts_by(
        raw_profiles,
        (F.col("age") == experiment.unknown_age).alias(
            f"age_is_{experiment.unknown_age}"
        ),
        F.col("credit_card_limit").isNull().alias("limit_is_null"),
        F.col("gender").isNull().alias("gender_is_null"),
    )


def activity_aggregates() -> list[Column]:
    """Return aggregate expressions for the event count and the first and last event times."""
    return [
        F.count("*").alias("n_events"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    ]


def account_activity(events: DataFrame) -> DataFrame:
    """Summarize activity per account. Events with a null account id are grouped into one row."""
    return events.groupBy("account_id").agg(*activity_aggregates())


def offer_key_coverage(events: DataFrame, raw_offers: DataFrame) -> DataFrame:
    """Count distinct offer ids overall, in the event log and in the catalog."""
    return _compute_key_coverage(events, "offer_id", raw_offers, "in_offers")


def account_key_coverage(events: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Count distinct account ids overall, in the event log and in the profiles."""
    return _compute_key_coverage(events, "account_id", raw_profiles, "in_profile")


def flag_key_presence(events: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    """Flag whether each distinct key appears in the event log and in a raw dimension table."""
    event_keys = events.select(key, F.lit(True).alias("logged")).where(
        F.col(key).isNotNull()
    )
    dimension_keys = dimension.select(
        F.col("id").alias(key), F.lit(False).alias("logged")
    )
    by_key = event_keys.unionByName(dimension_keys).groupBy(key)
    return by_key.agg(
        F.max("logged").alias("in_log"), (~F.min("logged")).alias("in_dimension")
    )


def _compute_key_coverage(
    events: DataFrame, key: str, dimension: DataFrame, count_alias: str
) -> DataFrame:
    return flag_key_presence(events, key, dimension).agg(
        F.count("*").alias(f"n_{key}s"),
        F.count_if("in_log").alias("in_transactions"),
        F.count_if("in_dimension").alias(count_alias),
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per group of duplicate events, with its lowest id and row count."""
    counts = events.groupBy(*EVENT_CONTENT_COLUMNS).agg(
        F.min("transaction_id").alias("transaction_id"), F.count("*").alias("n_copies")
    )
    return counts.where(F.col("n_copies") > 1).select(
        "transaction_id", *EVENT_CONTENT_COLUMNS, "n_copies"
    )


def estimate_purchase_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate daily p50, p90 and p99 purchase amounts, with rank error up to ``n / accuracy``."""
    amount = F.col("transaction_amount")
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        amount, [percent / 100 for percent in percentiles], accuracy
    )
    return (
        filter_purchases(events)
        .where(F.col(TIME).isNotNull() & amount.isNotNull())
        .groupBy(F.floor(TIME).alias("day"))
        .agg(
            F.count("*").alias("n_purchases"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def find_orphan_events(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Return view and completion events that were not matched to a receipt."""
    matched_id = F.explode(F.array(VIEW.id_column, COMPLETION.id_column))
    matched_events = matches.select(matched_id.alias("transaction_id")).dropna()
    return (
        events.where(F.col("event").isin(VIEWED, COMPLETED))
        .join(matched_events, "transaction_id", "left_anti")
        .select("transaction_id", "account_id", "event", "offer_id", TIME)
    )


def match_loss(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Count unmatched events per non-purchase event type, with their ratio to lifecycle rows.

    Each event matches at most one receipt, so subtracting counts is enough and avoids a join.
    """
    match_counts = F.struct(
        F.count("*").alias("receipts"),
        F.count(VIEW.id_column).alias("views"),
        F.count(COMPLETION.id_column).alias("completions"),
    )
    event = F.col("event")
    n_events = F.col("n_events")
    n_unmatched = (
        F.when(event == VIEWED, n_events - F.col("matched.views"))
        .when(event == COMPLETED, n_events - F.col("matched.completions"))
        .otherwise(0)
    )
    event_counts = (
        events.where(event != PURCHASE)
        .groupBy("event")
        .agg(F.count("*").alias("n_events"))
    )
    return event_counts.withColumn(
        "matched", matches.select(match_counts).scalar()
    ).select(
        "event",
        "n_events",
        n_unmatched.alias("loss_transactions"),
        F.try_divide(n_unmatched, F.col("matched.receipts")).alias("pct"),
    )
