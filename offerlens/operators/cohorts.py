"""Treated and control cohorts, their spend labels, and the training table.

Each cohort row represents one event and includes that event's offer and time, which avoids
joining back to the event log later.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import Experiment
from offerlens.operators.catalog import Catalog
from offerlens.operators.skew import HotKeys
from offerlens.operators.spend import add_spend
from offerlens.schema import (
    COHORT_COLUMNS,
    OFFER_ATTRIBUTES,
    PROFILE_ATTRIBUTES,
    TEST,
    TIME,
    TRAIN,
)

TRAINING_COLUMNS = (
    "offer_id",
    *COHORT_COLUMNS,
    "target",
    TIME,
    *PROFILE_ATTRIBUTES,
    *OFFER_ATTRIBUTES,
    "split",
)
_COHORT_ROW_COLUMNS = (*COHORT_COLUMNS, "offer_id", TIME)


def is_viewed() -> Column:
    """Return whether a receipt was viewed, either before or after any completion."""
    return F.col("viewed_at").isNotNull()


def is_isolated() -> Column:
    """Return whether a receipt overlaps no other receipt of the same account."""
    return F.col("n_overlapping_offers") == 0


def is_treated(min_gap_days: Column | float) -> Column:
    """Return whether a receipt was viewed and its effect is not confounded by other offers."""
    return is_viewed() & is_isolated() & (F.col("days_between") >= min_gap_days)


def is_exposure() -> Column:
    """Return whether an event is an offer exposure, meaning any type of offer event."""
    return F.col("event").contains("offer")


def build_treated_cohort(
    receipts_with_gaps: DataFrame, experiment: Experiment
) -> DataFrame:
    """Select viewed, non-overlapping receipts followed by a gap of at least ``quiet_gap`` days."""
    treated = receipts_with_gaps.where(is_treated(experiment.quiet_gap))
    return treated.withColumns(
        {"is_offer": F.lit(True), TIME: F.col("received_at")}
    ).select(*_COHORT_ROW_COLUMNS)


def _filter_before_cutoff(events: DataFrame, experiment: Experiment) -> DataFrame:
    return events.where(
        F.col("account_id").isNotNull() & (F.col(TIME) < experiment.control_cutoff)
    )


def find_exposed_accounts(events: DataFrame, experiment: Experiment) -> DataFrame:
    """Return the accounts exposed to an offer before the control cutoff."""
    return (
        _filter_before_cutoff(events, experiment)
        .where(is_exposure())
        .select("account_id")
        .distinct()
    )


def build_control_cohort(
    events: DataFrame, hot_keys: HotKeys, experiment: Experiment
) -> DataFrame:
    """Return one row per pre-cutoff event of an unexposed account. Spend is measured from day 0."""
    candidates = _filter_before_cutoff(events, experiment).where(
        F.col("event").isNull() | ~is_exposure()
    )
    controls = hot_keys.join(
        candidates, find_exposed_accounts(events, experiment), "left_anti"
    )
    control_cols = {"is_offer": F.lit(False), "offer_ended_at": F.lit(0.0)}
    return controls.withColumns(control_cols).select(*_COHORT_ROW_COLUMNS)


def keep_first_per_account(cohort: DataFrame) -> DataFrame:
    """Keep each account's earliest row so that frequent buyers are not overrepresented."""
    earliest = F.min_by(F.struct(*cohort.columns), F.struct(TIME, "transaction_id"))
    return cohort.groupBy("account_id").agg(earliest.alias("row")).select("row.*")


def label(
    cohort: DataFrame, events: DataFrame, hot_keys: HotKeys, experiment: Experiment
) -> DataFrame:
    """Add ``n_purchases`` and total spend (``target``) for the window after the offer ended."""
    window_start = F.col("offer_ended_at")
    with_spend = add_spend(
        cohort, window_start, window_start + experiment.spend_window, events, hot_keys
    )
    return with_spend.withColumnRenamed("spend", "target")


def split_bucket() -> Column:
    """Hash the account id into buckets 0-99. The bigint cast stops ``abs`` from overflowing."""
    return (F.abs(F.hash("account_id").cast("bigint")) % 100).cast("int")


def add_split(df: DataFrame, experiment: Experiment) -> DataFrame:
    """Add the train/test ``split``, based only on the account id so no account is in both."""
    in_train = split_bucket() < experiment.train_percent
    return df.withColumn("split", F.when(in_train, TRAIN).otherwise(TEST))


def add_features(
    df: DataFrame, profiles: DataFrame, catalog: Catalog, hot_keys: HotKeys
) -> DataFrame:
    """Left join customer and offer attributes, leaving nulls where there is no match."""
    return catalog.join(hot_keys.join(df, profiles, "left"), OFFER_ATTRIBUTES, "left")
