"""Cohort selection reports: attrition, covariate balance, splits and window sensitivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import Experiment
from offerlens.functions import money
from offerlens.functions.shaping import explode_rows, constant_rows
from offerlens.functions.statistics import standardized_difference, summary
from offerlens.operators import cohorts
from offerlens.operators.skew import HotKeys
from offerlens.operators.spend import add_spend
from offerlens.schema import CUSTOMER_FEATURES, RECEIVED, TIME
from offerlens.sources.scratch import checkpoint

_STAGES = (
    "received",
    "in_lifecycle",
    "viewed",
    "isolated",
    "quiet_gap",
    "with_purchase",
)


def compute_cohort_attrition(
    events: DataFrame, gaps: DataFrame, hot_keys: HotKeys, experiment: Experiment
) -> DataFrame:
    """Count receipts and accounts after each filter, from event log to treated training rows."""
    gaps = checkpoint(gaps)
    labelled = cohorts.label(
        cohorts.build_treated_cohort(gaps, experiment), events, hot_keys, experiment
    )
    received = events.where(F.col("event") == RECEIVED).withColumn(
        "received", F.lit(True)
    )
    selection_flags = gaps.select(
        "account_id",
        F.lit(True).alias("in_lifecycle"),
        cohorts.is_viewed().alias("viewed"),
        (cohorts.is_viewed() & cohorts.is_isolated()).alias("isolated"),
        cohorts.is_treated(experiment.quiet_gap).alias("quiet_gap"),
    )
    purchase_flags = labelled.select(
        "account_id", (F.col("n_purchases") > 0).alias("with_purchase")
    )
    per_account = (
        received.unionByName(selection_flags, allowMissingColumns=True)
        .unionByName(purchase_flags, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(*(F.count_if(stage).alias(stage) for stage in _STAGES))
    )

    def aggregate_stage(stage: str) -> Column:
        has_account = (F.col(stage) > 0) & F.col("account_id").isNotNull()
        n_receipts = F.zeroifnull(F.sum(stage)).alias("n_receipts")
        return F.struct(n_receipts, F.count_if(has_account).alias("n_accounts")).alias(
            stage
        )

    stage_rows = explode_rows(
        {"stage_no": stage_no, "stage": stage, "left": F.col(stage)}
        for stage_no, stage in enumerate(_STAGES, start=1)
    )
    per_stage = per_account.agg(*map(aggregate_stage, _STAGES)).select(stage_rows)
    return per_stage.select("stage_no", "stage", "left.*")


def compute_cohort_balance(training_df: DataFrame) -> DataFrame:
    """Compute the treated vs. control standardized mean difference for each customer feature."""
    arms = {"treated": F.col("is_offer"), "control": ~F.col("is_offer")}
    summaries = training_df.agg(
        *(
            summary(F.when(in_arm, F.col(feature))).alias(f"{arm}_{feature}")
            for feature in CUSTOMER_FEATURES
            for arm, in_arm in arms.items()
        )
    )
    feature_rows = explode_rows(
        {"feature": feature} | {arm: F.col(f"{arm}_{feature}") for arm in arms}
        for feature in CUSTOMER_FEATURES
    )
    treated = F.col("treated")
    control = F.col("control")
    return summaries.select(feature_rows).select(
        "feature",
        treated["n"].alias("n_treated"),
        control["n"].alias("n_control"),
        treated["mean"].alias("mean_treated"),
        control["mean"].alias("mean_control"),
        standardized_difference(treated, control).alias("standardized_difference"),
    )


def summarize_splits(training_df: DataFrame) -> DataFrame:
    """Return the row count, distinct account count and total spend per split and cohort."""
    return training_df.groupBy("split", "is_offer").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("account_id").alias("n_accounts"),
        money.total(F.col("target")).alias("total_target"),
    )


def compute_outcome_window_sensitivity(
    events: DataFrame,
    gaps: DataFrame,
    hot_keys: HotKeys,
    lengths: Sequence[int] = range(1, 8),
) -> DataFrame:
    """Compute cohort sizes and mean spend for several spend window lengths in a single pass.

    The minimum gap between offers equals the window length; the control cutoff is one day longer.
    """
    window_days = F.col("window_days")
    n_rows = F.col("n_rows")
    treated = (
        gaps.withColumn("window_days", F.explode(F.lit(list(lengths))))
        .where(cohorts.is_treated(window_days))
        .select("account_id", "transaction_id", "window_days", "offer_ended_at")
        .withColumns({"is_offer": F.lit(True), "n_rows": F.lit(1)})
    )
    cohort = treated.unionByName(
        _aggregate_control_accounts(events, lengths), allowMissingColumns=True
    )
    window_start = F.col("offer_ended_at")
    with_spend = add_spend(
        cohort, window_start, window_start + window_days, events, hot_keys
    )

    empty_groups = [
        {"window_days": length, "is_offer": is_offer, "n_rows": 0}
        for length in lengths
        for is_offer in (False, True)
    ]
    all_groups = constant_rows(events.sparkSession, empty_groups)
    n_labelled = F.sum(F.when(F.col("spend").isNotNull(), n_rows))
    return (
        with_spend.unionByName(all_groups, allowMissingColumns=True)
        .groupBy("window_days", "is_offer")
        .agg(
            F.sum(n_rows).alias("n_cohort"),
            F.sum(F.when(F.col("n_purchases") > 0, n_rows).otherwise(0)).alias(
                "n_with_purchase"
            ),
            F.try_divide(F.sum(F.col("spend") * n_rows), n_labelled).alias(
                "mean_target"
            ),
        )
    )


def _aggregate_control_accounts(events: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return one row per control account and window length.

    Each row represents ``n_rows`` cohort rows with the same spend.
    """
    event_time = F.col(TIME)
    per_account = (
        events.where(F.col("account_id").isNotNull() & (event_time < max(lengths) + 1))
        .groupBy("account_id")
        .agg(
            F.min(F.when(cohorts.is_exposure(), event_time)).alias("exposed_at"),
            *(
                F.count_if(event_time < length + 1).alias(f"n_{length}")
                for length in lengths
            ),
        )
    )
    window_rows = explode_rows(
        {"window_days": days, "n_rows": F.col(f"n_{days}")} for days in lengths
    )
    is_unexposed = F.col("exposed_at").isNull() | (
        F.col("exposed_at") >= F.col("window_days") + 1
    )
    return (
        per_account.select("account_id", "exposed_at", window_rows)
        .where(is_unexposed & (F.col("n_rows") > 0))
        .withColumns({"is_offer": F.lit(False), "offer_ended_at": F.lit(0.0)})
        .drop("exposed_at")
    )
