"""Arm assignments for the randomized waves, and account spend before and after each send.

Arms reflect the random assignment, not what was delivered or viewed (intention to treat), so an
arm's accounts differ from the holdout's only by chance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import Experiment
from offerlens.functions import money
from offerlens.operators.cleaning import has_account_and_time, filter_purchases
from offerlens.operators.cohorts import add_split
from offerlens.operators.skew import HotKeys
from offerlens.schema import TIME

ASSIGNMENT_KEYS = ("account_id", "wave")


def resolve_arms(assignments: DataFrame) -> DataFrame:
    """Deduplicate by account and wave, dropping conflicts. ``n_filed`` counts the source rows."""
    arm = F.struct("send_day", "offer_id")
    grouped = (
        assignments.where(F.col("account_id").isNotNull())
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(
            F.min(arm).alias("plan"),
            F.max(arm).alias("other"),
            F.count("*").alias("n_filed"),
        )
    )
    is_offer = F.col("plan.offer_id").isNotNull().alias("is_offer")
    return grouped.where(F.col("plan") == F.col("other")).select(
        *ASSIGNMENT_KEYS, "plan.*", is_offer, "n_filed"
    )


def find_rejected_assignments(assignments: DataFrame, arms: DataFrame) -> DataFrame:
    """Return the assignments that did not resolve to an arm, with the rejection ``reason``."""
    reason = F.when(F.col("account_id").isNull(), "no account").otherwise(
        "draws disagree"
    )
    rejected = HotKeys.find(assignments, *ASSIGNMENT_KEYS).join(
        assignments, arms.select(*ASSIGNMENT_KEYS), "left_anti"
    )
    return rejected.select(*assignments.columns, reason.alias("reason"))


def wave_outcomes(
    arms: DataFrame, events: DataFrame, hot_keys: HotKeys, experiment: Experiment
) -> DataFrame:
    """Add ``spend`` in the post-send window, ``prior_spend`` and a split to each assignment."""
    time = F.col(TIME)
    send_day = F.col("send_day")
    amount = F.col("transaction_amount")
    purchases = filter_purchases(events.where(has_account_and_time())).select(
        "account_id", TIME, "transaction_amount"
    )
    totals = (
        hot_keys.join(purchases, arms.select(*ASSIGNMENT_KEYS, "send_day"), "inner")
        .where(time <= send_day + F.lit(float(experiment.spend_window)))
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(
            money.total(F.when(time >= send_day, amount), cents=True).alias("spend"),
            money.total(F.when(time < send_day, amount), cents=True).alias(
                "prior_spend"
            ),
        )
    )
    outcomes = arms.drop("n_filed").join(totals, list(ASSIGNMENT_KEYS), "left")
    return add_split(outcomes.fillna(0.0, ["spend", "prior_spend"]), experiment)
