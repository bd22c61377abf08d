"""Delivery audit and offer payback curves for the randomized waves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.experiment import Experiment
from offerlens.functions import money
from offerlens.functions.statistics import standardized_difference, summary
from offerlens.operators.cleaning import has_account_and_time
from offerlens.operators.matching import receipts
from offerlens.operators.skew import HotKeys
from offerlens.operators.waves import ASSIGNMENT_KEYS
from offerlens.schema import COMPLETED, PURCHASE, TIME


def audit_delivery(
    assignments: DataFrame,
    arms: DataFrame,
    outcomes: DataFrame,
    events: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Report total and excluded assignments, delivery compliance and arm balance per wave.

    Only receipts at the exact send time count. ``prior_spend_imbalance`` is the standardized mean
    difference in pre-treatment spend between arms, which should be near 0 under randomization.
    """
    sent_offers = receipts(events).withColumnRenamed("offer_id", "sent_offer")
    matches_assignment = F.coalesce(
        F.col("sent_offer") == F.col("offer_id"), F.lit(False)
    )
    deliveries = (
        hot_keys.join(
            sent_offers, arms.select(*ASSIGNMENT_KEYS, "send_day", "offer_id"), "inner"
        )
        .where(F.col("received_at") == F.col("send_day"))
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(F.bool_or(matches_assignment).alias("as_assigned"))
    )
    is_treated = F.col("is_offer")
    as_assigned = F.col("as_assigned")
    prior_spend = F.col("prior_spend")
    arm_stats = (
        summary(F.when(in_arm, prior_spend)) for in_arm in (is_treated, ~is_treated)
    )
    audit_metrics = (
        outcomes.join(deliveries, list(ASSIGNMENT_KEYS), "left")
        .groupBy("wave")
        .agg(
            F.count_if(is_treated).alias("n_treated"),
            F.count_if(~is_treated).alias("n_holdout"),
            F.count_if(as_assigned).alias("n_delivered"),
            F.count_if(is_treated & ~as_assigned).alias("n_misdelivered"),
            F.count_if(~is_treated & as_assigned.isNotNull()).alias("n_contaminated"),
            standardized_difference(*arm_stats).alias("prior_spend_imbalance"),
        )
    )
    total_counts = assignments.groupBy("wave").agg(F.count("*").alias("n_filed"))
    valid_counts = arms.groupBy("wave").agg(F.sum("n_filed").alias("n_used"))
    n_excluded = (F.col("n_filed") - F.zeroifnull("n_used")).alias("n_set_aside")
    all_waves = total_counts.join(valid_counts, "wave", "left").select(
        "wave", "n_filed", n_excluded
    )
    return all_waves.join(audit_metrics, "wave", "left").fillna(
        0, audit_metrics.columns[1:-1]
    )


def compute_payback_curves(
    arms: DataFrame, events: DataFrame, experiment: Experiment
) -> DataFrame:
    """Compute incremental spend and rewards over the wave's holdout, by offer and day since send.

    ``cumulative_net`` is the running total of incremental spend minus incremental rewards. Events
    are pre-aggregated per account and day; inactive days are counted but not materialized as rows.
    """
    event = F.col("event")
    day = F.col("day")
    last_day = experiment.horizon
    amounts = {
        "spend": F.when(event == PURCHASE, F.col("transaction_amount")),
        "reward": F.when(event == COMPLETED, F.col("offer_reward")),
    }
    daily_totals = (
        events.where(
            has_account_and_time()
            & event.isin(PURCHASE, COMPLETED)
            & (F.col(TIME) < last_day + 1)
        )
        .groupBy("account_id", F.floor(TIME).alias("date"))
        .agg(*(money.total(amount).alias(name) for name, amount in amounts.items()))
    )
    post_send = daily_totals.join(arms, "account_id").where(
        F.col("date") >= F.col("send_day")
    )
    daily_arm_sizes = (
        arms.groupBy("wave", "offer_id", "send_day")
        .agg(F.count("*").alias("n"))
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(last_day))))
        .where(F.col("send_day") <= last_day - day)
    )
    arm_totals = (
        post_send.withColumn("day", (F.col("date") - F.col("send_day")).try_cast("int"))
        .where(day <= last_day)
        .unionByName(daily_arm_sizes, allowMissingColumns=True)
        .groupBy("wave", "offer_id", "day")
        .agg(
            F.sum("n").alias("n"),
            *(money.sum_or_zero(F.col(x)).alias(x) for x in amounts),
        )
    )
    holdout = F.max(F.when(F.col("offer_id").isNull(), F.struct("n", *amounts)))
    with_holdout = arm_totals.withColumn(
        "holdout", holdout.over(Window.partitionBy("wave", "day"))
    )
    holdout_means = {
        name: F.col("holdout")[name] / F.col("holdout.n") for name in amounts
    }
    lift_aggs = (
        (F.sum(F.col(name) - F.col("n") * holdout_means[name]) / F.sum("n")).alias(
            f"extra_{name}"
        )
        for name in amounts
    )
    curves = (
        with_holdout.dropna(subset=["offer_id", "holdout"])
        .groupBy("offer_id", "day")
        .agg(F.sum("n").alias("n_treated"), *lift_aggs)
    )
    net_lift = F.sum(F.col("extra_spend") - F.col("extra_reward"))
    cumulative_window = Window.partitionBy("offer_id").orderBy(day)
    return curves.withColumn("cumulative_net", net_lift.over(cumulative_window))
