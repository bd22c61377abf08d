"""Offer funnel reports: views, completions, time to conversion and reward cost.

``matches`` is the offer lifecycle DataFrame, with or without overlap counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.experiment import Experiment
from offerlens.functions import money
from offerlens.functions.shaping import explode_rows, grand_total
from offerlens.operators.catalog import Catalog
from offerlens.operators.cohorts import is_viewed
from offerlens.operators.skew import HotKeys
from offerlens.operators.spend import add_spend
from offerlens.schema import CHANNEL_FLAGS, CHANNELS, COMPLETED

_FUNNEL_STEPS = {
    "n_received": "received_at",
    "n_viewed": "viewed_at",
    "n_completed": "completed_at",
}


def is_completed() -> Column:
    """Return a predicate for completed receipts, whether or not they were viewed."""
    return F.col("completed_at").isNotNull()


def _step_counts() -> list[Column]:
    return [
        F.count(time_column).alias(name) for name, time_column in _FUNNEL_STEPS.items()
    ]


def lifecycle_funnel(matches: DataFrame, correction: float = 0.98) -> DataFrame:
    """Count receipts by view and completion status.

    ``pct`` is each group's share of all receipts; ``right_pct`` is ``pct`` times ``correction``.
    """
    by_status = matches.groupBy(
        is_viewed().alias("viewed"), is_completed().alias("completed")
    )
    counts = by_status.agg(F.count("*").alias("n_receipts"))
    shares = counts.withColumn(
        "pct", F.col("n_receipts") / grand_total(counts, "n_receipts")
    )
    return shares.withColumn("right_pct", F.col("pct") * correction)


def compute_channel_funnel(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute view and completion rates per channel.

    A receipt counts toward every channel its offer uses.
    """
    per_offer = offers.join(
        matches.groupBy("offer_id").agg(*_step_counts()), "offer_id", "left"
    )

    def aggregate_channel(flag: str) -> Column:
        has_channel = F.col(flag) == 1
        steps = [
            F.zeroifnull(F.sum(F.when(has_channel, F.col(step)))).alias(step)
            for step in _FUNNEL_STEPS
        ]
        return F.struct(F.count_if(has_channel).alias("n_offers"), *steps).alias(flag)

    channel_rows = explode_rows(
        {"channel": channel, "totals": F.col(flag)}
        for channel, flag in zip(CHANNELS, CHANNEL_FLAGS, strict=True)
    )
    per_channel = per_offer.agg(*map(aggregate_channel, CHANNEL_FLAGS)).select(
        channel_rows
    )
    return per_channel.select("channel", "totals.*").withColumns(
        {
            "view_rate": F.try_divide("n_viewed", "n_received"),
            "completion_rate": F.try_divide("n_completed", "n_received"),
        }
    )


def compute_segment_funnel(
    matches: DataFrame, catalog: Catalog, profiles: DataFrame
) -> DataFrame:
    """Compute the funnel by offer type, gender and ten-year age band, including all subtotals.

    ``rolled_up`` is the grouping id bitmask: 4 for offer type, 2 for gender and 1 for age band.
    Receipts are pre-aggregated per account, so hot accounts do not inflate the cube's input.
    """
    with_offer_type = catalog.join(matches, ["offer_type"], "left")
    per_account = with_offer_type.groupBy("account_id", "offer_type").agg(
        *_step_counts()
    )
    dimensions = ["offer_type", "gender", "age_band"]
    return (
        per_account.join(profiles, "account_id", "left")
        .withColumn("age_band", F.try_subtract("age", F.pmod("age", F.lit(10))))
        .select("account_id", *dimensions, *_FUNNEL_STEPS)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(step).alias(step) for step in _FUNNEL_STEPS),
            F.count_distinct("account_id").alias("n_accounts"),
        )
        .select("rolled_up", *dimensions, *_FUNNEL_STEPS, "n_accounts")
    )


def _add_reward(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``offer_reward`` from each receipt's completion event.

    Uncompleted receipts use their own id as the join key. Like a null key, it matches nothing,
    but it avoids the skew of shuffling all such receipts to one partition.
    """
    rewards = events.where(F.col("event") == COMPLETED).select(
        F.col("transaction_id").alias("_paid_by"), "offer_reward"
    )
    with_join_key = matches.withColumn(
        "_paid_by", F.coalesce("comp_transaction_id", "transaction_id")
    )
    return with_join_key.join(rewards, "_paid_by", "left").drop("_paid_by")


def compute_offer_performance(
    matches: DataFrame, events: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compute performance metrics for every offer, including rewards paid without a prior view."""
    viewed_by_completion = F.coalesce(
        F.col("viewed_at") <= F.col("completed_at"), F.lit(False)
    )
    completed_without_view = is_completed() & ~viewed_by_completion
    reward = F.col("offer_reward")
    count_aggs = {
        "n_received": F.count("*"),
        "n_accounts": F.count_distinct("account_id"),
        "n_viewed": F.count("viewed_at"),
        "n_completed": F.count("completed_at"),
        "n_completed_unseen": F.count_if(completed_without_view),
    }
    delay_aggs = {
        "mean_days_to_view": F.avg(F.col("viewed_at") - F.col("received_at")),
        "mean_days_to_complete": F.avg(F.col("completed_at") - F.col("received_at")),
    }
    reward_aggs = {
        "reward_paid": money.total(reward),
        "reward_unseen": money.total(F.when(completed_without_view, reward)),
    }
    aggs = [
        expr.alias(name)
        for name, expr in (count_aggs | delay_aggs | reward_aggs).items()
    ]
    offer_metrics = _add_reward(matches, events).groupBy("offer_id").agg(*aggs)
    all_offers = offers.select("offer_id").join(offer_metrics, "offer_id", "left")
    return all_offers.fillna(0, [*count_aggs, *reward_aggs])


def completion_audit(
    matches: DataFrame, events: DataFrame, catalog: Catalog, hot_keys: HotKeys
) -> DataFrame:
    """Check whether each completion met the minimum spend and paid the catalog reward."""
    id_columns = ["transaction_id", "account_id", "offer_id"]
    completed = matches.where(is_completed()).select(
        *id_columns, "received_at", "completed_at", "comp_transaction_id"
    )
    with_spend = add_spend(
        completed, F.col("received_at"), F.col("completed_at"), events, hot_keys
    )
    spend = F.zeroifnull("spend")
    return catalog.join(
        _add_reward(with_spend, events), ["min_value", "discount_value"], "left"
    ).select(
        *id_columns,
        spend.alias("spend"),
        (spend >= F.col("min_value")).alias("met_minimum"),
        "offer_reward",
        (F.col("offer_reward") == F.col("discount_value")).alias("reward_matches"),
    )


def compute_completion_survival(
    matches: DataFrame, experiment: Experiment
) -> DataFrame:
    """Compute Kaplan-Meier survival curves for days to completion, per offer.

    Uncompleted receipts are right-censored at expiry or at the end of the experiment.
    The window functions run over only one row per offer and day.
    """
    censored_at = F.least("ended_at", F.lit(experiment.horizon + 1.0))
    exit_day = F.floor(F.coalesce("completed_at", censored_at) - F.col("received_at"))
    exit_counts = (
        matches.where(exit_day >= 0)
        .groupBy("offer_id", exit_day.alias("days_since_receipt"))
        .agg(
            F.count_if(is_completed()).alias("n_completed"),
            F.count_if(~is_completed()).alias("n_censored"),
        )
    )
    asc_window = Window.partitionBy("offer_id").orderBy("days_since_receipt")
    desc_window = Window.partitionBy("offer_id").orderBy(F.desc("days_since_receipt"))
    at_risk = F.sum(F.col("n_completed") + F.col("n_censored")).over(desc_window)
    survival = F.product(1 - F.col("n_completed") / F.col("n_at_risk")).over(asc_window)
    return exit_counts.select(
        "offer_id",
        "days_since_receipt",
        at_risk.alias("n_at_risk"),
        "n_completed",
        "n_censored",
    ).withColumn("survival", survival)
