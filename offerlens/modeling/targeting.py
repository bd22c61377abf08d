"""Offer selection per customer, with or without a budget constraint.

Customers with identical features get identical predictions, so offers are scored once per *segment*
rather than once per account. Each segment's candidates are scored and aggregated in a single task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.modeling.gains import random_score
from offerlens.modeling.model import Model
from offerlens.modeling.uplift import UpliftModel, compute_uplift_curves
from offerlens.operators.skew import join_dimension, repartition_across_cores
from offerlens.operators.windows import SLICED_WINDOWS, number_rows
from offerlens.schema import CUSTOMER_FEATURES, TEST, TIME
from offerlens.sources.scratch import checkpoint


def _with_segment(customers: DataFrame) -> DataFrame:
    return customers.withColumn("segment", F.struct(*CUSTOMER_FEATURES))


def _cross_join_options(
    df: DataFrame, options: DataFrame, key: str, *, or_nothing: bool
) -> DataFrame:
    """Cross join ``df`` with ``options``, adding an all-null option if ``or_nothing`` is set."""
    indexed_options = checkpoint(number_rows(options, [key], "choice"))
    option_indices = F.sequence(F.lit(0).cast("bigint"), F.lit(indexed_options.count()))
    exploded = df.withColumn("choice", F.explode(option_indices))
    return join_dimension(
        exploded.where(F.lit(or_nothing) | (F.col("choice") > 0)),
        indexed_options,
        ["choice"],
    )


def _candidates(
    customers: DataFrame, offers: DataFrame, *, or_nothing: bool
) -> DataFrame:
    segments = repartition_across_cores(
        _with_segment(customers).select("segment").distinct(), "segment"
    )
    segment_features = segments.select("segment", "segment.*")
    return _cross_join_options(
        segment_features, offers, "offer_id", or_nothing=or_nothing
    )


def _join_segment_results(
    customers: DataFrame, segment_results: DataFrame
) -> DataFrame:
    return join_dimension(
        _with_segment(customers), checkpoint(segment_results), ["segment"]
    )


def best_offers(
    profiles: DataFrame, offers: DataFrame, model: Model, sent_at: float = 0.0
) -> DataFrame:
    """Select the offer with the highest predicted spend at ``sent_at`` for each customer.

    The result includes the no-offer baseline and the uplift. Ties go to the smallest offer id.
    """
    candidates = _candidates(profiles, offers, or_nothing=True).withColumn(
        TIME, F.lit(sent_at)
    )
    is_offer = F.col("offer_id").isNotNull()
    prediction = F.col("prediction")
    best = F.min(F.when(is_offer, F.struct((-prediction).alias("loss"), "offer_id")))
    baseline = F.max(F.when(~is_offer, prediction))
    scored = model.score(candidates).groupBy("segment")
    best_per_segment = scored.agg(
        best["offer_id"].alias("best_offer_id"),
        (-best["loss"]).alias("predicted_with_offer"),
        baseline.alias("predicted_without_offer"),
        (-best["loss"] - baseline).alias("predicted_uplift"),
    )
    return _join_segment_results(profiles, best_per_segment).select(
        "account_id", *best_per_segment.columns[1:]
    )


def offer_uplifts(
    profiles: DataFrame, offers: DataFrame, model: UpliftModel
) -> DataFrame:
    """Predict each customer's baseline spend and the uplift of every offer.

    The output has one row per customer and offer, so rows are scored directly, not per segment.
    """
    customers = repartition_across_cores(
        profiles.select("account_id", *CUSTOMER_FEATURES), "account_id"
    )
    baseline = checkpoint(model.without_offer.score(customers, "spend_without_offer"))
    scored = model.with_offer.score(
        _cross_join_options(baseline, offers, "offer_id", or_nothing=False)
    )
    uplift = (F.col("prediction") - F.col("spend_without_offer")).alias(
        "predicted_uplift"
    )
    return scored.select("account_id", "offer_id", "spend_without_offer", uplift)


def policy_uplift_curves(
    wave: DataFrame, offers: DataFrame, model: UpliftModel
) -> DataFrame:
    """Compute uplift curves for targeting at random, by predicted spend and by predicted uplift.

    Curves are evaluated on the test accounts of the first wave. Each customer's score is averaged
    over all offers to avoid leaking the actual treatment assignment.
    """
    test_accounts = wave.where(F.col("split") == TEST)
    policies = {
        "usual_spend": "predicted_without_offer",
        "spend_with_offer": "predicted_with_offer",
        "uplift": "predicted_uplift",
    }
    scored = model.score(_candidates(test_accounts, offers, or_nothing=False))
    mean_scores = scored.groupBy("segment").agg(
        *(F.avg(name).alias(name) for name in policies.values())
    )
    account_scores = _join_segment_results(test_accounts, mean_scores).withColumn(
        "luck", random_score("account_id")
    )
    return compute_uplift_curves(account_scores, {"random": "luck"} | policies)


def allocate_offers(
    profiles: DataFrame, offers: DataFrame, model: UpliftModel, budget: float
) -> DataFrame:
    """Allocate at most one offer per customer to maximize predicted uplift within a budget.

    Each offer is charged at its full reward, so the budget holds even if every offer is completed.
    Offers with a null or negative reward cannot be budgeted and are excluded.
    """
    accounts = _with_segment(profiles).select("account_id", "segment")
    return allocate(accounts, _priced_options(profiles, offers, model), budget)


def allocate_campaigns(
    profiles: DataFrame, offers: DataFrame, model: UpliftModel, budgets: DataFrame
) -> DataFrame:
    """Allocate offers as in :func:`allocate_offers` for each ``campaign_id`` and its ``budget``.

    The greedy order does not depend on the budget, so steps are ranked only once. Customers
    without an offer are omitted. A null or negative budget allocates no offers.
    """
    accounts = _with_segment(profiles).select("account_id", "segment")
    steps = _ranked_steps(accounts, _priced_options(profiles, offers, model))
    valid_budgets = budgets.where(~F.isnan("budget") & (F.col("budget") >= 0))
    campaign_steps = _cross_join_options(
        steps, valid_budgets, "campaign_id", or_nothing=False
    )
    within_budget = campaign_steps.where(F.col("spent") <= F.col("budget")).groupBy(
        "campaign_id", "account_id"
    )
    return within_budget.agg(_best_step()).select(
        "campaign_id",
        "account_id",
        "step.offer_id",
        "step.reward",
        F.col("step.gain").alias("predicted_uplift"),
    )


def _priced_options(
    profiles: DataFrame, offers: DataFrame, model: UpliftModel
) -> DataFrame:
    eligible_offers = offers.where(F.col("discount_value") >= 0)
    return model.score(_candidates(profiles, eligible_offers, or_nothing=False)).select(
        "segment",
        "offer_id",
        F.col("discount_value").alias("reward"),
        F.col("predicted_uplift").alias("gain"),
    )


def allocate(accounts: DataFrame, options: DataFrame, budget: float) -> DataFrame:
    """Solve the multiple-choice knapsack greedily (Sinha and Zoltners, Operations Research 1979).

    Each segment's options are reduced to their upper convex hull, where each step has a lower
    marginal gain per unit of reward than the last. Steps across all accounts are selected in
    descending order of that rate until the budget is exhausted. The optimality gap is at most
    one step's gain.

    Args:
        accounts: DataFrame with ``account_id`` and ``segment``.
        options: The integer ``reward`` and the ``gain`` for each ``segment`` and ``offer_id``.
        budget: Maximum total reward.

    Returns:
        One row per account, with a null ``offer_id`` if no offer is allocated.
    """
    if budget < 0:
        raise ValueError("the budget cannot be negative")
    within_budget = _ranked_steps(accounts, options).where(F.col("spent") <= budget)
    allocations = within_budget.groupBy("account_id").agg(_best_step())
    return accounts.join(allocations, "account_id", "left").select(
        "account_id",
        "step.offer_id",
        F.zeroifnull("step.reward").alias("reward"),
        F.zeroifnull("step.gain").alias("predicted_uplift"),
    )


def _ranked_steps(accounts: DataFrame, options: DataFrame) -> DataFrame:
    """Rank all accounts' hull steps by marginal rate and add the cumulative cost as ``spent``."""
    hulls = checkpoint(_upper_convex_hulls(options))
    steps = join_dimension(accounts, hulls, ["segment"]).select(
        "account_id", F.inline("ladder")
    )
    order_by = [F.desc("rate"), "account_id", "reward"]
    return SLICED_WINDOWS.running_sums(steps, [], order_by, spent=F.col("surcharge"))


def _best_step() -> Column:
    return F.max(F.struct("gain", "reward", "offer_id")).alias("step")


def _upper_convex_hulls(options: DataFrame) -> DataFrame:
    """Compute the upper convex hull of each segment's (reward, gain) points.

    Hulls start from the no-offer origin. Each collected array holds at most one option per
    distinct reward in the catalog.
    """

    def add_marginals(option: Column, previous: Column) -> Column:
        marginal_cost = option["reward"] - F.zeroifnull(previous["reward"])
        rate = F.try_divide(
            option["gain"] - F.zeroifnull(previous["gain"]), marginal_cost
        )
        with_cost = option.withField("surcharge", marginal_cost)
        return with_cost.withField("rate", F.coalesce(rate, F.lit(math.inf)))

    def extend_hull(vertices: Column, option: Column) -> Column:
        undominated = F.filter(
            vertices,
            lambda vertex: vertex["rate"] > add_marginals(option, vertex)["rate"],
        )
        return F.array_append(
            undominated, add_marginals(option, F.try_element_at(undominated, F.lit(-1)))
        )

    vertex_schema = "reward: bigint, gain: double, offer_id: string, surcharge: bigint, rate: double"
    hull = F.aggregate(
        "options", F.array().cast(f"array<struct<{vertex_schema}>>"), extend_hull
    )
    sorted_by_reward = F.sort_array(
        F.collect_list(F.struct("reward", "best.gain", "best.offer_id"))
    )
    return (
        options.groupBy("segment", "reward")
        .agg(F.max(F.struct("gain", "offer_id")).alias("best"))
        .where(F.col("best.gain") > 0)
        .groupBy("segment")
        .agg(sorted_by_reward.alias("options"))
        .select(
            "segment", F.filter(hull, lambda vertex: vertex["rate"] > 0).alias("ladder")
        )
    )
