"""Uplift modeling: the incremental spend caused by sending an offer.

The treated and control cohorts cannot identify this effect: customers self-select into the former
by viewing and into the latter by buying, and are measured on different days. The campaign's first
wave is used instead. Assuming it was randomly assigned, accounts with and without an offer differ
only in treatment, so their spend over the same window can be compared.
"""

from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import SEED, Experiment
from offerlens.functions import money
from offerlens.functions.shaping import explode_rows
from offerlens.functions.statistics import summary_stats, summary
from offerlens.modeling.learners import forest_regressor
from offerlens.modeling.model import Model, TrainingSet
from offerlens.operators import cohorts
from offerlens.operators.catalog import Catalog
from offerlens.operators.windows import SlicedWindows
from offerlens.schema import (
    CUSTOMER_FEATURES,
    OFFER_ATTRIBUTES,
    PURCHASE,
    RECEIVED,
    TIME,
    TRAIN,
)
from offerlens.sources import filesystem
from offerlens.sources.scratch import checkpoint, store


def first_wave(
    events: DataFrame,
    profiles: DataFrame,
    catalog: Catalog,
    experiment: Experiment,
    sent_at: float = 0.0,
) -> DataFrame:
    """Build and store one row per customer for the wave sent at ``sent_at``, from the event log.

    Both arms include only reachable customers, meaning those who received an offer at any time.
    Customers with one offer received exactly at ``sent_at`` are treated, and those with none are
    the holdout. Later sends do not change the arm. Accounts with several different offers at
    ``sent_at`` are excluded.

    ``target`` is the spend in the window starting at ``sent_at``, or 0 if there are no purchases.
    """
    time, offer = F.col(TIME), F.struct("offer_id")
    is_receipt = F.col("event") == RECEIVED
    sent_offer = F.when(is_receipt & (time == sent_at), offer)
    in_window = time.between(sent_at, sent_at + experiment.spend_window)
    is_window_purchase = (F.col("event") == PURCHASE) & in_window
    amount = F.when(is_window_purchase, F.col("transaction_amount"))
    events_by_account = events.where(is_receipt | is_window_purchase).groupBy(
        "account_id"
    )
    activity = events_by_account.agg(
        F.bool_or(is_receipt).alias("is_reachable"),
        F.min(sent_offer).eqNullSafe(F.max(sent_offer)).alias("has_one_arm"),
        F.min(sent_offer).isNotNull().alias("is_offer"),
        F.min(sent_offer)["offer_id"].alias("offer_id"),
        money.sum_or_zero(amount, cents=True).alias("target"),
    )
    has_consistent_offer_id = F.col("is_offer") == F.col("offer_id").isNotNull()
    assignments = activity.where(
        F.col("is_reachable") & F.col("has_one_arm") & has_consistent_offer_id
    )
    accounts = profiles.join(
        assignments.drop("is_reachable", "has_one_arm"), "account_id"
    )
    enriched = catalog.join(accounts, OFFER_ATTRIBUTES, "left")
    return store(cohorts.add_split(enriched, experiment), "first-wave")


@dataclass(frozen=True)
class UpliftModel:
    """A T-learner (Kuenzel et al., PNAS 2019): separate spend models with and without an offer."""

    with_offer: Model
    without_offer: Model

    @classmethod
    def fit(cls, wave: DataFrame, seed: int = SEED) -> "UpliftModel":
        """Fit both models to ``target`` on the train split of one or more randomized waves."""

        def fit_arm(is_offer: bool, features: tuple[str, ...]) -> Model:
            arm_df = wave.where(
                (F.col("split") == TRAIN) & (F.col("is_offer") == is_offer)
            )
            training_set = TrainingSet.prepare(arm_df, features, ids=["account_id"])
            # Feature subsampling would shrink the two models unequally, causing spurious uplift.
            return training_set.fit(
                forest_regressor(seed).setFeatureSubsetStrategy("all")
            )

        return cls(
            fit_arm(True, CUSTOMER_FEATURES + OFFER_ATTRIBUTES),
            fit_arm(False, CUSTOMER_FEATURES),
        )

    @classmethod
    def load(cls, path: str) -> "UpliftModel":
        """Load a saved model from ``path``."""
        return cls(
            *(Model.load(filesystem.join(path, arm.name)) for arm in fields(cls))
        )

    def save(self, path: str) -> None:
        """Save both models to a new directory."""
        for arm in fields(self):
            getattr(self, arm.name).save(filesystem.join(path, arm.name))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted spend with and without the row's offer, and their difference."""
        scored = self.with_offer.score(df, "predicted_with_offer")
        scored = self.without_offer.score(scored, "predicted_without_offer")
        uplift = F.col("predicted_with_offer") - F.col("predicted_without_offer")
        return scored.withColumn("predicted_uplift", uplift)


def compute_uplift_curves(
    accounts: DataFrame, policies: Mapping[str, str], n_steps: int = 10
) -> DataFrame:
    """Compute each policy's cumulative uplift curve, by decile of score by default.

    Among the top-ranked accounts at each step, ``uplift`` is the mean treated spend minus the mean
    control spend, and ``extra_spend`` is that difference times the number of accounts.

    Args:
        accounts: One row per account of a randomized send, with ``is_offer`` and ``target``.
        policies: Maps each policy to its score column. Scores must not depend on the treatment.
        n_steps: Number of points per curve.
    """
    columns = ["account_id", "is_offer", "target"]
    account_scores = checkpoint(
        accounts.select(*columns, *dict.fromkeys(policies.values()))
    )
    policy_scores = explode_rows(
        {"policy": policy, "score": F.col(score_col).cast("double")}
        for policy, score_col in policies.items()
    )
    n_accounts = account_scores.count()
    ranked = SlicedWindows(n_accounts * len(policies)).running_sums(
        account_scores.select(*columns, policy_scores),
        ["policy"],
        [F.desc("score"), "account_id"],
        rank=F.lit(1),
    )
    first_step = F.ceil(F.col("rank") * n_steps / max(n_accounts, 1))
    is_treated = F.col("is_offer")
    target = F.col("target")
    cumulative_stats = (
        ranked.withColumn("step", F.explode(F.sequence(first_step, F.lit(n_steps))))
        .groupBy("policy", "step")
        .agg(
            F.count("*").alias("n_accounts"),
            summary(F.when(is_treated, target)).alias("treated"),
            summary(F.when(~is_treated, target)).alias("control"),
        )
    )
    treated = F.col("treated")
    control = F.col("control")
    uplift = treated["mean"] - control["mean"]
    return cumulative_stats.select(
        "policy",
        (F.col("step") / n_steps).alias("pct_pop"),
        "n_accounts",
        treated["n"].alias("n_treated"),
        control["n"].alias("n_control"),
        uplift.alias("uplift"),
        summary_stats(treated, control).alias("std_error"),
        (uplift * F.col("n_accounts")).alias("extra_spend"),
    )
