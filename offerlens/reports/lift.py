"""Spend lift between treated and control rows, and raking weights to balance the two groups.

``training_df`` is the training table including non-buyers. Lift is an unadjusted mean difference.
"""

from collections import Counter
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import SEED
from offerlens.functions import draws, money
from offerlens.functions.statistics import summary_stats, summary
from offerlens.schema import CUSTOMER_FEATURES
from offerlens.sources.scratch import checkpoint

_BUCKETS = _MISSING, _LOW, _HIGH = 0, 1, 2


def compute_offer_spend_lift(training_df: DataFrame) -> DataFrame:
    """Compute each offer's mean spend lift over all controls, with Welch's standard error."""
    offer = F.when(F.col("is_offer"), F.col("offer_id")).alias("offer_id")
    arms = checkpoint(
        training_df.groupBy("is_offer", offer).agg(
            summary(F.col("target")).alias("spend")
        )
    )
    control_stats = arms.where(~F.col("is_offer")).select("spend")
    treated = F.col("spend")
    control = F.col("control")
    with_control = arms.where("is_offer").withColumn("control", control_stats.scalar())
    return with_control.select(
        "offer_id",
        treated["n"].alias("n_treated"),
        treated["mean"].alias("mean_treated"),
        F.zeroifnull(control["n"]).alias("n_control"),
        control["mean"].alias("mean_control"),
        (treated["mean"] - control["mean"]).alias("lift"),
        summary_stats(treated, control).alias("std_error"),
    )


def bootstrap_spend_lift(
    training_df: DataFrame, n_resamples: int = 200, seed: int = SEED
) -> DataFrame:
    """Estimate lift per offer type, with a bootstrap standard error and 95% confidence interval.

    Rows within an account are not independent, so resampling is clustered by account. Each account
    gets a Poisson(1) weight per resample, which samples with replacement without coordinating
    tasks. All resamples are partially aggregated in a single pass before the shuffle.
    """
    arm_keys = ["is_offer", "offer_type"]
    per_account = (
        training_df.withColumn(
            "offer_type", F.when(F.col("is_offer"), F.col("offer_type"))
        )
        .groupBy("account_id", *arm_keys)
        .agg(F.count("*").alias("n"), money.total(F.col("target")).alias("spend"))
    )
    is_original = F.col("resample") == 0
    uniform_draw = draws.random_fraction("bootstrap", seed, "account_id", "resample")
    weight = F.when(is_original, 1).otherwise(draws.poisson_count(F.col("draw")))
    means = checkpoint(
        per_account.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples)))
        )
        .withColumn("draw", uniform_draw)
        .withColumn("times", weight)
        .groupBy("resample", *arm_keys)
        .agg(
            *(
                F.sum(F.col("times") * F.col(name)).alias(name)
                for name in ("n", "spend")
            )
        )
        .withColumn("mean", F.try_divide("spend", "n"))
    )
    controls = means.where(~F.col("is_offer")).select(
        "resample", F.col("mean").alias("control")
    )
    lift = F.col("mean") - F.col("control")
    resampled_lift = F.when(~is_original, lift)
    has_enough_resamples = F.count(resampled_lift) > 1
    return (
        means.where("is_offer")
        .join(controls, "resample", "left")
        .groupBy("offer_type")
        .agg(
            F.max(F.when(is_original, F.col("n"))).alias("n_treated"),
            F.max(F.when(is_original, lift)).alias("lift"),
            F.stddev_samp(resampled_lift).alias("std_error"),
            F.when(has_enough_resamples, F.percentile(resampled_lift, 0.025)).alias(
                "ci_low"
            ),
            F.when(has_enough_resamples, F.percentile(resampled_lift, 0.975)).alias(
                "ci_high"
            ),
        )
    )


def rake_control_weights(training_df: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Compute control weights that match the treated marginals, normalized to a mean of 1.

    Each customer feature is bucketed as missing, below the treated mean, or at or above it. Spark
    counts the rows in the 27 cells, and iterative proportional fitting needs only those counts.
    The weights are null if the controls have no common support with the treated rows.
    """
    features_df = checkpoint(
        training_df.select("account_id", "is_offer", *CUSTOMER_FEATURES)
    )
    treated_means = (
        features_df.where("is_offer").agg(*map(F.avg, CUSTOMER_FEATURES)).first()
    )
    buckets = F.array(*map(_bucketize_feature, CUSTOMER_FEATURES, treated_means)).alias(
        "classes"
    )
    counts = {True: Counter(), False: Counter()}
    for row in (
        features_df.groupBy("is_offer", buckets).agg(F.count("*").alias("n")).collect()
    ):
        counts[row.is_offer][tuple(row.classes)] = row.n

    weights = _rake(counts[False], counts[True], n_iterations)
    cells = list(product(_BUCKETS, repeat=len(CUSTOMER_FEATURES)))
    weight_map = F.map_from_arrays(
        F.lit([list(cell) for cell in cells]),
        F.lit([weights.get(cell) for cell in cells]).cast("array<double>"),
    )
    return features_df.where(~F.col("is_offer")).select(
        "account_id", weight_map[buckets].alias("weight")
    )


def _bucketize_feature(feature: str, mean: float | None) -> Column:
    value = F.col(feature)
    return (
        F.when(value.isNull(), _MISSING)
        .when(value < F.lit(mean), _LOW)
        .otherwise(_HIGH)
    )


def _rake(
    control_counts: Counter, treated_counts: Counter, n_iterations: int
) -> dict[tuple, float]:
    """Return the per-row control weight for each cell, or an empty dict if none are usable."""

    def compute_marginal(masses: dict, axis: int) -> Counter:
        total, marginal = sum(masses.values()), Counter()
        for cell, mass in masses.items():
            marginal[cell[axis]] += mass / total
        return marginal

    masses = dict(control_counts)
    for _, axis in product(range(n_iterations), range(len(CUSTOMER_FEATURES))):
        target, current = compute_marginal(treated_counts, axis), compute_marginal(
            masses, axis
        )
        scaled = {
            c: mass * target[c[axis]] / current[c[axis]] for c, mass in masses.items()
        }
        masses = {cell: mass for cell, mass in scaled.items() if mass > 0}
    if not masses:
        return {}
    scale = control_counts.total() / sum(masses.values())
    return {
        cell: masses.get(cell, 0.0) * scale / n for cell, n in control_counts.items()
    }
