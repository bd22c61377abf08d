"""Spark ML estimators and their hyperparameters."""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from offerlens.experiment import SEED

# Tuned hyperparameters for the spend model.
TUNED_SETTINGS = {
    "n_estimators": 295,
    "learning_rate": 0.009651279804585714,
    "num_leaves": 74,
    "max_depth": 4,
    "min_child_samples": 36,
    "subsample": 0.9192935333529578,
    "colsample_bytree": 0.6201806831894504,
    "reg_alpha": 1.2722974438529106e-08,
    "reg_lambda": 8.80207501426475,
}

# Common boosting hyperparameters that Spark does not support: max leaves and L1/L2 regularisation.
UNSUPPORTED_SETTINGS = {
    "num_leaves": "int",
    "reg_alpha": "double",
    "reg_lambda": "double",
}

_FOREST = {
    "numTrees": 60,
    "maxDepth": 7,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "0.5",
}


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted regression trees with squared error loss.

    Attributes:
        n_estimators: Number of trees.
        learning_rate: Weight of each tree after the first.
        max_depth: Maximum tree depth.
        min_child_samples: Minimum number of rows per leaf.
        subsample: Fraction of rows sampled for each tree.
        colsample_bytree: Fraction of features sampled. Spark resamples them at each split.
        seed: Random seed for row and feature sampling.
    """

    n_estimators: int = 100
    learning_rate: float = 0.05
    max_depth: int = 3
    min_child_samples: int = 20
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    seed: int = SEED

    @property
    def n_passes(self) -> int:
        """Number of passes over the training data: one per level of each tree."""
        return self.n_estimators * self.max_depth

    def override(
        self, overrides: Mapping[str, float], *, strict: bool = True
    ) -> "Boosting":
        """Return a copy with the given hyperparameters overridden.

        Unsupported hyperparameters raise ``ValueError``, or are ignored with a warning if
        ``strict`` is false. Unknown names always raise ``TypeError``.
        """
        unsupported = [name for name in overrides if name in UNSUPPORTED_SETTINGS]
        if unsupported:
            message = f"Spark's boosted trees cannot apply {', '.join(unsupported)}"
            if strict:
                raise ValueError(message)
            warnings.warn(message, stacklevel=2)
        return replace(
            self, **{k: v for k, v in overrides.items() if k not in unsupported}
        )

    def estimator(self) -> GBTRegressor:
        """Build a ``GBTRegressor`` with these hyperparameters."""
        feature_fraction = self.colsample_bytree
        return GBTRegressor(
            lossType="squared",
            maxIter=self.n_estimators,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_child_samples,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=(
                "all" if feature_fraction == 1 else str(feature_fraction)
            ),
            seed=self.seed,
        )


def forest_classifier(seed: int = SEED) -> RandomForestClassifier:
    """Build a random forest classifier. Trees are trained in parallel, in one pass per level."""
    return RandomForestClassifier(seed=seed, **_FOREST)


def forest_regressor(seed: int = SEED) -> RandomForestRegressor:
    """Build a random forest regressor. Its predictions preserve the mean of the training labels."""
    return RandomForestRegressor(seed=seed, **_FOREST)
