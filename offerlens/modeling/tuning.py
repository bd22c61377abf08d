"""Cross-validation and hyperparameter search to minimize cross-validated error.

Each tree level of each fit needs a pass over the data, so the search starts with a few shallow
trees and moves to more expensive models only while they improve the loss, following Wu, Wang and
Huang, "Frugal Optimization for Cost-related Hyperparameters" (AAAI 2021). Thirty trials are enough
to reach either bound of every range. Trials in a batch run concurrently, as far as memory allows.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import accumulate, product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.experiment import SEED
from offerlens.functions.shaping import grand_total
from offerlens.modeling.evaluation import METRICS, regression_metrics
from offerlens.modeling.features import N_FOLDS, fold_index
from offerlens.modeling.learners import UNSUPPORTED_SETTINGS, Boosting
from offerlens.modeling.model import LABEL_COL, TrainingSet
from offerlens.operators.ranking import compute_rank_correlation
from offerlens.session import run_concurrently
from offerlens.sources.scratch import checkpoint

FIT_ROWS_PER_CORE_SETTING = "spark.offerlens.fitRowsPerCore"

# A running fit caches about 300 bytes per row.
_DEFAULT_FIT_ROWS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class ParamRange:
    """The search range of a hyperparameter, with inclusive bounds."""

    low: float
    high: float
    log: bool = False
    costly: bool = False

    def at(self, position: float) -> float:
        """Map a position in [0, 1] to a value, rounded if both bounds are integers."""
        if self.log:
            value = self.low * (self.high / self.low) ** position
        else:
            value = self.low + (self.high - self.low) * position
        value = min(max(value, self.low), self.high)
        return round(value) if isinstance(self.low + self.high, int) else value


SEARCH_SPACE = {
    "n_estimators": ParamRange(50, 500, log=True, costly=True),
    "learning_rate": ParamRange(0.005, 0.2, log=True),
    "max_depth": ParamRange(3, 12, costly=True),
    "min_child_samples": ParamRange(5, 100),
    "subsample": ParamRange(0.5, 1.0),
    "colsample_bytree": ParamRange(0.5, 1.0),
}

# Sampling radius around the best trial so far, as a fraction of each range. For cost-related
# parameters it doubles whenever a batch finds a better but costlier trial, up to the max stride.
_STEP_SIZE = 0.3
_COSTLY_STEP_SIZE = 0.12
_MAX_STRIDE = 8
# Relative error reduction required to justify doubling the number of passes over the data.
_GAIN_PER_DOUBLING = 0.01

Point = dict[str, float]


@dataclass(frozen=True)
class FoldScore:
    """The metrics of one held-out fold."""

    fold: int
    n_rows: int = 0
    rmse: float | None = None
    r2: float | None = None
    spearman_correlation: float | None = None


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration and its cross-validation metrics."""

    settings: Boosting
    folds: tuple[FoldScore, ...]

    def mean(self, metric: str) -> float | None:
        """Return the metric's unweighted mean over folds, or None if undefined for any fold."""
        values = [getattr(fold, metric) for fold in self.folds]
        return None if None in values else fmean(values)

    @property
    def loss(self) -> float:
        """The search objective: mean RMSE, or infinity if it is undefined."""
        rmse = self.mean("rmse")
        return float("inf") if rmse is None else rmse

    @property
    def loss_with_cost(self) -> float:
        """The loss plus a cost penalty, so noise alone does not favor expensive models."""
        n_doublings = math.log2(max(self.settings.n_passes, 1))
        return self.loss + abs(self.loss) * _GAIN_PER_DOUBLING * n_doublings


def run_trials(
    training_set: TrainingSet,
    candidates: Sequence[Boosting],
    fold_key: str = "transaction_id",
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> list[Trial]:
    """Cross-validate each candidate on the same folds. See ``fold_index`` for ``fold_key``."""
    fold = fold_index(fold_key, n_folds, seed)
    shared_set = training_set.shared_by(n_folds)

    def fit_and_predict_fold(job: tuple[int, int]) -> DataFrame:
        trial_index, validation_fold = job
        model = shared_set.where(fold != validation_fold).boost(candidates[trial_index])
        scored = model.predict(shared_set.rows.where(fold == validation_fold))
        eval_cols = {
            "trial": F.lit(trial_index),
            "fold": F.lit(validation_fold),
            "target": F.col(LABEL_COL),
        }
        return scored.withColumns(eval_cols)

    jobs = list(product(range(len(candidates)), range(n_folds)))
    parallelism = n_folds * _max_parallel_trials(training_set, len(candidates), n_folds)
    predictions = run_concurrently(
        training_set.rows.sparkSession, fit_and_predict_fold, jobs, parallelism
    )
    metric_rows = regression_metrics(
        reduce(DataFrame.unionByName, predictions), ["trial", "fold"]
    ).collect()
    scores = {(row.trial, row.fold): FoldScore(*row[1:]) for row in metric_rows}
    return [
        Trial(
            settings,
            tuple(scores.get((trial_index, f), FoldScore(f)) for f in range(n_folds)),
        )
        for trial_index, settings in enumerate(candidates)
    ]


def _max_parallel_trials(training_set: TrainingSet, n_trials: int, n_folds: int) -> int:
    """How many trials stay within ``spark.offerlens.fitRowsPerCore`` together; one at least.

    Each fit caches its own copy of its rows. Copies that do not fit in memory go to disk, and are
    read back for every level of every tree. The number changes no model.
    """
    if n_trials == 1:
        return 1
    spark = training_set.rows.sparkSession
    rows_per_core = int(
        spark.conf.get(FIT_ROWS_PER_CORE_SETTING, str(_DEFAULT_FIT_ROWS_PER_CORE))
    )
    rows_per_trial = max(training_set.rows.count() * (n_folds - 1), 1)
    return min(
        max(rows_per_core * spark.sparkContext.defaultParallelism // rows_per_trial, 1),
        n_trials,
    )


def cross_validate(
    training_set: TrainingSet,
    settings: Boosting = Boosting(),
    fold_key: str = "transaction_id",
) -> DataFrame:
    """Return one row per fold with its held-out metrics and the means across folds."""
    [trial] = run_trials(training_set, [settings], fold_key, seed=settings.seed)
    means = [trial.mean(metric) for metric in METRICS]
    return training_set.rows.sparkSession.createDataFrame(
        [(*asdict(fold).values(), *means) for fold in trial.folds],
        "fold int, n_rows bigint, rmse double, r2 double, spearman_correlation double, "
        "mean_rmse double, mean_r2 double, mean_spearman double",
    )


@dataclass(frozen=True)
class SearchResult:
    """The trials of a finished search, in order."""

    trials: tuple[Trial, ...]

    @property
    def best(self) -> Trial:
        """The trial with the lowest loss. Ties go to the earliest trial."""
        return min(self.trials, key=lambda trial: trial.loss)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial with its hyperparameters, metrics and the best RMSE so far."""
        running_best = accumulate(
            self.trials, lambda best, trial: trial if trial.loss < best.loss else best
        )
        rows = [
            (
                trial_index,
                *(getattr(trial.settings, name) for name in SEARCH_SPACE),
                *(None for _ in UNSUPPORTED_SETTINGS),
                *(trial.mean(metric) for metric in METRICS),
                best_so_far.mean("rmse"),
                trial is self.best,
            )
            for trial_index, (trial, best_so_far) in enumerate(
                zip(self.trials, running_best, strict=True)
            )
        ]
        unsupported_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in UNSUPPORTED_SETTINGS.items()
        )
        return spark.createDataFrame(
            rows,
            "trial int, n_estimators int, learning_rate double, max_depth int, "
            f"min_child_samples int, subsample double, colsample_bytree double, {unsupported_ddl}, "
            "rmse double, r2 double, spearman_correlation double, best_rmse_so_far double, "
            "is_best boolean",
        )


def compute_param_importance(history: DataFrame) -> DataFrame:
    """Estimate each hyperparameter's importance from its rank correlation with trial RMSE.

    ``importance`` is the squared rank correlation, normalized to sum to 1 across hyperparameters.
    It captures monotonic trends, but not an optimum in the middle of a range.
    """
    param_values = history.unpivot(
        ["trial", "rmse"], list(SEARCH_SPACE), "setting", "value"
    )
    correlations = checkpoint(
        compute_rank_correlation(param_values, ["setting"], "value", "rmse")
    )
    raw_importances = correlations.withColumn(
        "importance", F.zeroifnull("spearman_correlation") ** 2
    )
    return raw_importances.withColumn(
        "importance",
        F.try_divide("importance", grand_total(raw_importances, "importance")),
    )


def search(
    training_set: TrainingSet,
    n_trials: int = 30,
    *,
    trials_per_batch: int = 5,
    fold_key: str = "transaction_id",
    space: dict[str, ParamRange] = SEARCH_SPACE,
    seed: int = SEED,
) -> SearchResult:
    """Evaluate ``n_trials`` distinct configurations, sampling each batch around the best so far.

    Args:
        training_set: The training data.
        n_trials: Number of configurations to evaluate.
        trials_per_batch: Number of configurations sampled and evaluated together.
        fold_key: Column used to assign rows to folds.
        space: Search range of each hyperparameter.
        seed: Random seed for candidate sampling, fold assignment and fitting.
    """
    if n_trials < 1:
        raise ValueError("a search needs at least one trial")
    rng = random.Random(seed)
    trials: list[Trial] = []
    points: dict[Boosting, Point] = {}
    best, stride = None, 1
    while len(trials) < n_trials:
        batch = {
            Boosting(
                seed=seed, **{name: space[name].at(x) for name, x in point.items()}
            ): point
            for point in _sample_candidates(
                space, points.get(best), stride, trials_per_batch, rng
            )
        }
        new_candidates = [settings for settings in batch if settings not in points]
        if not new_candidates:
            raise ValueError(
                f"the search space does not offer {n_trials} different settings"
            )
        points |= batch
        trials += run_trials(
            training_set, new_candidates[: n_trials - len(trials)], fold_key, seed=seed
        )
        previous_best, best = (
            best,
            min(trials, key=lambda trial: trial.loss_with_cost).settings,
        )
        cost_increased = (
            previous_best is not None and best.n_passes > previous_best.n_passes
        )
        stride = min(2 * stride, _MAX_STRIDE) if cost_increased else 1
    return SearchResult(tuple(trials))


def _sample_candidates(
    space: dict[str, ParamRange],
    centre: Point | None,
    stride: int,
    n_points: int,
    rng: random.Random,
) -> list[Point]:
    """Sample a Latin hypercube around ``centre``, with one point per stratum in each dimension.

    Without a centre, cost-related parameters are sampled from the low end of their range and all
    others from their full range.
    """
    points: list[Point] = [{} for _ in range(n_points)]
    for name, param_range in space.items():
        step = stride * _COSTLY_STEP_SIZE if param_range.costly else _STEP_SIZE
        if centre is None:
            low, high = 0, step if param_range.costly else 1
        else:
            low = centre[name] - step
            high = centre[name] + step
        for stratum, point in enumerate(rng.sample(points, n_points)):
            position = low + (high - low) * (stratum + rng.random()) / n_points
            point[name] = min(max(position, 0), 1)
    return points
