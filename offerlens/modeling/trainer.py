"""Training and evaluation of the spend model from a stored training table."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.modeling import evaluation
from offerlens.modeling.features import filter_labelled
from offerlens.modeling.learners import Boosting
from offerlens.modeling.model import Model, TrainingSet
from offerlens.schema import FEATURES, TRAIN
from offerlens.sources.stages import read_stage


class SpendTrainer:
    """Fits a gradient-boosted spend model on a stored training table and keeps the latest model.

    Accepts any table with a ``split`` column, and any of its columns as ``features`` and
    ``target``. ``categorical_features`` lists the unordered features, such as integer codes,
    and defaults to the string features.

    Raises:
        FileNotFoundError: The table is missing or incomplete.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        features: Sequence[str] = FEATURES,
        settings: Boosting = Boosting(),
        target: str = "target",
        categorical_features: Sequence[str] | None = None,
    ) -> None:
        self.table = read_stage(spark, table_path).withColumn("target", F.col(target))
        self.features = tuple(features)
        self.categorical_features = categorical_features
        self.settings = settings
        self._model: Model | None = None

    @cached_property
    def training_set(self) -> TrainingSet:
        """The labelled rows of the train split. Test rows are never used for fitting."""
        id_cols = [
            name
            for name in ("transaction_id", "account_id")
            if name in self.table.columns
        ]
        train_df = filter_labelled(self.table, TRAIN)
        return TrainingSet.prepare(
            train_df, self.features, "target", id_cols, self.categorical_features
        )

    @property
    def model(self) -> Model:
        """The fitted model."""
        if self._model is None:
            raise ValueError("there is no model yet: call fit() first")
        return self._model

    def fit(self, **overrides: float) -> Model:
        """Fit a model with the trainer's hyperparameters, applying any ``overrides``."""
        self._model = self.training_set.boost(self.settings.override(overrides))
        return self._model

    def predictions(self) -> DataFrame:
        """Return the full table with a prediction for each row."""
        return self.model.score(self.table)

    def evaluate(self) -> DataFrame:
        """Compute the error, explained variance and rank correlation on both splits."""
        return evaluation.metrics_report(self.predictions())
