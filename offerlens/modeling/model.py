"""Feature encoding, training and scoring for tree-based models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.modeling.features import MISSING_LEVEL
from offerlens.modeling.learners import Boosting
from offerlens.sources.scratch import checkpoint

FEATURES_COL = "features"
LABEL_COL = "label"
FIT_PARTITIONS_SETTING = "spark.offerlens.fitPartitions"

# Spark trees do not accept nulls. A sentinel below all real values lets a split isolate them.
_MISSING_SENTINEL = -1e30
_INPUT_PREFIX = "_input_"
_LEVEL_PREFIX = "_level_"
_PARTITION_KEY_COL = "_place"
_PREDICTION_COL = "_prediction"
_PROBABILITY_COL = "_probability"
_BINS = 64


@dataclass(frozen=True)
class Model:
    """A fitted encoding and prediction pipeline that scores batch or streaming DataFrames."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> "Model":
        """Load a saved model."""
        return cls(PipelineModel.load(str(path)))

    def save(self, path: str, *, overwrite: bool = False) -> None:
        """Save the model. Fails if the path already exists, unless ``overwrite`` is set."""
        writer = self.pipeline.write()
        (writer.overwrite() if overwrite else writer).save(str(path))

    @property
    def features(self) -> list[str]:
        """Input column names, in feature vector order."""
        return [
            name.removeprefix(_INPUT_PREFIX)
            for name in self.pipeline.stages[-2].getInputCols()
        ]

    @property
    def trees(self) -> Transformer:
        """The fitted tree model, which is the final pipeline stage."""
        return self.pipeline.stages[-1]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column."""
        encoder = PipelineModel(self.pipeline.stages[:-1])
        return encoder.transform(df).select(*df.columns, FEATURES_COL)

    def predict(
        self, encoded_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add predictions to encoded rows. Classifiers output the positive-class probability."""
        is_classifier = self.trees.hasParam("probabilityCol")
        prediction = (
            vector_to_array(_PROBABILITY_COL)[1]
            if is_classifier
            else F.col(_PREDICTION_COL)
        )
        return self.trees.transform(encoded_df).select(
            *encoded_df.columns, prediction.alias(output_col)
        )

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Encode features and add predictions. Handles missing values and unseen categories."""
        return self.predict(self.encode(df), output_col).drop(FEATURES_COL)


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is encoded once and reused across fits.

    Spark's sampling depends on partitioning and row order, so rows are partitioned and sorted by a
    content hash. This makes a fit independent of the input order and file layout. The partition
    count is ``spark.offerlens.fitPartitions``, defaulting to one per core in the session.
    """

    encoder: PipelineModel
    rows: DataFrame

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str = "target",
        ids: Sequence[str] = ("transaction_id", "account_id"),
        categorical_cols: Sequence[str] | None = None,
    ) -> "TrainingSet":
        """Encode training data, keeping the ``ids`` columns. Boolean labels become binary classes.

        Features in ``categorical_cols`` are treated as nominal regardless of type, with null as a
        separate level. By default, string features are categorical and nulls are filled with the
        level "None".

        Raises:
            ValueError: ``df`` is empty, or a categorical column is not in ``features``.
        """
        if unknown_cols := set(categorical_cols or ()) - set(features):
            raise ValueError(
                f"these categories are not among the features: {sorted(unknown_cols)}"
            )
        if df.isEmpty():
            raise ValueError(f"there are no rows to learn {label} from")
        dtypes = dict(df.dtypes)
        if categorical_cols is None:
            string_cols = (name for name in features if dtypes[name] == "string")
            level_exprs = {
                name: f"coalesce(`{name}`, '{MISSING_LEVEL}')" for name in string_cols
            }
        else:
            level_exprs = {
                name: f"coalesce('=' || string(`{name}`), 'null')"
                for name in categorical_cols
            }
        encoder = _build_feature_pipeline(features, level_exprs).fit(df)
        binary_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        metadata = binary_metadata if dtypes[label] == "boolean" else {}
        # Exclude categorical features so that renaming a level does not change the partitioning.
        partition_key = F.xxhash64(
            *ids,
            label,
            *(_INPUT_PREFIX + name for name in features if name not in level_exprs),
        )
        encoded_df = encoder.transform(df).select(
            *ids,
            FEATURES_COL,
            F.col(label).cast("double").alias(LABEL_COL, metadata=metadata),
            partition_key.alias(_PARTITION_KEY_COL),
        )
        return cls(encoder, _repartition_for_fit(encoded_df, n_fits=1))

    def shared_by(self, n_fits: int) -> "TrainingSet":
        """Repartition for concurrent fits, dividing the partition count by ``n_fits`` (minimum 2)."""
        return replace(self, rows=_repartition_for_fit(self.rows, n_fits))

    def where(self, condition: Column) -> "TrainingSet":
        """Filter the rows, keeping the fitted encoder."""
        return replace(self, rows=self.rows.where(condition))

    def fit(self, estimator: Estimator) -> Model:
        """Fit a Spark ML tree estimator."""
        indexers = [
            stage
            for stage in self.encoder.stages
            if isinstance(stage, StringIndexerModel)
        ]
        max_bins = max([_BINS, *(len(indexer.labels) + 1 for indexer in indexers)])
        overrides = {
            "maxBins": max_bins,
            "predictionCol": _PREDICTION_COL,
            "probabilityCol": _PROBABILITY_COL,
        }
        params = {
            param: overrides[param.name]
            for param in estimator.params
            if param.name in overrides
        }
        return Model(
            PipelineModel([*self.encoder.stages, estimator.fit(self.rows, params)])
        )

    def boost(self, settings: Boosting) -> Model:
        """Fit gradient-boosted trees."""
        return self.fit(settings.estimator())


def _build_feature_pipeline(
    features: Sequence[str], level_exprs: Mapping[str, str]
) -> Pipeline:
    """Build a pipeline that imputes, indexes and assembles the features.

    ``level_exprs`` maps each categorical feature to the SQL expression for its level.
    """
    select_exprs = [
        (
            f"{level_exprs[name]} AS `{_LEVEL_PREFIX}{name}`"
            if name in level_exprs
            else f"coalesce(nanvl(double(`{name}`), NULL), {_MISSING_SENTINEL}) AS `{_INPUT_PREFIX}{name}`"
        )
        for name in features
    ]
    indexers = [
        StringIndexer(
            inputCol=_LEVEL_PREFIX + name,
            outputCol=_INPUT_PREFIX + name,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        )
        for name in level_exprs
    ]
    imputer = SQLTransformer(
        statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=[_INPUT_PREFIX + name for name in features], outputCol=FEATURES_COL
    )
    return Pipeline(stages=[imputer, *indexers, assembler])


def _repartition_for_fit(df: DataFrame, n_fits: int) -> DataFrame:
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    total_partitions = int(spark.conf.get(FIT_PARTITIONS_SETTING, str(n_cores)))
    n_partitions = max(total_partitions // n_fits, 2)
    return checkpoint(
        df.repartition(n_partitions, _PARTITION_KEY_COL).sortWithinPartitions(
            _PARTITION_KEY_COL, FEATURES_COL
        )
    )
