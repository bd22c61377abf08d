"""Feature preparation, train/test splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import SEED
from offerlens.functions.draws import random_index
from offerlens.functions.shaping import constant_rows
from offerlens.operators.ranking import compute_rank_correlation
from offerlens.operators.skew import join_dimension
from offerlens.operators.windows import number_rows
from offerlens.schema import FEATURES, NUMERIC_FEATURES, SPLITS, TRAIN
from offerlens.sources.scratch import checkpoint

MISSING_LEVEL = "None"
N_FOLDS = 3


def filter_labelled(df: DataFrame, split: str | None = None) -> DataFrame:
    """Return rows with a non-null target, optionally restricted to one split."""
    labelled_df = df.where(F.col("target").isNotNull())
    return labelled_df if split is None else labelled_df.where(F.col("split") == split)


def split_frames(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, DataFrame]:
    """Return one DataFrame per split with the transaction id, features and target."""
    columns = ["transaction_id", *features, "target"]
    return {
        split: df.where(F.col("split") == split).select(*columns) for split in SPLITS
    }


def fold_index(key: str, n_folds: int = N_FOLDS, seed: int = SEED) -> Column:
    """Assign a deterministic pseudo-random fold to each value of ``key``.

    Using ``transaction_id`` assigns rows independently. Using ``account_id`` keeps each account in
    one fold, so its repeated control rows cannot leak into the held-out fold.
    """
    return random_index(f"fold by {key}", seed, n_folds, key)


def assign_folds(df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Assign row-level and account-level folds to the labelled training rows."""
    return filter_labelled(df, TRAIN).select(
        "transaction_id",
        "account_id",
        fold_index("transaction_id", n_folds, seed).alias("fold"),
        fold_index("account_id", n_folds, seed).alias("account_fold"),
    )


def encode_features(df: DataFrame) -> DataFrame:
    """Encode features numerically for any estimator. Offer types are indexed in sorted order."""
    features_df = checkpoint(
        df.select(
            "transaction_id",
            "split",
            "target",
            F.coalesce("offer_type", F.lit(MISSING_LEVEL)).alias("offer_type"),
            *(F.col(feature).cast("double") for feature in NUMERIC_FEATURES),
        )
    )
    offer_types_df = number_rows(
        features_df.select("offer_type").distinct(), ["offer_type"], "position"
    )
    offer_type_code = (F.col("position") - 1).cast("int").alias("offer_type_code")
    return join_dimension(features_df, offer_types_df, ["offer_type"]).select(
        "transaction_id",
        "split",
        "target",
        "offer_type",
        offer_type_code,
        *NUMERIC_FEATURES,
    )


def feature_rank_correlation(df: DataFrame) -> DataFrame:
    """Compute each numeric feature's Spearman correlation with spend on non-null training rows."""
    train_df = checkpoint(
        filter_labelled(df, TRAIN).select("transaction_id", "target", *NUMERIC_FEATURES)
    )
    unpivoted_df = train_df.unpivot(
        ["transaction_id", "target"], list(NUMERIC_FEATURES), "feature", "value"
    )
    feature_names_df = constant_rows(
        df.sparkSession, ({"feature": name} for name in NUMERIC_FEATURES)
    )
    correlations_df = compute_rank_correlation(
        unpivoted_df, ["feature"], "value", "target"
    )
    return feature_names_df.join(correlations_df, "feature", "left").fillna(
        0, ["n_rows"]
    )
