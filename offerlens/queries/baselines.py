"""Queries for feature preparation and model-free baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.modeling import evaluation, features, gains
from offerlens.operators import ranking
from offerlens.plans.campaign import Campaign
from offerlens.sources.scratch import checkpoint


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Campaign.from_tables(spark, data_dir).training_table()


def _load_treated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Campaign.from_tables(spark, data_dir).training_table(controls=False)


def split_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label for the train and test sets, with a ``split`` column."""
    splits = features.split_frames(checkpoint(_table(spark, data_dir)))
    train, test = (df.withColumn("split", F.lit(split)) for split, df in splits.items())
    return train.unionByName(test)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve numerically encoded features, with the label and split."""
    return features.encode_features(_table(spark, data_dir))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to three deterministic folds, both per row and grouped by account."""
    return features.assign_folds(_table(spark, data_dir))


def feature_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's Spearman rank correlation with spend."""
    return features.feature_rank_correlation(_table(spark, data_dir))


def offer_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the per-offer mean spend baseline that a fitted model must outperform."""
    return evaluation.metrics_report(
        evaluation.predict_offer_means(_table(spark, data_dir))
    )


def random_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random score to each treated row."""
    score = gains.random_score().alias("random_score")
    return _load_treated_rows(spark, data_dir).select("transaction_id", "target", score)


def population_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each treated row's descending percentile rank under each targeting rule."""
    scores = checkpoint(
        _load_treated_rows(spark, data_dir).select("transaction_id", *gains.RULES)
    )
    rank_cols = {rule: f"pct_pop_{rule}" for rule in gains.RULES}
    return ranking.add_population_ranks(scores, rank_cols).drop(*gains.RULES)


def rule_gains_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gains curves for targeting by descending card limit, account age or discount."""
    return gains.rule_gains_curves(_load_treated_rows(spark, data_dir))


def approx_gains_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate card limit decile cutoffs for treated rows, with the spend captured."""
    treated = _load_treated_rows(spark, data_dir).select(
        "is_offer", "credit_card_limit", "target"
    )
    return gains.gains_deciles(checkpoint(treated), "credit_card_limit")
