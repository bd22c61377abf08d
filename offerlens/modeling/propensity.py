"""Propensity models for offer completion and purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import SEED
from offerlens.modeling.learners import forest_classifier, forest_regressor
from offerlens.modeling.model import TrainingSet
from offerlens.schema import FEATURES, TIME, TRAIN
from offerlens.sources.scratch import store


def completion_propensity(receipts_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Predict the probability of completion (and reward payout) per completable offer received.

    ``receipts_df`` is the offer lifecycle table with feature and split columns. Only information
    available at send time is used.
    """
    completable_df = store(
        receipts_df.where(F.col("min_value") > 0)
        .withColumns(
            {TIME: F.col("received_at"), "completed": F.col("completed_at").isNotNull()}
        )
        .select("transaction_id", "account_id", "split", "completed", *FEATURES),
        "receipts",
    )
    training_set = TrainingSet.prepare(
        completable_df.where(F.col("split") == TRAIN), FEATURES, "completed"
    )
    scored_df = training_set.fit(forest_classifier(seed)).score(
        completable_df, "probability"
    )
    return scored_df.select("transaction_id", "split", "completed", "probability")


def expected_spend(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Predict expected spend with a hurdle model: purchase probability times conditional spend.

    ``df`` must be the training table that includes non-buyers.
    """
    cohort_df = store(df.withColumn("purchased", F.col("n_purchases") > 0), "cohort")
    train_df = cohort_df.where(F.col("split") == TRAIN)
    purchase_model = TrainingSet.prepare(train_df, FEATURES, "purchased").fit(
        forest_classifier(seed)
    )
    spend_model = TrainingSet.prepare(train_df.where("purchased"), FEATURES).fit(
        forest_regressor(seed)
    )
    scored_df = spend_model.score(
        purchase_model.score(cohort_df, "purchase_probability"), "spend_if_purchase"
    )
    return scored_df.select(
        "transaction_id",
        "split",
        "target",
        "purchased",
        "purchase_probability",
        "spend_if_purchase",
        (F.col("purchase_probability") * F.col("spend_if_purchase")).alias(
            "expected_spend"
        ),
    )
