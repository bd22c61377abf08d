"""Queries for model training, tuning, evaluation, explanation and scoring.

Each query fits the models that it needs. To reuse a fitted model across analyses, use a
:class:`~offerlens.modeling.trainer.SpendTrainer` or run the full study.
"""

from pyspark.sql import DataFrame, SparkSession

from offerlens.modeling import (
    evaluation,
    explain,
    gains,
    propensity,
    targeting,
    tuning,
    uplift,
)
from offerlens.modeling.features import filter_labelled
from offerlens.modeling.learners import TUNED_SETTINGS, Boosting
from offerlens.modeling.trainer import SpendTrainer
from offerlens.plans import study
from offerlens.plans.campaign import Campaign
from offerlens.reports import lift
from offerlens.schema import CUSTOMER_FEATURES, FEATURES, TRAIN
from offerlens.session import run_concurrently
from offerlens.sources.scratch import make_scratch_path
from offerlens.sources.stages import write_stage

REWARD_BUDGET_PER_ACCOUNT = 2

_PREDICTION_COLUMNS = ("transaction_id", "split", "target", "prediction")


def _store_training_table(spark: SparkSession, data_dir: str) -> str:
    path = make_scratch_path(spark, "unified")
    write_stage(Campaign.from_tables(spark, data_dir).training_table(), path)
    return path


def fit_trainer(spark: SparkSession, data_dir: str, **options) -> SpendTrainer:
    """Create a trainer with the given options and fit it on the data in ``data_dir``."""
    trainer = SpendTrainer(spark, _store_training_table(spark, data_dir), **options)
    trainer.fit()
    return trainer


def fit_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on offer and customer features and return predictions for both splits."""
    return fit_trainer(spark, data_dir).predictions().select(*_PREDICTION_COLUMNS)


def fit_customer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model on customer features only and return its predictions."""
    trainer = fit_trainer(spark, data_dir, features=CUSTOMER_FEATURES)
    return trainer.predictions().select(*_PREDICTION_COLUMNS)


def fit_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and predict with the tuned hyperparameters, warning about any unsupported by Spark."""
    settings = Boosting().override(TUNED_SETTINGS, strict=False)
    trainer = fit_trainer(spark, data_dir, settings=settings)
    return trainer.predictions().select(*_PREDICTION_COLUMNS)


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend model's error, explained variance and rank correlation on both splits."""
    return fit_trainer(spark, data_dir).evaluate()


def error_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the spend model's error across genders. Gender is not a model feature."""
    return evaluation.error_by(fit_trainer(spark, data_dir).predictions(), "gender")


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test error by number of trees to show where overfitting starts."""
    trainer = fit_trainer(spark, data_dir)
    return evaluation.boosting_curve(trainer.model, trainer.table)


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of actual and predicted spend for each split."""
    return evaluation.prediction_histogram(fit_spend_model(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the spend model's residuals on the test split."""
    return evaluation.residual_histogram(fit_spend_model(spark, data_dir))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the spend model on the train split and return metrics for all three folds."""
    return tuning.cross_validate(
        SpendTrainer(spark, _store_training_table(spark, data_dir)).training_set
    )


def search_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 30 cross-validated hyperparameter trials and return them with the running best."""
    trainer = SpendTrainer(spark, _store_training_table(spark, data_dir))
    return tuning.search(trainer.training_set).history(spark)


def modeling_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study and return the metrics of both baselines and the tuned model."""
    results = study.run_study(
        spark, _store_training_table(spark, data_dir), make_scratch_path(spark, "study")
    )
    return results["metrics"]


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values for each spend prediction on the train split."""
    trainer = fit_trainer(spark, data_dir)
    return explain.shapley_values(trainer.model, filter_labelled(trainer.table, TRAIN))


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the spend model's features by Shapley importance."""
    return explain.shapley_summary(shapley_values(spark, data_dir))


def shapley_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each numeric feature's Shapley contribution varies with the feature value."""
    return explain.shapley_dependence(shapley_values(spark, data_dir))


def score_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every treated receipt with the spend model and the customer-only model."""
    path = _store_training_table(spark, data_dir)
    trainers = [
        SpendTrainer(spark, path, features)
        for features in (FEATURES, CUSTOMER_FEATURES)
    ]
    model, customer_model = run_concurrently(spark, SpendTrainer.fit, trainers)
    return gains.score_offers(trainers[0].table, model, customer_model)


def gains_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative spend gains for treated receipts ranked randomly or by either model."""
    return gains.model_gains_curves(score_offers(spark, data_dir))


def best_offer_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each customer's best offer by predicted spend and compare it with no offer."""
    campaign = Campaign.from_tables(spark, data_dir)
    model = fit_trainer(spark, data_dir).model
    return targeting.best_offers(campaign.profiles, campaign.offers, model)


def completion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each offer's completion probability at send time."""
    campaign = Campaign.from_tables(spark, data_dir)
    return propensity.completion_propensity(campaign.with_features(campaign.matches))


def expected_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict spend as purchase probability times conditional spend, including for non-buyers."""
    campaign = Campaign.from_tables(spark, data_dir)
    return propensity.expected_spend(campaign.training_table_with_zeros())


def _build_first_wave(campaign: Campaign) -> DataFrame:
    events = campaign.events
    profiles = campaign.profiles
    return uplift.first_wave(events, profiles, campaign.catalog, campaign.experiment)


def first_wave_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offer's spend lift in the first wave, with its standard error."""
    return lift.compute_offer_spend_lift(
        _build_first_wave(Campaign.from_tables(spark, data_dir))
    )


def causal_uplift_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental spend among each targeting policy's top-ranked customers."""
    campaign = Campaign.from_tables(spark, data_dir)
    first_wave = _build_first_wave(campaign)
    return targeting.policy_uplift_curves(
        first_wave, campaign.offers, uplift.UpliftModel.fit(first_wave)
    )


def budgeted_offer_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate at most one offer per customer to maximize uplift within the reward budget."""
    campaign = Campaign.from_tables(spark, data_dir)
    model = uplift.UpliftModel.fit(_build_first_wave(campaign))
    budget = REWARD_BUDGET_PER_ACCOUNT * campaign.profiles.count()
    return targeting.allocate_offers(campaign.profiles, campaign.offers, model, budget)
