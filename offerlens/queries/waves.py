"""Queries for the randomized waves: outcomes, delivery audit and model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.modeling import targeting
from offerlens.modeling.trainer import SpendTrainer
from offerlens.modeling.uplift import UpliftModel
from offerlens.operators import waves
from offerlens.plans.campaign import Campaign
from offerlens.plans.wave_job import store_wave_outcomes
from offerlens.reports.waves import audit_delivery, compute_payback_curves
from offerlens.schema import CUSTOMER_FEATURES
from offerlens.sources.scratch import make_scratch_path, store
from offerlens.sources.stages import write_stage
from offerlens.sources.tables import CAMPAIGN_BUDGETS, WAVE_ASSIGNMENTS


def wave_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each account's arm and pre- and post-send spend for every wave."""
    assignments = WAVE_ASSIGNMENTS.read(spark, data_dir)
    campaign = Campaign.from_tables(spark, data_dir)
    return store_wave_outcomes(campaign, assignments, make_scratch_path(spark, "waves"))


def wave_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each wave for delivery compliance and pre-treatment balance between arms."""
    assignments = WAVE_ASSIGNMENTS.read(spark, data_dir)
    campaign = Campaign.from_tables(spark, data_dir)
    events = campaign.events
    hot_keys = campaign.hot_accounts
    arms = store(waves.resolve_arms(assignments), "arms")
    outcomes = waves.wave_outcomes(arms, events, hot_keys, campaign.experiment)
    return audit_delivery(assignments, arms, outcomes, events, hot_keys)


def offer_payback_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's incremental spend and rewards by day since send."""
    campaign = Campaign.from_tables(spark, data_dir)
    arms = store(waves.resolve_arms(WAVE_ASSIGNMENTS.read(spark, data_dir)), "arms")
    return compute_payback_curves(arms, campaign.events, campaign.experiment)


def _fit_wave_uplift_model(
    spark: SparkSession, data_dir: str, campaign: Campaign
) -> UpliftModel:
    outcomes = wave_outcomes(spark, data_dir).withColumnRenamed("spend", "target")
    return UpliftModel.fit(store(campaign.with_features(outcomes), "described-waves"))


def fit_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an uplift model, then predict spend uplift per customer and offer."""
    campaign = Campaign.from_tables(spark, data_dir)
    path = make_scratch_path(spark, "uplift-model")
    model = _fit_wave_uplift_model(spark, data_dir, campaign)
    model.save(path)
    return targeting.offer_uplifts(campaign.profiles, campaign.offers, model)


def campaign_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate offers to maximize incremental spend within each planned campaign's budget."""
    campaign = Campaign.from_tables(spark, data_dir)
    total_budget = F.col("budget_per_account") * campaign.profiles.count()
    budgets = CAMPAIGN_BUDGETS.read(spark, data_dir).select(
        "campaign_id", total_budget.alias("budget")
    )
    model = _fit_wave_uplift_model(spark, data_dir, campaign)
    return targeting.allocate_campaigns(
        campaign.profiles, campaign.offers, model, budgets
    )


def fit_named_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on wave outcomes, with offer and wave as categorical features."""
    profiles = Campaign.from_tables(spark, data_dir).profiles
    path = make_scratch_path(spark, "table")
    write_stage(
        wave_outcomes(spark, data_dir).join(profiles, "account_id", "left"), path
    )
    trainer = SpendTrainer(
        spark,
        path,
        features=(*CUSTOMER_FEATURES, "prior_spend", "offer_id", "wave"),
        target="spend",
        categorical_features=("offer_id", "wave"),
    )
    trainer.fit()
    return trainer.predictions().select(
        "account_id", "wave", "split", "spend", "prediction"
    )
