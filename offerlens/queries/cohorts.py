"""Queries that build, label and compare the treated and control cohorts."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import cohorts
from offerlens.plans import data_job
from offerlens.plans.campaign import Campaign
from offerlens.reports import lift, quality, selection
from offerlens.schema import COHORT_COLUMNS
from offerlens.sources.scratch import make_scratch_path


def treated_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewed, non-overlapping receipts with at least a four-day gap to the next view."""
    return Campaign.from_tables(spark, data_dir).treated().select(*COHORT_COLUMNS)


def exposed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts exposed to an offer before day 5."""
    campaign = Campaign.from_tables(spark, data_dir)
    return cohorts.find_exposed_accounts(campaign.early_events, campaign.experiment)


def control_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events before day 5 for accounts with no offer exposure in that period."""
    return Campaign.from_tables(spark, data_dir).controls().select(*COHORT_COLUMNS)


def cohort_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the treated and control cohorts."""
    return Campaign.from_tables(spark, data_dir).cohort().select(*COHORT_COLUMNS)


def window_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort rows with a purchase in the four-day outcome window, and their total spend."""
    return Campaign.from_tables(spark, data_dir).labels()


def account_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known account with its hash bucket and train/test split (roughly 70/30)."""
    campaign = Campaign.from_tables(spark, data_dir)
    accounts = quality.flag_key_presence(
        campaign.events, "account_id", campaign.raw_profiles
    )
    buckets = accounts.select("account_id", cohorts.split_bucket().alias("bucket"))
    return cohorts.add_split(buckets, campaign.experiment)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows with customer and offer features, as a single plan with no writes."""
    return Campaign.from_tables(spark, data_dir).training_table().drop("split")


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lifecycle table, then write and return the training table built from it."""
    return data_job.process(
        Campaign.from_tables(spark, data_dir), make_scratch_path(spark, "processed")
    )


def training_table_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a training table with non-buyers labelled 0 and one control row per account."""
    return Campaign.from_tables(spark, data_dir).training_table_with_zeros()


def process_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table built from the three JSON exports."""
    return data_job.process_json_exports(
        spark, data_dir, make_scratch_path(spark, "processed")
    )


def resume_from_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lifecycle, resume from it in a second run and summarize the training table."""
    processed_folder = make_scratch_path(spark, "processed")
    data_job.store_lifecycle(Campaign.from_tables(spark, data_dir), processed_folder)
    restarted = Campaign.from_tables(spark, data_dir)
    return selection.summarize_splits(
        data_job.store_training_table(restarted, processed_folder)
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipts and accounts remaining after each filter for treated training rows."""
    campaign = Campaign.from_tables(spark, data_dir)
    return selection.compute_cohort_attrition(
        campaign.events, campaign.gaps(), campaign.hot_accounts, campaign.experiment
    )


def cohort_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariate balance between the treated and control training rows."""
    return selection.compute_cohort_balance(
        Campaign.from_tables(spark, data_dir).training_table()
    )


def outcome_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort sizes and mean spend for outcome windows of one to seven days."""
    campaign = Campaign.from_tables(spark, data_dir)
    return selection.compute_outcome_window_sensitivity(
        campaign.events, campaign.gaps(), campaign.hot_accounts
    )


def offer_spend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's mean spend lift over the control accounts, with its standard error."""
    return lift.compute_offer_spend_lift(training_table_with_zeros(spark, data_dir))


def bootstrap_spend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer type's spend lift over controls, with a bootstrap confidence interval."""
    return lift.bootstrap_spend_lift(training_table_with_zeros(spark, data_dir))


def rake_control_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that balance the control accounts against the treated cohort."""
    return lift.rake_control_weights(training_table_with_zeros(spark, data_dir))
