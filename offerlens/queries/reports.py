"""Reports on data quality, exposure and funnels."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans import report_pack
from offerlens.plans.campaign import Campaign
from offerlens.reports import exposure, funnels, quality
from offerlens.sources.scratch import make_scratch_path


def campaign_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 14 standard reports and return their row counts."""
    campaign = Campaign.from_tables(spark, data_dir)
    return report_pack.store_reports(campaign, make_scratch_path(spark, "reports"))


def sorted_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with row numbers ordered by offer type and channels."""
    return quality.sorted_catalog(Campaign.from_tables(spark, data_dir).raw_offers)


def registration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration date range, used to validate the as-of date for account age."""
    return quality.registration_range(
        Campaign.from_tables(spark, data_dir).raw_profiles
    )


def age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by raw age, which reveals the unknown-age sentinel."""
    return quality.count_accounts_by(
        Campaign.from_tables(spark, data_dir).raw_profiles, "age"
    )


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by recorded gender."""
    return quality.count_accounts_by(
        Campaign.from_tables(spark, data_dir).raw_profiles, "gender"
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by combination of sentinel age, null card limit and null gender."""
    campaign = Campaign.from_tables(spark, data_dir)
    return quality.missing_patterns(campaign.raw_profiles, campaign.experiment)


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's event count and first and last event times."""
    return quality.account_activity(Campaign.from_tables(spark, data_dir).events)


def offer_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offer ID coverage between the event log and the catalog."""
    campaign = Campaign.from_tables(spark, data_dir)
    return quality.offer_key_coverage(campaign.events, campaign.raw_offers)


def account_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare account ID coverage between the event log and the profiles."""
    campaign = Campaign.from_tables(spark, data_dir)
    return quality.account_key_coverage(campaign.events, campaign.raw_profiles)


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events, which inflate counts and spend."""
    return quality.find_duplicate_events(Campaign.from_tables(spark, data_dir).events)


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentile purchase amounts to detect outliers."""
    return quality.estimate_purchase_quantiles(
        Campaign.from_tables(spark, data_dir).events
    )


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find views and completions with no matching receipt."""
    campaign = Campaign.from_tables(spark, data_dir)
    return quality.find_orphan_events(campaign.events, campaign.matches)


def match_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched events by event type."""
    campaign = Campaign.from_tables(spark, data_dir)
    return quality.match_loss(campaign.events, campaign.matches)


def offers_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by number of offers received."""
    return exposure.offers_per_account(Campaign.from_tables(spark, data_dir).events)


def approx_offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts that received, viewed and completed each offer."""
    return exposure.estimate_offer_reach(Campaign.from_tables(spark, data_dir).events)


def expiry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log with an expiry event added for every received offer."""
    campaign = Campaign.from_tables(spark, data_dir)
    return exposure.expiry_events(campaign.events, campaign.catalog)


def account_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts and expiries per account and day, including days with no events."""
    campaign = Campaign.from_tables(spark, data_dir)
    return exposure.build_account_day_grid(
        campaign.events, campaign.catalog, campaign.raw_profiles, campaign.experiment
    )


def active_offers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active offers per account and day, including days with no events."""
    return exposure.add_open_offers(account_day_grid(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by their peak daily number of active offers."""
    campaign = Campaign.from_tables(spark, data_dir)
    return exposure.peak_concurrency(
        campaign.events, campaign.catalog, campaign.raw_profiles
    )


def overlap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts by number of overlapping offers."""
    return exposure.overlap_distribution(
        Campaign.from_tables(spark, data_dir).lifecycle
    )


def isolated_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts that overlap no other offer for the same account."""
    return exposure.filter_isolated_offers(
        Campaign.from_tables(spark, data_dir).lifecycle
    )


def gap_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count isolated offers by the gap to the next view, to help choose the spend window."""
    return exposure.gap_survival(Campaign.from_tables(spark, data_dir).gaps())


def lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipts that were viewed, completed, both or neither."""
    return funnels.lifecycle_funnel(Campaign.from_tables(spark, data_dir).matches)


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offer view and completion rates by channel."""
    campaign = Campaign.from_tables(spark, data_dir)
    return funnels.compute_channel_funnel(campaign.matches, campaign.offers)


def segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel by offer type, gender and age band, with all cube subtotals."""
    campaign = Campaign.from_tables(spark, data_dir)
    return funnels.compute_segment_funnel(
        campaign.matches, campaign.catalog, campaign.profiles
    )


def offer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each offer's reach, views, completions, response times and rewards paid."""
    campaign = Campaign.from_tables(spark, data_dir)
    return funnels.compute_offer_performance(
        campaign.matches, campaign.events, campaign.offers
    )


def completion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each completed offer met its minimum spend and paid the correct reward."""
    campaign = Campaign.from_tables(spark, data_dir)
    return funnels.completion_audit(
        campaign.matches, campaign.events, campaign.catalog, campaign.hot_accounts
    )


def completion_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier time-to-completion curves per offer, accounting for right-censoring."""
    campaign = Campaign.from_tables(spark, data_dir)
    return funnels.compute_completion_survival(campaign.matches, campaign.experiment)
