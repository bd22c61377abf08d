"""Batch job that writes the standard data quality and campaign reports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.plans.campaign import Campaign
from offerlens.reports import exposure, funnels, quality
from offerlens.sources import scratch
from offerlens.sources.stages import write_stages


def store_reports(campaign: Campaign, output_dir: str) -> DataFrame:
    """Write each report under its name in ``output_dir`` and return the row count per report.

    The lifecycle is materialized once so that all reports use the same matching results.
    """
    campaign.lifecycle = lifecycle = scratch.store(campaign.lifecycle, "lifecycle")
    offers = campaign.raw_offers
    profiles = campaign.raw_profiles
    events = campaign.events
    reports = {
        "gap_survival": lambda: exposure.gap_survival(campaign.gaps()),
        "peak_concurrency": lambda: exposure.peak_concurrency(
            events, campaign.catalog, profiles
        ),
        "sorted_catalog": lambda: quality.sorted_catalog(offers),
        "registration_range": lambda: quality.registration_range(profiles),
        "age_counts": lambda: quality.count_accounts_by(profiles, "age"),
        "missing_patterns": lambda: quality.missing_patterns(
            profiles, campaign.experiment
        ),
        "gender_counts": lambda: quality.count_accounts_by(profiles, "gender"),
        "account_activity": lambda: quality.account_activity(events),
        "offer_key_coverage": lambda: quality.offer_key_coverage(events, offers),
        "account_key_coverage": lambda: quality.account_key_coverage(events, profiles),
        "offers_per_account": lambda: exposure.offers_per_account(events),
        "match_loss": lambda: quality.match_loss(events, lifecycle),
        "lifecycle_funnel": lambda: funnels.lifecycle_funnel(lifecycle),
        "overlap_distribution": lambda: exposure.overlap_distribution(lifecycle),
    }
    row_counts = [
        report_df.select(F.lit(name).alias("report"), F.count("*").alias("n_rows"))
        for name, report_df in write_stages(
            lifecycle.sparkSession, reports, output_dir
        ).items()
    ]
    return reduce(DataFrame.unionByName, row_counts)
