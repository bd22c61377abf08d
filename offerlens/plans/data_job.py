"""Batch job that builds and writes the lifecycle and training tables from raw campaign data.

Writes ``quarantine``, ``lifecycle`` and ``unified`` (the training table) to the processed folder,
overwriting the output of any previous run. To resume a run that stopped after writing the
lifecycle, call only :func:`store_training_table`.
"""

from pyspark.sql import DataFrame, SparkSession

from offerlens.experiment import Experiment
from offerlens.operators.cleaning import has_account_and_time
from offerlens.plans.campaign import Campaign
from offerlens.plans.ingest import QUARANTINE_DIR, ingest_campaign
from offerlens.sources import filesystem
from offerlens.sources.stages import read_stage, write_stage, write_stages

LIFECYCLE_TABLE = "lifecycle"
UNIFIED_TABLE = "unified"
INCOMPLETE_EVENTS_TABLE = f"{QUARANTINE_DIR}/unplaced_events"


def store_lifecycle(campaign: Campaign, processed_folder: str) -> DataFrame:
    """Write the lifecycle table and quarantine events missing an account ID or event time."""
    lifecycle = campaign.lifecycle
    incomplete = campaign.events.where(~has_account_and_time())
    tables = {
        LIFECYCLE_TABLE: lambda: lifecycle,
        INCOMPLETE_EVENTS_TABLE: lambda: incomplete,
    }
    return write_stages(lifecycle.sparkSession, tables, processed_folder)[
        LIFECYCLE_TABLE
    ]


def store_training_table(campaign: Campaign, processed_folder: str) -> DataFrame:
    """Write the training table from the persisted lifecycle without rerunning event matching.

    Raises:
        FileNotFoundError: The lifecycle is missing or incomplete.
    """
    spark = campaign.log.sparkSession
    campaign.lifecycle = read_stage(
        spark, filesystem.join(processed_folder, LIFECYCLE_TABLE)
    )
    return write_stage(
        campaign.training_table(), filesystem.join(processed_folder, UNIFIED_TABLE)
    )


def process(campaign: Campaign, processed_folder: str) -> DataFrame:
    """Write the lifecycle and training tables, and return the persisted training table."""
    store_lifecycle(campaign, processed_folder)
    return store_training_table(campaign, processed_folder)


def process_json_exports(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    experiment: Experiment = Experiment(),
) -> DataFrame:
    """Run the job end to end on the three JSON exports. Rejected lines never fail the job."""
    campaign = ingest_campaign(spark, raw_folder, processed_folder, experiment)
    return process(campaign, processed_folder)
