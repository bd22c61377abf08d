"""Batch job that computes per-wave experiment outcomes from the recorded random assignments."""

from pyspark.sql import DataFrame

from offerlens.operators import waves
from offerlens.plans.campaign import Campaign
from offerlens.plans.ingest import QUARANTINE_DIR
from offerlens.sources.scratch import Workspace
from offerlens.sources.stages import write_stages

OUTCOMES_TABLE = "wave_outcomes"
REJECTED_ASSIGNMENTS_TABLE = f"{QUARANTINE_DIR}/assignments"


def store_wave_outcomes(
    campaign: Campaign, assignments: DataFrame, output_dir: str
) -> DataFrame:
    """Write each account's arm and spend per wave, and quarantine invalid assignments.

    Both tables overwrite the output of any previous run.
    """
    spark = assignments.sparkSession
    with Workspace(spark, "arms") as workspace:
        arms = workspace.store(waves.resolve_arms(assignments))
        tables = {
            OUTCOMES_TABLE: lambda: waves.wave_outcomes(
                arms, campaign.events, campaign.hot_accounts, campaign.experiment
            ),
            REJECTED_ASSIGNMENTS_TABLE: lambda: waves.find_rejected_assignments(
                assignments, arms
            ),
        }
        return write_stages(spark, tables, output_dir)[OUTCOMES_TABLE]
