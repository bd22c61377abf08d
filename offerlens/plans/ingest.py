"""Ingest raw JSON exports into typed tables and quarantine invalid records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offerlens.experiment import Experiment
from offerlens.plans.campaign import Campaign
from offerlens.session import run_concurrently
from offerlens.sources import filesystem, json_files, json_lines, scratch, tables
from offerlens.sources.stages import write_stage

QUARANTINE_DIR = "quarantine"


@dataclass(frozen=True)
class Export:
    """Ingestion spec for one export, supplied as either a table of raw lines or JSON files."""

    name: str
    line_table: tables.Table
    file_pattern: str
    read_files: Callable[[SparkSession, str], DataFrame]
    parse: Callable[[DataFrame], DataFrame]
    accepted: Callable[[DataFrame], DataFrame]

    def lines(self, spark: SparkSession, raw_folder: str) -> DataFrame:
        """Read the export's numbered lines from its line table, falling back to JSON files."""
        if self.line_table.exists(spark, raw_folder):
            return self.line_table.read(spark, raw_folder)
        pattern = filesystem.join(raw_folder, self.file_pattern)
        if not filesystem.glob_paths(spark, pattern):
            raise FileNotFoundError(
                f"found no {self.line_table.path(raw_folder)} and no {pattern}"
            )
        return self.read_files(spark, pattern)

    def ingest(
        self, spark: SparkSession, raw_folder: str, processed_folder: str
    ) -> DataFrame:
        """Parse the export once, quarantine rejected lines and return the valid typed records."""
        parsed = scratch.store(self.parse(self.lines(spark, raw_folder)), self.name)
        quarantine_path = filesystem.join(processed_folder, QUARANTINE_DIR, self.name)
        write_stage(json_lines.get_rejected_lines(parsed), quarantine_path)
        return self.accepted(parsed)


OFFERS = Export(
    "offer_lines",
    tables.OFFER_LINES,
    "offers*.json*",
    json_files.read_documents,
    json_lines.parse_offers,
    json_lines.accepted_offers,
)
PROFILES = Export(
    "profile_lines",
    tables.PROFILE_LINES,
    "profile*.json*",
    json_files.read_lines,
    json_lines.parse_profiles,
    json_lines.accepted_profiles,
)
EVENTS = Export(
    "event_lines",
    tables.EVENT_LINES,
    "{events,transactions}*.json*",
    json_files.read_lines,
    json_lines.parse_events,
    json_lines.accepted_events,
)


def ingest_campaign(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    experiment: Experiment = Experiment(),
) -> Campaign:
    """Ingest the exports in ``raw_folder`` into a campaign. Event IDs are deterministic."""
    offers, profiles, log = run_concurrently(
        spark,
        lambda export: export.ingest(spark, raw_folder, processed_folder),
        [OFFERS, PROFILES, EVENTS],
    )
    return Campaign(offers, profiles, log, experiment)
