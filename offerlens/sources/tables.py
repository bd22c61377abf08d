"""Batch and streaming readers for the Parquet tables in a campaign's data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offerlens import schema
from offerlens.sources import filesystem


@dataclass(frozen=True)
class Table:
    """A table stored as ``<name>.parquet``, which may be a single file or a directory."""

    name: str
    columns: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return filesystem.join(data_dir, f"{self.name}.parquet")

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table exists in ``data_dir``."""
        return filesystem.exists(spark, self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return spark.read.schema(self.columns).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        reader = spark.readStream.schema(self.columns)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if filesystem.is_file(spark, self.path(data_dir)):
            # The streaming file source accepts a single file only through a glob pattern.
            return reader.parquet(filesystem.join(data_dir, f"{{{self.name}}}.parquet"))
        return reader.parquet(self.path(data_dir))


OFFER_CATALOG = Table("offer_catalog", schema.RAW_OFFER)
ACCOUNT_PROFILES = Table("account_profiles", schema.RAW_PROFILE)
CAMPAIGN_LOG = Table("campaign_log", schema.RAW_LOG)
WAVE_ASSIGNMENTS = Table("wave_assignments", schema.ASSIGNMENTS)
CAMPAIGN_BUDGETS = Table("campaign_budgets", schema.BUDGETS)

OFFER_LINES = Table("offer_json_lines", schema.JSON_LINES)
PROFILE_LINES = Table("profile_json_lines", schema.JSON_LINES)
EVENT_LINES = Table("event_json_lines", schema.JSON_LINES)
