"""Ingest a stream of JSON lines into a cleaned events table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import schema
from offerlens.operators.cleaning import clean_events, has_account_and_time
from offerlens.sources import json_lines
from offerlens.streaming.job import StreamJob


class EventIngest(StreamJob):
    """Appends events and their file names to ``table``, and rejected lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = self._append_table("events", f"{schema.EVENTS}, file_name string")
        self.quarantine = self._append_table("quarantine", schema.REJECTED_LINES)

    def prepare(self, source: DataFrame) -> DataFrame:
        return json_lines.parse_events(source)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = batch_df.persist()
        try:
            self.table.append(
                batch_id, clean_events(json_lines.accepted_events(parsed), "file_name")
            )
            self.quarantine.append(batch_id, json_lines.get_rejected_lines(parsed))
        finally:
            parsed.unpersist()

    def tally(self) -> DataFrame:
        """Count accepted lines, rejected lines and events missing an account or time, per file."""
        accepted = self.table.read().select(
            "file_name", has_account_and_time().alias("placed")
        )
        rejected = self.quarantine.read().select("file_name", "reason")
        lines = accepted.unionByName(rejected, allowMissingColumns=True)
        return lines.groupBy("file_name").agg(
            F.count("placed").alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.count_if(~F.col("placed")).alias("n_incomplete"),
        )
