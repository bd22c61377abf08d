"""Base class for streaming jobs: output directory, checkpointing and exactly-once table writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerlens.plans.history import History
from offerlens.sources import filesystem
from offerlens.sources.incremental import AppendTable, KeyedTable


class StreamJob(ABC):
    """A streaming job that writes to ``table`` and resumes when restarted on the same directory.

    After an interruption Spark replays the last micro-batch with the same ID, and tables that have
    already committed it skip it, so no row is lost or duplicated.

    Directories that the running job has written and superseded are deleted one batch later, which
    gives in-flight readers a one-batch grace period.
    """

    output_mode = "append"
    table: AppendTable | KeyedTable

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = output_dir
        self._tables: list[AppendTable | KeyedTable] = []

    @abstractmethod
    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    def start(self, source: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query, with an optional trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", filesystem.join(self.folder, "progress"))
            .foreachBatch(self._step)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(source, availableNow=True).awaitTermination()

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        for table in self._tables:
            table.clean_up()
        self.apply(batch_df, batch_id)

    def _append_table(self, name: str, schema: str) -> AppendTable:
        self._tables.append(
            AppendTable(self.spark, filesystem.join(self.folder, name), schema)
        )
        return self._tables[-1]

    def _keyed_table(self, name: str, schema: str, *key_columns: str) -> KeyedTable:
        self._tables.append(
            KeyedTable(
                self.spark, filesystem.join(self.folder, name), schema, key_columns
            )
        )
        return self._tables[-1]

    def _history(self, schema: str) -> History:
        history = History(self.spark, filesystem.join(self.folder, "history"), schema)
        self._tables.append(history.table)
        return history
