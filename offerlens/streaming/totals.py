"""Streaming aggregations of the event log. Spark's state store holds one small row per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions import money
from offerlens.operators.cleaning import clean_events
from offerlens.reports.quality import activity_aggregates
from offerlens.schema import PURCHASE, RECEIVED, TIME
from offerlens.sources.incremental import KeyedTable
from offerlens.streaming.job import StreamJob


class _StreamingAggregate(StreamJob):
    """Upserts the groups updated by each micro-batch into ``table``."""

    output_mode = "update"
    table: KeyedTable

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # A replayed batch must still be evaluated for the state store to commit it.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.merge(batch_id, batch_df)


class DailyTotals(_StreamingAggregate):
    """Aggregates counts, spend and rewards by day and event type.

    Late events count toward the day they occurred.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        table_schema = (
            "day bigint, event string, n_events bigint, n_late bigint, total_amount double, "
            "total_reward double"
        )
        self.table = self._keyed_table("daily_totals", table_schema, "day", "event")

    def prepare(self, source: DataFrame) -> DataFrame:
        events = clean_events(source, "load_day").withColumn("day", F.floor(TIME))
        grouped = events.where(F.col("day").isNotNull()).groupBy("day", "event")
        return grouped.agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("load_day") > F.col("day")).alias("n_late"),
            money.sum_or_zero(F.col("transaction_amount")).alias("total_amount"),
            money.sum_or_zero(F.col("offer_reward")).alias("total_reward"),
        )


class AccountActivity(_StreamingAggregate):
    """Tracks each account's activity, spend and latest offer by event time, not arrival order."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        table_schema = (
            "account_id string, n_events bigint, first_time double, last_time double, "
            "total_spend double, last_offer_id string"
        )
        self.table = self._keyed_table("account_activity", table_schema, "account_id")

    def prepare(self, source: DataFrame) -> DataFrame:
        event_type = F.col("event")
        spend = F.when(event_type == PURCHASE, F.col("transaction_amount"))
        is_receipt_with_time = (event_type == RECEIVED) & F.col(TIME).isNotNull()
        receipt = F.when(
            is_receipt_with_time, F.struct(TIME, "transaction_id", "offer_id")
        )
        events = clean_events(source).where(F.col("account_id").isNotNull())
        return events.groupBy("account_id").agg(
            *activity_aggregates(),
            money.sum_or_zero(spend, cents=True).alias("total_spend"),
            F.max(receipt)["offer_id"].alias("last_offer_id"),
        )
