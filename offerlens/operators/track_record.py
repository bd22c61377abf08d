"""Point-in-time features of customer history before each offer, with no future data leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions import money
from offerlens.functions.shaping import explode_rows
from offerlens.operators.cleaning import has_account_and_time, filter_purchases
from offerlens.operators.skew import HotKeys
from offerlens.operators.windows import RunningMax, Windows
from offerlens.schema import TIME
from offerlens.sources.scratch import checkpoint

_COUNT_TIME_COLUMNS = {
    "n_received": "received_at",
    "n_viewed": "viewed_at",
    "n_completed": "completed_at",
}
_RECEIPT_COLUMNS = ("transaction_id", "account_id", "offer_id", "received_at")


def receipt_history_features(
    matches: DataFrame, events: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Aggregate the account's purchases and offer events strictly before each receipt.

    Receipts are sorted together with the account's events, ahead of any events at the same time,
    and take the running totals at that position. This avoids joining receipts to events.
    """
    amount = F.col("transaction_amount")
    paid = filter_purchases(events.where(has_account_and_time())).select(
        "account_id",
        F.col(TIME).alias("time"),
        F.lit(1).alias("n_purchases"),
        money.decimal_part(amount).alias("exact"),
        money.overflow_part(amount).alias("outsized"),
    )
    return hot_keys.windowed(
        _compute_totals_at_receipt, checkpoint(matches), paid
    ).select(
        *_RECEIPT_COLUMNS,
        "n_purchases",
        money.combine_sums(F.col("exact"), F.col("outsized"), cents=True).alias(
            "total_spend"
        ),
        (F.col("received_at") - F.col("last_purchase")).alias("days_since_purchase"),
        *_COUNT_TIME_COLUMNS,
    )


def _compute_totals_at_receipt(
    matches: DataFrame, paid: DataFrame, windows: Windows
) -> DataFrame:
    event_indicators = explode_rows(
        {"time": F.col(time_col)}
        | {name: int(name == count_col) for name in _COUNT_TIME_COLUMNS}
        for count_col, time_col in _COUNT_TIME_COLUMNS.items()
    )
    offer_events = matches.select("account_id", event_indicators).where(
        F.col("time").isNotNull()
    )
    history = windows.condense(
        offer_events.unionByName(paid, allowMissingColumns=True), ["account_id", "time"]
    )
    receipts = matches.select(*_RECEIPT_COLUMNS, F.col("received_at").alias("time"))
    running_totals = windows.running_sums(
        receipts.unionByName(history, allowMissingColumns=True),
        ["account_id"],
        ["time", F.asc_nulls_last("transaction_id")],
        last_purchase=RunningMax(F.when(F.col("n_purchases") > 0, F.col("time"))),
        **{name: F.col(name) for name in history.columns[2:]},
    )
    return running_totals.where(F.col("transaction_id").isNotNull())
