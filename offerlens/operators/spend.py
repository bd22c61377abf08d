"""Compute account spend over given periods without a range join against purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import money
from offerlens.functions.shaping import explode_rows
from offerlens.operators.cleaning import has_account_and_time, filter_purchases
from offerlens.operators.skew import HotKeys
from offerlens.operators.windows import Windows
from offerlens.schema import TIME

# Tie-break order for equal times, which makes both period bounds inclusive.
_START, _PURCHASE, _END = 0, 1, 2
_ACCOUNT_TIME_KEYS = ["account_id", "_time"]


def add_spend(
    periods: DataFrame, start: Column, end: Column, events: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the account's ``n_purchases`` and ``spend`` from ``start`` to ``end``, both inclusive.

    ``spend`` is rounded to cents, and null if no purchase in the period has an amount.

    A range join would compare every period of an account with each of its purchases. Instead, the
    period bounds are sorted together with the purchases, and the running totals at the start are
    subtracted from those at the end.

    Args:
        periods: Distinct rows with an ``account_id``.
        start: Start time of each period.
        end: End time of each period. Must not be before ``start``.
        events: The cleaned events.
        hot_keys: The skewed account keys.
    """
    amount = F.col("transaction_amount")
    paid = filter_purchases(events.where(has_account_and_time())).select(
        "account_id",
        F.col(TIME).alias("_time"),
        F.lit(1).alias("n_purchases"),
        amount.isNotNull().cast("int").alias("_n_amounts"),
        money.decimal_part(amount).alias("_exact"),
        money.overflow_part(amount).isNotNull().cast("int").alias("_n_outsized"),
        money.overflow_part(amount).alias("_outsized"),
    )
    with_bounds = hot_keys.settle(periods.withColumns({"_start": start, "_end": end}))
    overflow = F.when(F.col("_n_outsized") > 0, F.col("_outsized"))
    spend = F.when(
        F.col("_n_amounts") > 0,
        money.combine_sums(F.col("_exact"), overflow, cents=True),
    )
    with_totals = hot_keys.windowed(_add_totals, with_bounds, paid)
    return with_totals.select(*periods.columns, "n_purchases", spend.alias("spend"))


def _add_totals(periods: DataFrame, paid: DataFrame, windows: Windows) -> DataFrame:
    """Add the sum of each metric column in ``paid`` over the purchases within each period."""
    metrics = [name for name in paid.columns if name not in _ACCOUNT_TIME_KEYS]
    purchases = windows.condense(paid, _ACCOUNT_TIME_KEYS).withColumn(
        "_step", F.lit(_PURCHASE)
    )
    bounds = [
        {"_time": F.col("_start"), "_step": _START},
        {"_time": F.col("_end"), "_step": _END},
    ]

    def compute_delta(name: str) -> Column:
        total = F.col(name)
        return F.sum(F.when(F.col("_step") == _END, total).otherwise(-total)).alias(
            name
        )

    def compute_period_totals(df: DataFrame, _copies: Column) -> DataFrame:
        running_totals = windows.running_sums(
            df.select("*", explode_rows(bounds)).unionByName(
                purchases, allowMissingColumns=True
            ),
            ["account_id"],
            ["_time", "_step", "_start", "_end"],
            **{name: F.col(name) for name in metrics},
        )
        boundary_totals = running_totals.where(F.col("_step") != _PURCHASE)
        return boundary_totals.groupBy(*df.columns).agg(*map(compute_delta, metrics))

    return windows.once_per(
        periods, ["account_id", "_start", "_end"], compute_period_totals
    )
