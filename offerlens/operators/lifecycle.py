"""Lifecycle of each received offer: view, completion, expiry, overlaps and gap to the next view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import Experiment
from offerlens.operators import matching, overlaps
from offerlens.operators.catalog import Catalog
from offerlens.operators.skew import HotKeys
from offerlens.operators.windows import Windows


def build_lifecycle(
    events: DataFrame, catalog: Catalog, hot_keys: HotKeys
) -> DataFrame:
    """Build one row per receipt of a known offer. Non-skewed accounts are shuffled exactly once."""
    return build_lifecycle_from_timeline(
        matching.build_offer_timeline(events, catalog), catalog, hot_keys
    )


def build_lifecycle_from_timeline(
    timeline: DataFrame, catalog: Catalog, hot_keys: HotKeys, *passthrough_cols: str
) -> DataFrame:
    """Build the lifecycle from an offer timeline, retaining the receipts' ``passthrough_cols``."""

    def match_and_count_overlaps(df: DataFrame, windows: Windows) -> DataFrame:
        return overlaps.count_overlaps(
            matching.match_receipts(df, windows, keep=passthrough_cols), windows
        )

    lifecycle = hot_keys.windowed(match_and_count_overlaps, timeline)
    if catalog.has_negative_duration:
        return overlaps.add_reversed_overlaps(lifecycle, hot_keys)
    return lifecycle


def add_effective_end(lifecycle: DataFrame, experiment: Experiment) -> DataFrame:
    """Add ``offer_ended_at``: the end of the offer's period, capped at the experiment horizon."""
    horizon = F.lit(float(experiment.horizon))
    return lifecycle.withColumn(
        "offer_ended_at", F.least(overlaps.period_end(), horizon)
    )


def add_next_view_gap(
    lifecycle: DataFrame, hot_keys: HotKeys, experiment: Experiment
) -> DataFrame:
    """Add ``days_between``, the gap from an offer's end to ``next_viewed_at``.

    Only the account's next receipt is considered. If there is none, or it was never viewed, the
    gap extends to the horizon. The gap is negative if that view came before this offer ended.
    """

    def add_next_viewed_at(df: DataFrame, windows: Windows) -> DataFrame:
        order_by = ["received_at", "transaction_id"]
        return windows.next_value(
            df, ["account_id"], order_by, F.col("viewed_at"), "next_viewed_at"
        )

    gap_end = F.coalesce("next_viewed_at", F.lit(float(experiment.horizon)))
    with_end_time = add_effective_end(
        hot_keys.windowed(add_next_viewed_at, lifecycle), experiment
    )
    return with_end_time.withColumn("days_between", gap_end - F.col("offer_ended_at"))
