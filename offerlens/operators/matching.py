"""Match offer views and completions to their receipts.

The event log does not link a response to its receipt. Within each account and offer, a response
matches the latest receipt that is still open and unmatched; views and completions are matched
independently. Each receipt is matched at most once per response type, so this is not an as-of join.

All receipts of an offer have the same duration, so if the latest has expired, so have earlier ones.
The problem therefore reduces to bracket matching (a receipt opens, a response closes), followed by
dropping pairs that close after expiry. Matched rows are adjacent within a nesting level, and the
level is a running sum. This requires sorts, but no iteration or join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.catalog import Catalog
from offerlens.operators.cleaning import has_account_and_time
from offerlens.operators.skew import HotKeys
from offerlens.operators.windows import Windows
from offerlens.schema import COMPLETED, RECEIVED, TIME, VIEWED

OFFER_EVENTS = (RECEIVED, VIEWED, COMPLETED)
TIMELINE_SCHEMA = (
    "account_id string, offer_id string, transaction_id bigint, time double, kind int, "
    "duration double"
)

_PARTITION_KEYS = ("account_id", "offer_id")
_SORT_KEYS = ("time", "kind", "transaction_id")


@dataclass(frozen=True)
class ResponseType:
    """An event type that is matched to receipts, and the output columns for the match."""

    event: str
    id_column: str
    time_column: str

    @property
    def depth_column(self) -> str:
        return f"_depth_of_{self.id_column}"


VIEW = ResponseType(VIEWED, "view_transaction_id", "viewed_at")
COMPLETION = ResponseType(COMPLETED, "comp_transaction_id", "completed_at")


def _is_event(event: str) -> Column:
    return F.col("kind") == OFFER_EVENTS.index(event)


def receipts(events: DataFrame) -> DataFrame:
    """Return the offer receipts that have an account and a time."""
    received = events.where((F.col("event") == RECEIVED) & has_account_and_time())
    return received.select(
        "transaction_id", "account_id", "offer_id", F.col(TIME).alias("received_at")
    )


def filter_offer_events(events: DataFrame) -> DataFrame:
    """Return the receipts, views and completions that have an account and a time."""
    return events.where(F.col("event").isin(*OFFER_EVENTS) & has_account_and_time())


def build_offer_timeline(events: DataFrame, catalog: Catalog, *keep: str) -> DataFrame:
    """Return the events of offers in the catalog, with the offer duration and ``keep`` columns.

    ``kind`` is 0 for a receipt, 1 for a view and 2 for a completion. It also breaks ties on time,
    since an offer can be viewed at the same time it is received.
    """
    kind = F.array_position(F.lit(list(OFFER_EVENTS)), F.col("event")) - 1
    return catalog.join(filter_offer_events(events), ["duration"], "inner").select(
        *_PARTITION_KEYS,
        "transaction_id",
        F.col(TIME).alias("time"),
        kind.cast("int").alias("kind"),
        "duration",
        *keep,
    )


def select_timeline_columns(df: DataFrame, *keep: str) -> DataFrame:
    """Select the timeline columns plus those in ``keep``."""
    return df.select(*_PARTITION_KEYS, *_SORT_KEYS, "duration", *keep)


def order_timeline(timeline: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add ``position``, each event's row number within its account and offer, in matching order."""

    def add_position(df: DataFrame, windows: Windows) -> DataFrame:
        return windows.running_sums(df, _PARTITION_KEYS, _SORT_KEYS, position=F.lit(1))

    return hot_keys.windowed(add_position, timeline)


def match_responses(
    timeline: DataFrame,
    hot_keys: HotKeys,
    responses: Sequence[ResponseType] = (VIEW, COMPLETION),
) -> DataFrame:
    """Return one row per receipt, with its expiry time and matched responses."""
    return hot_keys.windowed(
        lambda df, windows: match_receipts(df, windows, responses), timeline
    )


def match_receipts(
    timeline: DataFrame,
    windows: Windows,
    responses: Sequence[ResponseType] = (VIEW, COMPLETION),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Match responses as in :func:`match_responses`, using the given window strategy."""
    receipt_flag = _is_event(RECEIVED).cast("int")
    kinds = [
        OFFER_EVENTS.index(event) for event in (RECEIVED, *(r.event for r in responses))
    ]
    deltas = {
        r.depth_column: receipt_flag - _is_event(r.event).cast("int") for r in responses
    }
    match_columns = [
        column for r in responses for column in (r.id_column, r.time_column)
    ]

    def match_groups(df: DataFrame, group_windows: Windows) -> DataFrame:
        df = group_windows.running_sums(df, _PARTITION_KEYS, _SORT_KEYS, **deltas)
        for response in responses:
            df = _match_response_type(df, group_windows, response)
        return get_receipts_with_expiry(df, *match_columns, *keep)

    return windows.within(
        timeline.where(F.col("kind").isin(kinds)), _PARTITION_KEYS, match_groups
    )


def get_receipts_with_expiry(timeline: DataFrame, *keep: str) -> DataFrame:
    """Return the receipts in the timeline with their expiry times."""
    return timeline.where(_is_event(RECEIVED)).select(
        "account_id",
        "transaction_id",
        "offer_id",
        F.col("time").alias("received_at"),
        _expiry().alias("ended_at"),
        *keep,
    )


def _expiry() -> Column:
    return F.col("time") + F.col("duration")


def _match_response_type(
    df: DataFrame, windows: Windows, response: ResponseType
) -> DataFrame:
    """Merge responses of one type into their matching receipt rows and drop the response rows."""
    is_response = _is_event(response.event)
    depth = F.col(response.depth_column)
    level = F.when(_is_event(RECEIVED), depth).when(is_response, depth + 1)
    candidate = F.when(is_response, F.struct("transaction_id", "time"))
    paired = windows.next_value(
        df.withColumn("_level", level).drop(response.depth_column),
        [*_PARTITION_KEYS, "_level"],
        _SORT_KEYS,
        candidate,
        "_partner",
    )
    matched = F.when(F.col("_partner.time") <= _expiry(), F.col("_partner"))
    columns = {
        response.id_column: matched["transaction_id"],
        response.time_column: matched["time"],
    }
    return paired.where(~is_response).withColumns(columns).drop("_level", "_partner")
