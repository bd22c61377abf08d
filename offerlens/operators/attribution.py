"""Last-touch attribution of each purchase to the most recently viewed active offer.

A viewed receipt is a candidate from its view to the end of its period. The latest-viewed offer may
end while an earlier one is still active, so forward-filling the last view is incorrect, and a range
join of purchases to candidates is quadratic for high-volume accounts.

Instead, the candidates' start and end times split each account's timeline into numbered slots. Each
candidate covers a range of slots, which is decomposed into aligned blocks of 1, 2, 4, ... slots, as
in a segment tree. Each slot then takes the best candidate from its enclosing blocks, one per level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.cleaning import has_account_and_time, filter_purchases
from offerlens.operators.overlaps import period_end
from offerlens.operators.skew import HotKeys
from offerlens.operators.windows import Windows
from offerlens.schema import TIME
from offerlens.sources.scratch import checkpoint

# Tie-break order for equal times, which makes both bounds of a candidate's interval inclusive.
_VIEW, _PURCHASE, _END = -1, 0, 1
_PURCHASE_COLUMNS = ("transaction_id", "account_id", TIME, "transaction_amount")


def attribute_purchases(
    events: DataFrame, matches: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return every purchase with its candidate count and attributed receipt, if any.

    Ties on view time go to the candidate with the highest id.
    """
    purchases = filter_purchases(events).select(*_PURCHASE_COLUMNS)
    candidates = hot_keys.settle(matches.where(F.col("viewed_at") <= period_end()))
    timeline = checkpoint(
        hot_keys.windowed(
            _assign_slots, purchases.where(has_account_and_time()), candidates
        )
    )

    slotted_purchases = timeline.where(F.col("step") == _PURCHASE).drop(
        "step", "offer_id"
    )
    attributable = slotted_purchases.where(F.col("n_candidates") > 0)
    slots = attributable.select("account_id", "slot").distinct()
    latest_per_slot = _latest_candidate_per_slot(
        slots, _latest_candidate_per_block(timeline.where(F.col("step") != _PURCHASE))
    )
    all_purchases = (
        HotKeys.find(attributable, "account_id", "slot")
        .join(attributable, latest_per_slot, "inner")
        .unionByName(
            slotted_purchases.where(F.col("n_candidates") == 0),
            allowMissingColumns=True,
        )
        .unionByName(purchases.where(~has_account_and_time()), allowMissingColumns=True)
    )
    return all_purchases.select(
        *_PURCHASE_COLUMNS,
        F.zeroifnull("n_candidates").alias("n_candidates"),
        F.col("best.transaction_id").alias("receipt_transaction_id"),
        F.col("best.offer_id").alias("offer_id"),
    )


def _assign_slots(
    bought: DataFrame, candidates: DataFrame, windows: Windows
) -> DataFrame:
    endpoints = F.array(
        F.struct(F.col("viewed_at").alias(TIME), F.lit(_VIEW).alias("step")),
        F.struct(period_end().alias(TIME), F.lit(_END).alias("step")),
    )
    timeline = candidates.select(
        "account_id", "transaction_id", "offer_id", F.inline(endpoints)
    )
    return windows.running_sums(
        timeline.unionByName(
            bought.withColumn("step", F.lit(_PURCHASE)), allowMissingColumns=True
        ),
        ["account_id"],
        [TIME, "step", "transaction_id"],
        n_candidates=-F.col("step"),
        slot=F.abs("step"),
    )


def _explode_levels(n_slots: Column) -> Column:
    """Generate one row per level whose block size, ``2 ** level``, is at most ``n_slots``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(n_slots)) - 1))


def _block_index(slot: Column) -> Column:
    return F.call_function("shiftright", slot, F.col("level"))


def _latest_candidate_per_block(endpoints: DataFrame) -> DataFrame:
    """Return the most recently viewed candidate for each segment tree block."""
    start, stop = F.col("start"), F.col("stop")
    slot_ranges = endpoints.groupBy("account_id", "transaction_id", "offer_id").agg(
        F.min("slot").alias("start"), F.max("slot").alias("stop")
    )
    # Within a range, only the first and last blocks can lack a sibling to form a parent block.
    first_block = _block_index(start - 1) + 1
    last_block = _block_index(stop) - 1
    unpaired = F.array(
        F.when(first_block % 2 == 1, first_block),
        F.when(last_block % 2 == 0, last_block),
    )
    return (
        slot_ranges.withColumn("level", _explode_levels(stop - start))
        .where(first_block <= last_block)
        .withColumn("block", F.explode(unpaired))
        .where(F.col("block").isNotNull())
        .groupBy("account_id", "level", "block")
        .agg(F.max(F.struct("start", "transaction_id", "offer_id")).alias("best"))
    )


def _latest_candidate_per_slot(slots: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each slot's latest-viewed candidate. Ranges start at slot 1, so block 0 is unused."""
    return (
        slots.withColumn("level", _explode_levels(F.col("slot")))
        .withColumn("block", _block_index(F.col("slot")))
        .join(blocks, ["account_id", "level", "block"])
        .groupBy("account_id", "slot")
        .agg(F.max("best").alias("best"))
    )
