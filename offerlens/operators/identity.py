"""Deterministic ids and reproducible random ordering for event logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import SEED
from offerlens.functions.draws import random_bits
from offerlens.operators.windows import DEFAULT_WINDOWS, number_by_hash

_BUCKET_BITS = 20
_IDS_PER_BUCKET = 2 ** (63 - _BUCKET_BITS)


def assign_event_ids(events: DataFrame, block_size: int = 2**16) -> DataFrame:
    """Prepend a unique surrogate key, ``transaction_id``, to rows that have no key.

    Ids depend only on row content, not on row order or file layout. A plain hash would collide in
    a large log, so the hash only selects a bucket, within which rows are numbered sequentially.
    Duplicates are aggregated to counts before the shuffle and expanded after it, in blocks that
    hash to different buckets, so even heavily duplicated rows are spread across many tasks.
    """
    content_cols = events.columns
    n_copies = F.col("_copies")
    bucket = F.shiftrightunsigned(
        F.xxhash64(*content_cols, "_skipped"), 64 - _BUCKET_BITS
    )
    rows_in_block = F.least(n_copies - F.col("_skipped"), F.lit(block_size))
    blocks = (
        events.groupBy(*content_cols)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_skipped", F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(block_size)))
        )
        .withColumn("_bucket", bucket)
    )
    running_counts = DEFAULT_WINDOWS.running_sums(
        blocks, ["_bucket"], [*content_cols, "_skipped"], _so_far=rows_in_block
    )
    last_id = F.col("_bucket") * _IDS_PER_BUCKET + F.col("_so_far")
    ids = F.explode(F.sequence(last_id - rows_in_block + 1, last_id))
    return running_counts.select(ids.alias("transaction_id"), *content_cols)


def shuffle_events(events: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a random ``position`` to each event, so any contiguous range is an unbiased sample."""
    sort_key = random_bits("shuffle", seed, "transaction_id")
    return number_by_hash(events, sort_key, "transaction_id", "position")
