"""Offer exposure reports: frequency, reach, concurrency and gaps between offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.experiment import Experiment
from offerlens.functions.shaping import grand_total
from offerlens.operators.catalog import Catalog
from offerlens.operators.cleaning import has_account_and_time
from offerlens.operators.cohorts import is_isolated
from offerlens.operators.matching import OFFER_EVENTS
from offerlens.operators.overlaps import period_end
from offerlens.operators.windows import SLICED_WINDOWS, DEFAULT_WINDOWS
from offerlens.schema import EXPIRED, RECEIVED, TIME
from offerlens.sources.scratch import checkpoint

_SKETCHES_PER_MERGE = 512


def offers_per_account(events: DataFrame) -> DataFrame:
    """Count accounts by number of offers received, excluding accounts with none."""
    received = events.where(
        (F.col("event") == RECEIVED) & F.col("account_id").isNotNull()
    )
    per_account = received.groupBy("account_id").agg(F.count("*").alias("n_offer"))
    return per_account.groupBy("n_offer").agg(F.count("*").alias("n_accounts"))


def estimate_offer_reach(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct accounts that received, viewed and completed each offer.

    Only one Theta sketch per task and group is shuffled. It keeps the smallest ``2 ** sketch_bits``
    account hashes, so it is exact below that cardinality and has a 0.8% standard error by default.
    Sketches are merged in two stages so that no single task receives all sketches for a hot offer.
    """
    has_keys = F.col("account_id").isNotNull() & F.col("offer_id").isNotNull()
    # Hash the id first because sketches ignore empty strings, which are valid ids.
    sketch = F.theta_sketch_agg(F.xxhash64("account_id"), sketch_bits)
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits))
    return (
        events.where(F.col("event").isin(*OFFER_EVENTS) & has_keys)
        .select("offer_id", "event", "account_id")
        .withColumn("merger", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("offer_id", "event", "merger")
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
        .groupBy("offer_id", "event")
        .agg(F.sum("n").alias("n_events"), estimate.alias("approx_accounts"))
    )


def expiry_events(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Add an expiry event for each receipt, with a null time if the expiry is unknown."""
    is_end = F.col("is_end")
    end_flags = F.when(F.col("event") == RECEIVED, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    expiry_columns = {
        "event": F.when(is_end, EXPIRED).otherwise(F.col("event")),
        TIME: F.when(is_end, F.col(TIME) + F.col("duration")).otherwise(F.col(TIME)),
    }
    exploded = catalog.join(events, ["duration"], "left").withColumn(
        "is_end", F.explode(end_flags)
    )
    return exploded.withColumns(expiry_columns).select(*events.columns)


def day_range(experiment: Experiment) -> Column:
    """Return the experiment days as an array column."""
    return F.sequence(F.lit(0).cast("bigint"), F.lit(experiment.horizon))


def _count_daily_changes(
    events: DataFrame, catalog: Catalog, raw_profiles: DataFrame
) -> DataFrame:
    """Count receipts and expiries per account and active day, adding a null-day row per profile."""
    valid_events = expiry_events(events, catalog).where(has_account_and_time())
    profile_accounts = raw_profiles.select(F.col("id").alias("account_id"))
    return (
        valid_events.select("account_id", F.floor(TIME).alias("day"), "event")
        .unionByName(profile_accounts, allowMissingColumns=True)
        .groupBy("account_id", "day")
        .agg(
            F.count_if(F.col("event") == RECEIVED).alias("offer_received"),
            F.count_if(F.col("event") == EXPIRED).alias("offer_end"),
        )
    )


def build_account_day_grid(
    events: DataFrame, catalog: Catalog, raw_profiles: DataFrame, experiment: Experiment
) -> DataFrame:
    """Count receipts and expiries per profile and day, plus any other account-day with an event.

    Days without events are filled in after the last shuffle.
    """
    days = F.when(F.col("day").isNull(), day_range(experiment)).otherwise(
        F.array("day")
    )
    return (
        _count_daily_changes(events, catalog, raw_profiles)
        .repartition("account_id")
        .withColumn("day", F.explode(days))
        .groupBy("account_id", "day")
        .agg(
            F.sum("offer_received").alias("offer_received"),
            F.sum("offer_end").alias("offer_end"),
        )
    )


def add_open_offers(daily_counts: DataFrame) -> DataFrame:
    """Add ``n_offers``, the number of open offers per account and day.

    An offer closes only on expiry and is not counted on its expiry day. Even a hot account has
    only one row per day here, so the window needs no skew handling.
    """
    net_change = F.col("offer_received") - F.col("offer_end")
    return DEFAULT_WINDOWS.running_sums(
        daily_counts, ["account_id"], ["day"], n_offers=net_change
    )


def peak_concurrency(
    events: DataFrame, catalog: Catalog, raw_profiles: DataFrame
) -> DataFrame:
    """Count accounts by peak daily open offers. Days without events cannot raise the peak."""
    daily_counts = add_open_offers(_count_daily_changes(events, catalog, raw_profiles))
    peaks = daily_counts.groupBy("account_id").agg(
        F.max("n_offers").alias("max_n_offers")
    )
    return peaks.groupBy("max_n_offers").agg(F.count("*").alias("n_accounts"))


def overlap_distribution(lifecycle: DataFrame) -> DataFrame:
    """Count receipts by number of overlapping offers, with shares rounded to four decimals."""
    counts = lifecycle.groupBy("n_overlapping_offers").agg(
        F.count("*").alias("n_receipts")
    )
    share = F.col("n_receipts") / grand_total(counts, "n_receipts")
    return counts.withColumn("pct", F.round(share, 4))


def filter_isolated_offers(lifecycle: DataFrame) -> DataFrame:
    """Return receipts that overlap no other offer for the same account."""
    return lifecycle.where(is_isolated()).select(
        "transaction_id",
        "account_id",
        "offer_id",
        "received_at",
        period_end().alias("period_end"),
        "viewed_at",
    )


def gap_survival(gaps: DataFrame) -> DataFrame:
    """Count isolated receipts whose gap is exactly, and at least, each observed length.

    ``ecdf_mirror`` is the reverse cumulative count as a fraction of all lifecycle rows.
    """
    gap_if_isolated = F.when(is_isolated(), F.col("days_between")).alias("days_between")
    counts = checkpoint(
        gaps.groupBy(gap_if_isolated).agg(F.count("*").alias("n_receipts"))
    )
    cumulative_counts = SLICED_WINDOWS.running_sums(
        counts.dropna(), [], [F.desc("days_between")], n_at_least=F.col("n_receipts")
    )
    return cumulative_counts.withColumn(
        "ecdf_mirror", F.col("n_at_least") / grand_total(counts, "n_receipts")
    )
