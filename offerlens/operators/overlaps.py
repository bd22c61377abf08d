"""Count each account's overlapping offers without enumerating the pairs.

A receipt's period runs from the time it is received to its completion, or otherwise to its expiry.
Two periods overlap if each starts strictly before the other ends; a period with a null end overlaps
nothing. Pairwise comparison is quadratic in an account's receipts, so a sweep line over the sorted
period endpoints (edges) is used instead.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.skew import HotKeys
from offerlens.operators.windows import Windows
from offerlens.sources.scratch import checkpoint

# Edge types, in tie-break order for equal times, so that adjacent periods do not overlap.
# A zero-length period has a single edge.
_CLOSES, _INSTANT, _OPENS = 0, 1, 2


def period_end() -> Column:
    """Return the completion time, falling back to the expiry. Completion is never after expiry."""
    return F.coalesce("completed_at", "ended_at")


def _add_period_end(matches: DataFrame) -> DataFrame:
    return matches.withColumn("_end", period_end())


def _period_length() -> Column:
    return F.col("_end") - F.col("received_at")


def _is_edge(edge_type: int) -> Column:
    return F.col("_edge") == edge_type


def _edge(time: Column, edge_type: int) -> Column:
    return F.struct(time.alias("_time"), F.lit(edge_type).alias("_edge"))


def _both_edges() -> Column:
    return F.array(_edge(F.col("received_at"), _OPENS), _edge(F.col("_end"), _CLOSES))


def _edges() -> Column:
    """Return a period's edges, or null if it has no end or ends before it starts."""
    instant = F.array(_edge(F.col("received_at"), _INSTANT))
    return F.when(_period_length() > 0, _both_edges()).when(
        _period_length() == 0, instant
    )


def count_overlaps(matches: DataFrame, windows: Windows) -> DataFrame:
    """Add ``n_overlapping_offers``, the number of the account's other periods that overlap a row.

    This is the number of periods that start before it ends, minus those that end by its start.
    """
    periods = windows.settle(_add_period_end(matches))
    keys = ["account_id", "received_at", "_end"]
    counts = windows.once_per(periods, keys, partial(_count_overlaps_by_sweep, windows))
    return counts.select(
        *matches.columns, F.zeroifnull("_n").alias("n_overlapping_offers")
    )


def _count_overlaps_by_sweep(
    windows: Windows, periods: DataFrame, copies: Column
) -> DataFrame:
    running_counts = windows.running_sums(
        periods.select("*", F.inline_outer(_edges())),
        ["account_id"],
        ["_time", "_edge", "received_at", "_end"],
        _started=F.when(~_is_edge(_CLOSES), copies),
        _over=F.when(~_is_edge(_OPENS), copies),
    )
    n_started = F.col("_started")
    n_ended = F.col("_over")
    contribution = (
        F.when(_is_edge(_CLOSES), n_started - 1)
        .when(_is_edge(_OPENS), -n_ended)
        .when(_is_edge(_INSTANT), n_started - n_ended)
        .otherwise(0)
    )
    return running_counts.groupBy(*periods.columns).agg(F.sum(contribution).alias("_n"))


def add_reversed_overlaps(lifecycle: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add the overlaps that :func:`count_overlaps` omits for offers with a negative duration."""
    lifecycle = checkpoint(lifecycle)
    reversed_counts = (
        _count_reversed_overlaps(lifecycle, hot_keys)
        .groupBy("transaction_id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        lifecycle.join(reversed_counts, "transaction_id", "left")
        .withColumn(
            "n_overlapping_offers", F.col("n_overlapping_offers") + F.zeroifnull("n")
        )
        .select(*lifecycle.columns)
    )


def _count_reversed_overlaps(matches: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Count the overlaps (``n``) that involve a reversed period, per receipt and ``lane``.

    A reversed period ends before it starts, and overlaps the periods that strictly contain it. The
    sweep is only correct for periods long enough to contain it. Each offer's reversed receipts are
    therefore placed in a separate window partition (``lane``) along with those longer periods, and
    forward and reversed periods are counted against each other.
    """
    periods = _add_period_end(matches)
    is_reversed = _period_length() < 0
    group_key = F.struct("offer_id", (-_period_length()).alias("length"))
    reversed_periods = periods.where(is_reversed).withColumn("lane", group_key)
    groups = reversed_periods.select("account_id", "lane").distinct()
    forward_periods = hot_keys.join(periods, groups, "inner").where(
        _period_length() > F.col("lane.length")
    )

    def count_edges(df: DataFrame, windows: Windows) -> DataFrame:
        return windows.running_sums(
            df.select("*", F.inline(_both_edges())),
            ["account_id", "lane"],
            ["_time", "_edge", "transaction_id"],
            forward_started=(_is_edge(_OPENS) & ~is_reversed).cast("int"),
            forward_over=(_is_edge(_CLOSES) & ~is_reversed).cast("int"),
            backward_started=(_is_edge(_OPENS) & is_reversed).cast("int"),
            backward_over=(_is_edge(_CLOSES) & is_reversed).cast("int"),
        )

    def get_opposite_count(suffix: str) -> Column:
        return F.when(is_reversed, F.col(f"forward_{suffix}")).otherwise(
            F.col(f"backward_{suffix}")
        )

    contribution = F.when(_is_edge(_CLOSES), get_opposite_count("started")).otherwise(
        -get_opposite_count("over")
    )
    return (
        hot_keys.windowed(count_edges, reversed_periods.unionByName(forward_periods))
        .groupBy(
            "account_id",
            "lane",
            "transaction_id",
            "offer_id",
            is_reversed.alias("reversed"),
        )
        .agg(F.sum(contribution).alias("n"))
    )


def offer_pair_overlap(
    matches: DataFrame, hot_keys: HotKeys, any_reversed: bool
) -> DataFrame:
    """Count the overlaps for each pair of offers, and the distinct accounts in which they occur.

    Args:
        matches: One row per receipt. Read twice if ``any_reversed`` is set.
        hot_keys: The skewed account keys.
        any_reversed: Whether any offer in the catalog has a negative duration.
    """
    overlaps = _count_offer_pair_overlaps(matches, hot_keys)
    if any_reversed:
        enclosing = _count_reversed_overlaps(matches, hot_keys).where(
            ~F.col("reversed")
        )
        overlaps = overlaps.unionByName(
            enclosing.select(
                "account_id", "offer_id", F.col("lane.offer_id").alias("lane"), "n"
            )
        )
    pair_keys = [
        F.least("offer_id", "lane").alias("offer_a"),
        F.greatest("offer_id", "lane").alias("offer_b"),
    ]
    return (
        overlaps.where(F.col("n") > 0)
        .groupBy(*pair_keys)
        .agg(
            F.sum("n").alias("n_pairs"),
            F.count_distinct("account_id").alias("n_accounts"),
        )
    )


def _count_offer_pair_overlaps(matches: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Count how often (``n``) ``offer_id`` was received while a receipt of offer ``lane`` was open.

    Edges are pre-aggregated by offer and time. A running count of open receipts is then computed
    for each of the account's offers and evaluated at every receipt within that offer's time range.
    The cost per account is distinct edges times distinct offers, however many receipts overlap.
    """
    edges = checkpoint(
        _add_period_end(matches)
        .select("account_id", "offer_id", F.inline(_edges()))
        .groupBy("account_id", "offer_id", "_time", "_edge")
        .agg(F.count("*").alias("n"))
    )
    offer_ranges = edges.groupBy("account_id", F.col("offer_id").alias("lane")).agg(
        F.min("_time").alias("first"), F.max("_time").alias("last")
    )
    n = F.col("n")
    is_same_offer = F.col("offer_id") == F.col("lane")
    starts_in_range = ~_is_edge(_CLOSES) & F.col("_time").between(
        F.col("first"), F.col("last")
    )
    offer_edges = (
        hot_keys.join(edges, offer_ranges, "inner")
        .where(is_same_offer | starts_in_range)
        .drop("first", "last")
    )

    def count_open_receipts(df: DataFrame, windows: Windows) -> DataFrame:
        delta = F.when(is_same_offer & _is_edge(_OPENS), n).when(
            is_same_offer & _is_edge(_CLOSES), -n
        )
        order = ["_time", "_edge", "offer_id"]
        return windows.running_sums(df, ["account_id", "lane"], order, n_open=delta)

    n_open = F.col("n_open")
    n_simultaneous_pairs = F.shiftright(n * (n - 1), 1)
    n_overlaps = F.when(
        is_same_offer & _is_edge(_OPENS), n * (n_open - n) + n_simultaneous_pairs
    ).otherwise(n * n_open)
    start_edges = hot_keys.windowed(count_open_receipts, offer_edges).where(
        ~_is_edge(_CLOSES)
    )
    return start_edges.select("account_id", "offer_id", "lane", n_overlaps.alias("n"))
