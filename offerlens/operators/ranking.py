"""Exact ranks, rank correlation and gains curves over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions import money, statistics
from offerlens.functions.shaping import explode_rows
from offerlens.operators.skew import join_dimension
from offerlens.operators.windows import SLICED_WINDOWS, SlicedWindows
from offerlens.sources.scratch import checkpoint


def add_ranks(
    df: DataFrame,
    keys: Sequence[str],
    rank_names: Mapping[str, str],
    *,
    descending: bool = False
) -> DataFrame:
    """Rank numeric columns from 1 within each group. Ties get their mean rank; nulls are unranked.

    Only the distinct values and their counts are sorted, so ties add no sorting cost.

    Args:
        df: Input rows. Read several times, so preferably materialized. Include an ID column,
            because salting cannot distribute identical rows.
        keys: Non-null grouping columns.
        rank_names: Mapping from each column to rank to the name of its rank column.
        descending: Whether the highest value ranks first.
    """
    values = F.array(*(F.col(column).cast("double") for column in rank_names))
    value_counts = (
        df.select(*keys, F.posexplode(values).alias("_column", "_value"))
        .where(F.col("_value").isNotNull())
        .groupBy(*keys, "_column", "_value")
        .agg(F.count("*").alias("_ties"))
    )
    order = F.desc("_value") if descending else F.asc("_value")
    ranks = checkpoint(
        SLICED_WINDOWS.running_sums(
            value_counts, [*keys, "_column"], [order], _last=F.col("_ties")
        )
    )
    mean_rank = F.col("_last") - (F.col("_ties") - 1) / 2
    ranked = df
    for index, (column, name) in enumerate(rank_names.items()):
        rank_lookup = ranks.where(F.col("_column") == index).select(
            *keys, "_value", mean_rank.alias(name)
        )
        keyed = ranked.withColumn("_value", F.col(column).cast("double"))
        ranked = join_dimension(keyed, rank_lookup, [*keys, "_value"])
    return ranked.select(*df.columns, *rank_names.values())


def compute_rank_correlation(
    df: DataFrame, keys: Sequence[str], x: str, y: str, *extra_aggs
) -> DataFrame:
    """Compute ``n_rows`` and the Spearman correlation per group, skipping null ``x`` or ``y``.

    ``extra_aggs`` are additional aggregates to compute over the same rows.
    """
    non_null = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    ranked = add_ranks(non_null, keys, {x: "_rank_x", y: "_rank_y"})
    spearman = statistics.welch_standard_error(F.col("_rank_x"), F.col("_rank_y"))
    return ranked.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *extra_aggs,
        spearman.alias("spearman_correlation")
    )


def add_population_ranks(df: DataFrame, rank_names: Mapping[str, str]) -> DataFrame:
    """Add each row's descending rank as a fraction of the rows with a non-null score.

    Scores 9, 7, 7 and 1 give 0.25, 0.625, 0.625 and 1. Arguments are as in :func:`add_ranks`.
    """
    n_scored = df.agg(*map(F.count, rank_names)).first()
    percentile_ranks = {
        name: F.try_divide(F.col(name), F.lit(n))
        for name, n in zip(rank_names.values(), n_scored, strict=True)
    }
    return add_ranks(df, [], rank_names, descending=True).withColumns(percentile_ranks)


def compute_gains_curves(df: DataFrame, policies: Mapping[str, str]) -> DataFrame:
    """Compute each policy's cumulative spend in descending score order.

    Args:
        df: Rows with a ``transaction_id`` (the tiebreaker), a ``target`` and the score columns.
        policies: Mapping from policy name to score column. Null scores sort last.
    """
    columns = dict.fromkeys(["transaction_id", "target", *policies.values()])
    scored = checkpoint(df.select(*columns))
    n_rows, *n_scored = scored.agg(
        F.count("*"), *map(F.count, policies.values())
    ).first()
    policy_scores = explode_rows(
        {"policy": policy, "score": F.col(score).cast("double"), "n_scored": n}
        for (policy, score), n in zip(policies.items(), n_scored, strict=True)
    )
    curves = SlicedWindows(n_rows * len(policies)).running_sums(
        scored.select("transaction_id", "target", policy_scores),
        ["policy"],
        [F.desc_nulls_last("score"), "transaction_id"],
        place=F.lit(1),
        exact=money.decimal_part(F.col("target")),
        outsized=money.overflow_part(F.col("target")),
    )
    curves = checkpoint(curves)
    mean_rank = (F.min("place") + F.max("place")) / 2
    score_ranks = curves.groupBy("policy", "score").agg(mean_rank.alias("mean_place"))
    return join_dimension(curves, score_ranks, ["policy", "score"]).select(
        "policy",
        "transaction_id",
        "target",
        "score",
        F.try_divide("mean_place", "n_scored").alias("pct_pop"),
        money.combine_sums(F.col("exact"), F.col("outsized")).alias("target_cumsum"),
    )
