"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.skew import fits_broadcast, join_dimension, estimate_row_bytes
from offerlens.sources.scratch import Workspace, checkpoint

CELL_KEYS = ("left_block", "right_block")


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def text_column() -> Column:
    """Cast ``text`` to string, so that it is typed even if every value is null."""
    return F.col("text").cast("string")


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has fewer partitions than that."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_column().alias("text")
    )
    return texts.where(F.col("doc_id").isNotNull())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the longest text. Rows with a null id are all kept.

    Only the ids are shuffled to detect duplicates, and only the duplicate rows to resolve them.
    """
    counts = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = counts.where(F.col("count") > 1).select("doc_id")
    if not duplicate_ids.count():
        return docs
    duplicate_ids = checkpoint(duplicate_ids)
    longest_row = F.max_by(
        F.struct("*"), F.struct(F.length(text_column()), text_column())
    )
    deduped = (
        join_on_doc_id(docs, duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(longest_row.alias("row"))
    )
    return join_on_doc_id(docs, duplicate_ids, "left_anti").unionByName(
        deduped.select("row.*")
    )


def join_on_doc_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join a materialized lookup table with one row per ``doc_id``, preserving column order.

    The lookup table is broadcast if it is small enough, which avoids shuffling the texts.
    """
    n_bytes = lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0]
    join_key = temp_column_name()
    lookup_df = lookup_df.withColumnRenamed("doc_id", join_key)
    if fits_broadcast(docs.sparkSession, n_bytes):
        lookup_df = F.broadcast(lookup_df)
    return docs.join(lookup_df, F.col("doc_id") == F.col(join_key), how).drop(join_key)


def expand_struct(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = temp_column_name()
    with_struct = docs.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def mark_exact_duplicates(
    df: DataFrame,
    digest_cols: Sequence[str],
    order_cols: Mapping[str, str],
    workspace: Workspace,
) -> DataFrame:
    """Add an ``is_copy`` flag marking rows that have the same digest as an earlier row.

    ``df`` must be materialized. ``order_cols`` maps each ordering column to an output column that
    holds the first occurrence's value for duplicated digests. Partial aggregation reduces each
    digest to one row per task before the shuffle.
    """
    sort_key = F.struct(*order_cols)
    groups = df.groupBy(*digest_cols).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    first_occurrences = groups.where(F.col("n") > 1).select(
        *digest_cols,
        *(F.col("first")[column].alias(name) for column, name in order_cols.items()),
    )
    joined = join_dimension(
        df,
        workspace.store(first_occurrences.withColumn("is_copy", F.lit(True))),
        digest_cols,
    )
    first_sort_key = F.struct(
        *(F.col(name).alias(column) for column, name in order_cols.items())
    )
    return joined.withColumn(
        "is_copy", F.col("is_copy").isNotNull() & (sort_key != first_sort_key)
    )


def partition_into_cells(
    df: DataFrame,
    group_col: str,
    weight: Column,
    block_weight: int,
    workspace: Workspace,
) -> DataFrame:
    """Partition groups into cells of bounded weight, with each left-right pair in exactly one cell.

    ``df`` must be materialized and have a boolean ``is_left`` column. Each side of a group is
    hash-partitioned into blocks, and each row is replicated once per block of the other side.
    Groups missing either side are dropped.
    """
    is_left = F.col("is_left")
    sides = {"n_left": is_left, "n_right": ~is_left}
    block_counts = df.groupBy(group_col).agg(
        *(
            F.ceil(F.sum(F.when(side, weight)) / block_weight).alias(name)
            for name, side in sides.items()
        )
    )
    with_counts = join_dimension(
        df, workspace.store(block_counts.dropna()), [group_col]
    ).dropna(subset=list(sides))
    n_blocks = F.when(is_left, F.col("n_left")).otherwise(F.col("n_right"))
    n_other_blocks = F.col("n_left") + F.col("n_right") - n_blocks
    block_id = F.pmod(F.xxhash64(*df.columns), n_blocks)
    other_block_id = F.col("other")
    return with_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
    ).select(
        *df.columns,
        F.when(is_left, block_id).otherwise(other_block_id).alias(CELL_KEYS[0]),
        F.when(is_left, other_block_id).otherwise(block_id).alias(CELL_KEYS[1]),
    )
