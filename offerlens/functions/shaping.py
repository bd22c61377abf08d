"""Expressions for reshaping data into reports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode one row into several, each a mapping of column names to expressions or literals.

    After a global aggregation this yields a fixed set of rows, even for empty input.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def constant_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a DataFrame of literal rows, for keys a report must show even if the data lacks them."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def grand_total(aggregated_df: DataFrame, column: str) -> Column:
    """Sum a column of an aggregated DataFrame as a scalar subquery. Spark reuses the shuffle."""
    return aggregated_df.select(F.sum(column)).scalar()
