"""Read exported JSON files as numbered lines, the input format of the parsers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.skew import join_dimension, repartition_across_cores
from offerlens.operators.windows import SLICED_WINDOWS
from offerlens.sources import json_lines, scratch

_FILE_METADATA_COLUMNS = ("file_path", "file_name", "file_block_start")


def read_documents(spark: SparkSession, pattern: str) -> DataFrame:
    """Read one row per file, for small files that each hold one (possibly multiline) JSON array."""
    return _with_line_ids(
        _materialize_lines(
            _with_file_metadata(spark.read.text(pattern, wholetext=True))
        )
    )


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read one row per line, exploding any array of objects into one row per object.

    An array line must fit in one task and cannot exceed 2 GiB. Its objects are then repartitioned.
    """
    text = F.col("json_text")
    is_array = text.rlike(r"\A\s*\[") & json_lines.is_array_of_objects(text)
    items = F.when(is_array, json_lines.extract_array_items(text)).otherwise(
        F.array(text)
    )
    lines = _with_file_metadata(spark.read.text(pattern))
    exploded = lines.select(
        *_FILE_METADATA_COLUMNS, F.posexplode(items).alias("item", "json_text")
    )
    materialized = _materialize_lines(exploded)
    has_arrays = not materialized.where(F.col("item") > 0).isEmpty()
    return (
        repartition_across_cores(_with_line_ids(materialized), "line_id")
        if has_arrays
        else _with_line_ids(materialized)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    metadata_columns = (f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS)
    return text_df.select(*metadata_columns, F.col("value").alias("json_text"))


def _materialize_lines(lines: DataFrame) -> DataFrame:
    return scratch.store(
        lines.withColumn("read_order", F.monotonically_increasing_id()), "lines"
    )


def _with_line_ids(lines: DataFrame) -> DataFrame:
    """Assign consecutive line IDs across files, starting at 1, without shuffling the text.

    A task reads each file block in order, so a line's ID is its position in the block plus the line
    count of all earlier blocks. The IDs do not depend on how the files were split.
    """
    block_key = ["file_path", "file_block_start"]
    block_stats = lines.groupBy(*block_key).agg(
        F.count("*").alias("n_lines"), F.max("read_order").alias("last_read")
    )
    block_offsets = SLICED_WINDOWS.running_sums(
        block_stats, [], block_key, last_line=F.col("n_lines")
    ).select(*block_key, (F.col("last_line") - F.col("last_read")).alias("shift"))
    return join_dimension(lines, block_offsets, block_key).select(
        (F.col("read_order") + F.col("shift")).alias("line_id"),
        "file_name",
        "json_text",
    )
