"""Helpers for running Arrow and NumPy functions on size-bounded batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlens.llm.arrays import chunk_slices, run_offsets
from offerlens.sources import filesystem
from offerlens.sources.scratch import make_scratch_path

Columns = Sequence[np.ndarray | pa.Array | list]

BATCH_BYTES = 2**20
# Parquet options for multi-megabyte rows, since readers hold an entire row group in memory.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_PACKAGE = __name__.partition(".")[0]
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so Python workers can import it without installing it."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        stack = [(_PACKAGE, resources.files(_PACKAGE))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = filesystem.qualify_path(spark, f"{make_scratch_path(spark, 'code')}.zip")
    filesystem.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query writes its result.

    Otherwise, shuffle files accumulate until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[chunk]
            for batch in batches
            for chunk in _batch_slices(batch.columns, batch_bytes)
        )
        for columns in func(sub_batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each record batch. It may return any number of rows."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the group offsets with each batch.

    The grouping keys must be non-null integers, and the caller must bound the group size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))
            carryover = [batch[offsets[-2] :]]
            if offsets[-2]:
                yield func(batch[: offsets[-2]], offsets[:-1])
        for batch in carryover:
            yield func(batch, np.array([0, len(batch)]))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), run, schema
    )


def row_function(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that returns one struct per row. ``func`` takes one array per argument."""
    ship_library(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def run(*arrays: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(*(array[chunk] for array in arrays)), arrow_schema)
            for chunk in _batch_slices(arrays, batch_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its fields.
    return F.arrow_udf(run, return_type).asNondeterministic()


def _batch_slices(columns: Sequence[pa.Array], batch_bytes: int) -> Iterator[slice]:
    row_bytes = np.full(len(columns[0]), 8 * len(columns))
    for column in columns:
        if pa.types.is_list(column.type):
            row_bytes += 4 * column.value_lengths().fill_null(0).to_numpy().astype(
                np.int64
            )
        elif not pa.types.is_primitive(column.type):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    return chunk_slices(row_bytes, batch_bytes)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
