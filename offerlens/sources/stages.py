"""Parquet staging tables that pass results between the steps of a job."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from offerlens.session import run_concurrently
from offerlens.sources import filesystem

SUCCESS_MARKER = "_SUCCESS"


def write_stage(
    df: DataFrame,
    path: str,
    *,
    replace: bool = True,
    partitions: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the DataFrame as Parquet with the given writer ``options`` and read it back.

    An existing table at ``path`` is overwritten; with ``replace=False`` the write fails instead.
    """
    (
        df.write.mode("overwrite" if replace else "errorifexists")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .options(**options or {})
        .parquet(str(path), partitionBy=list(partitions))
    )
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def write_stages(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each under its name in ``output_dir``."""

    def build_and_write(name: str) -> DataFrame:
        return write_stage(builders[name](), filesystem.join(output_dir, name))

    return dict(
        zip(builders, run_concurrently(spark, build_and_write, builders), strict=True)
    )


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a staging table.

    Raises:
        FileNotFoundError: The directory is missing, or the job that wrote it did not finish.
    """
    if not filesystem.exists(spark, filesystem.join(path, SUCCESS_MARKER)):
        state = "incomplete" if filesystem.exists(spark, path) else "missing"
        raise FileNotFoundError(f"the stored table {path} is {state}")
    return spark.read.parquet(str(path))
