"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources import filesystem
from offerlens.sources.stages import write_stage

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerlens-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return filesystem.join(
        get_checkpoint_dir(spark), f"offerlens-{label}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def store(df: DataFrame, label: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that readers scan only the data they need."""
    return write_stage(df, make_scratch_path(df.sparkSession, label), replace=False)


class Workspace:
    """A context manager for temporary tables that are deleted on exit.

    The tables go to a new, dedicated directory, so cleanup cannot delete other data.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = make_scratch_path(spark, label)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        filesystem.remove(self._spark, self._folder)

    def store(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize the DataFrame in the workspace and read it back."""
        path = filesystem.join(self._folder, uuid.uuid4().hex)
        return write_stage(df, path, replace=False, options=options)
