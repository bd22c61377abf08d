"""Spark session setup, task sizing and concurrent job submission."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_TASK_ROWS_CONF = "spark.offerlens.maxTaskRows"

_ROWS_PER_TASK = 100_000
_DEFAULT_MAX_TASK_ROWS = 250_000
_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Use RocksDB because per-account streaming state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Loads and micro-batches repeat the same large plans, which overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and cluster sizing come from ``settings`` or spark-submit."""
    conf = {**_DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("offerlens").config(map=conf).getOrCreate()


def get_num_tasks(spark: SparkSession, n_rows: int | None = None) -> int:
    """Return a step's task count: one per core, scaling up to the shuffle partition count.

    Spark sizes tasks by compressed bytes, a poor estimate of the work when rows are highly
    compressible or about to fan out. If ``n_rows`` is given, the result is at least
    :func:`get_min_tasks`.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_tasks = (
        shuffle_partitions
        if n_rows is None
        else min(shuffle_partitions, n_rows // _ROWS_PER_TASK)
    )
    return max(
        target_tasks,
        get_min_tasks(spark, n_rows or 0),
        spark.sparkContext.defaultParallelism,
    )


def get_min_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed to keep rows per task within ``spark.offerlens.maxTaskRows``."""
    max_task_rows = int(spark.conf.get(MAX_TASK_ROWS_CONF, str(_DEFAULT_MAX_TASK_ROWS)))
    return math.ceil(n_rows / max_task_rows)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order.

    The jobs inherit the caller's job group and scheduler pool, so they can be cancelled with it.
    """
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
