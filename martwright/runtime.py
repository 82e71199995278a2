"""Spark session setup, shared temporary storage and parallel execution of independent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Call-site capture costs several JVM calls for every Column that is built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One warehouse run generates far more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# A task can hash and sort this many rows in a few hundred megabytes. Much smaller tasks are not
# worth the scheduling overhead.
ROWS_PER_TASK = 250_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("martwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/martwright/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it is computed only once.

    The copy survives executor loss, supports column pruning, and gives Spark an actual size for
    choosing between a broadcast and a shuffle join. Like a checkpoint, it stays in the folder until
    the cluster's cleanup removes it.
    """
    path = new_temp_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_partition_count(table: DataFrame) -> int:
    """Return a partition count for a stored table, with at most ``ROWS_PER_TASK`` rows in each.

    The session's shuffle partition count does not scale with the data, and AQE sizes partitions by
    compressed bytes, whereas narrow rows take several times more space in a hash table.
    """
    row_count = table.count()
    cores = table.sparkSession.sparkContext.defaultParallelism
    return max(
        row_count // ROWS_PER_TASK + 1, min(10 * row_count // ROWS_PER_TASK, cores)
    )


def attach_observation(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action on the DataFrame."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, *metrics), observation


class ParallelTasks:
    """Runs independent Spark actions in a thread pool, so small jobs don't leave cores idle.

    Exiting the ``with`` block waits for every task and raises the first failure.
    """

    def __init__(self, spark: SparkSession, threads: int = 16):
        self._spark = spark
        self._pool = ThreadPoolExecutor(threads)
        self._futures: list[Future] = []

    def submit(self, action: Callable[..., Any], *args: Any, **kwargs: Any) -> Future:
        """Submit ``action`` to run in the caller's job group and scheduler pool."""
        future = self._pool.submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )
        self._futures.append(future)
        return future

    def __enter__(self) -> ParallelTasks:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        for (
            future
        ) in self._futures:  # Running tasks may submit more tasks while this loop waits
            future.exception()
        self._pool.shutdown()
        if exc_value is None:
            for future in self._futures:
                future.result()


def run_in_parallel(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Any]
) -> dict[str, Any]:
    """Run ``action`` concurrently for each name and return ``{name: action(name)}``."""
    with ParallelTasks(spark) as tasks:
        futures = {name: tasks.submit(action, name) for name in names}
    return {name: future.result() for name, future in futures.items()}
