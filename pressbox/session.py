"""Spark session setup and utilities for shared scratch space, caching and concurrency."""

from __future__ import annotations

import itertools
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pressbox.sources import filesystem
from pressbox.sources.scans import create_empty_df

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These can only be set before a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce cached results too, so they are not written as many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Let identical stages reuse compiled code, including across micro-batches and iterations.
    "spark.sql.codegen.useIdInClassName": "false",
    # A stat line compresses to about three bytes, so even a small file needs several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Keep a writer open per output partition, so tasks don't have to sort and spill their output.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Each open Parquet file buffers a row group in memory.
    "parquet.block.size": str(16 << 20),
    # A response body can exceed a megabyte, so the default batch of 4,096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Streaming jobs accept arbitrarily late rows, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Parallelism settings whose defaults suit a cluster but are far too high for local mode.
_LOCAL_PARALLELISM_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_MAX_CONCURRENT_STEPS = 16
_ROWS_PER_LOOP_TASK = 50_000

# Number of active contexts using each temporary setting, per session.
_settings_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying ``DEFAULT_SETTINGS`` for any unset keys.

    The master and its resources are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("pressbox")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _get_default_settings(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def use_job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply ``DEFAULT_SETTINGS`` for any unset keys for the duration of a ``with`` block."""
    return settings_for_now(spark, _get_default_settings(spark))


def use_small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Use smaller partitions in a ``with`` block, for wide aggregations that expand their input."""
    return settings_for_now(spark, _SMALL_TASK_SETTINGS)


@contextmanager
def settings_for_now(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for any unset keys until the last context using them exits."""
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _settings_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _settings_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _settings_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _settings_ref_counts[spark, key] -= 1
                if not _settings_ref_counts[spark, key]:
                    del _settings_ref_counts[spark, key]
                    spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with ``settings`` overridden, without affecting concurrent jobs."""
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        clone.conf.set(key, value)
    return clone


def create_iterative_session(spark: SparkSession, rows: int) -> SparkSession:
    """Clone the session for iterating over ``rows`` unskewed records, with one job per iteration.

    AQE is disabled because it would re-plan after every shuffle for no benefit. Constraint
    propagation has no filters to infer, and detailed explain output would repeat all earlier plans.
    """
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": str(
            min(max_partitions, rows // _ROWS_PER_LOOP_TASK + 1)
        ),
    }
    return clone_session(spark, settings)


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame to ``spark`` so that it executes with that session's settings."""
    return create_empty_df(spark, rows.schema).union(rows)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pressbox-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    return filesystem.create_temp_folder(
        spark, get_shared_folder(spark), f"pressbox-{label}"
    )


def materialize(rows: DataFrame, *partitions: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a scan of that table.

    This truncates lineage, and the result survives executor loss. The planner also knows its actual
    size, so it is broadcast only if it is small. The ``partitions`` columns move to the end of the
    schema, and filters on them benefit from partition pruning.
    """
    return _materialize_to_parquet(
        create_scratch_folder(rows.sparkSession, "table"), rows, *partitions
    )


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose tables are deleted on exit, for long-running jobs."""
    with filesystem.short_lived_folder(
        spark, get_shared_folder(spark), "pressbox-step"
    ) as folder:
        yield partial(_materialize_to_parquet, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    with use_job_settings(rows.sparkSession):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


@contextmanager
def loop_state(
    spark: SparkSession, cut_every: int = 4
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists each iteration's state for use by the next iteration.

    States are cached, but every ``cut_every``-th is checkpointed instead. This truncates lineage
    and releases all earlier states, keeping plan size, memory and disk usage bounded.
    """
    iterations = itertools.count(1)
    with use_job_settings(spark), ExitStack() as stack:

        def persist_state(state: DataFrame) -> DataFrame:
            if next(iterations) % cut_every:
                return stack.enter_context(cached(state))
            with stack.pop_all():
                return stack.enter_context(short_lived_tables(spark))(state)

        yield persist_state


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small jobs don't leave the cluster idle."""
    with use_job_settings(spark), ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _get_default_settings(spark: SparkSession) -> dict[str, str]:
    if not _is_local(spark):
        return DEFAULT_SETTINGS
    cores = str(spark.sparkContext.defaultParallelism)
    return DEFAULT_SETTINGS | dict.fromkeys(_LOCAL_PARALLELISM_KEYS, cores)


def _materialize_to_parquet(
    folder: str, rows: DataFrame, *partitions: str
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    with use_job_settings(rows.sparkSession):
        rows.write.partitionBy(*partitions).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
