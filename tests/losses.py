"""Run queries while repeatedly dropping shuffle output to simulate executor failures."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from tests.comparing import run_queries_concurrently


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> None:
    """Assert that results match a fault-free baseline and that at least one stage was retried."""

    def collect_results() -> dict[str, Counter]:
        futures = run_queries_concurrently(spark, queries, data_dir)
        return {
            name: Counter(map(repr, futures[name].result().to_pylist()))
            for name in queries
        }

    status_tracker = spark.sparkContext.statusTracker()
    baseline = collect_results()
    done = threading.Event()
    prior_job_ids = set(status_tracker.getJobIdsForGroup())
    with ThreadPoolExecutor(1) as pool:
        injector_future = pool.submit(_inject_shuffle_loss, spark, done)
        try:
            actual = collect_results()
        finally:
            done.set()
    injector_future.result()
    assert [name for name in queries if actual[name] != baseline[name]] == []
    jobs = filter(
        None,
        map(
            status_tracker.getJobInfo,
            set(status_tracker.getJobIdsForGroup()) - prior_job_ids,
        ),
    )
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    )
    assert any(stage and stage.currentAttemptId for stage in stages)


def _inject_shuffle_loss(spark: SparkSession, done: threading.Event) -> None:
    """Drop shuffle output as stages start, with exponential backoff so slow machines can finish."""
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    executor_id = spark.conf.get("spark.executor.id")
    delay_seconds = 0.03
    while not done.wait(delay_seconds):
        active_stage_ids = set(status_tracker.getActiveStageIds())
        while active_stage_ids.issuperset(status_tracker.getActiveStageIds()):
            if done.wait(0.001):
                return
        map_output_tracker.removeOutputsOnExecutor(executor_id)
        delay_seconds *= 1.1
