"""Test helpers for measuring shuffle size and detecting writes that require a sort."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession

from pressbox.catalog import ALL_SEASONS


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total size in bytes of the shuffle files it leaves on disk."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/*.data")
        }

    files_before = list_shuffle_files()
    total_bytes = 0
    job()
    for file in list_shuffle_files() - files_before:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def capture_sorted_writes(
    spark: SparkSession, job: Callable[[SparkSession], object]
) -> list[tuple]:
    """Run a job in a new session and return the partition columns of writes that require a sort.

    Spark sorts unless maxConcurrentOutputFileWriters allows a writer per season and season type.
    """
    original_partition_by = DataFrameWriter.partitionBy
    writes = []

    def spy_partition_by(
        writer: DataFrameWriter, *partition_cols: str
    ) -> DataFrameWriter:
        if partition_cols:
            max_writers = writer._spark.conf.get(
                "spark.sql.maxConcurrentOutputFileWriters"
            )
            writes.append((partition_cols, int(max_writers)))
        return original_partition_by(writer, *partition_cols)

    with patch.object(DataFrameWriter, "partitionBy", spy_partition_by):
        job(spark.newSession())
    assert writes
    return [
        partition_cols
        for partition_cols, max_writers in writes
        if max_writers <= 2 * len(ALL_SEASONS)
    ]
