"""Materialize intermediate tables in the shared folder, for steps with corpus-sized shuffles.

A materialized table survives executor loss, so its upstream shuffle files are released immediately.
Peak shuffle disk usage is therefore that of the largest step rather than the sum of all steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pressbox.session import create_scratch_folder, settings_for_now, get_shared_folder
from pressbox.sources import filesystem

Materializer = Callable[[DataFrame], DataFrame]

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default Arrow batch of 10,000 rows is too large when each row is a whole document.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_PARQUET_OPTIONS = {"parquet.block.size": 16 << 20, "compression": "zstd"}


def write_table(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    with settings_for_now(spark, STEP_SETTINGS):
        rows.write.options(**_PARQUET_OPTIONS).partitionBy(*partitions).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def bucketed(
    rows: DataFrame, buckets: int, key: str, *order: str
) -> Iterator[DataFrame]:
    """Yield ``rows`` as a sorted table bucketed by the join ``key``, and drop it on exit."""
    spark = rows.sparkSession
    table_name = f"pressbox_{uuid.uuid4().hex}"
    with filesystem.short_lived_folder(
        spark, get_shared_folder(spark), "pressbox-buckets"
    ) as folder:
        writer = (
            rows.write.options(**_PARQUET_OPTIONS)
            .bucketBy(buckets, key)
            .sortBy(key, *order)
        )
        with settings_for_now(spark, STEP_SETTINGS):
            writer.saveAsTable(
                table_name,
                "parquet",
                path=filesystem.qualify_path(spark, f"{folder}/rows"),
            )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that persists until the application exits."""
    return _write_scratch_table(
        create_scratch_folder(rows.sparkSession, "findings"), rows
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``keep`` whose tables are deleted when the context exits."""
    with filesystem.short_lived_folder(
        spark, get_shared_folder(spark), "pressbox-corpus"
    ) as folder:
        yield partial(_write_scratch_table, folder)


def _write_scratch_table(folder: str, rows: DataFrame) -> DataFrame:
    return write_table(rows, f"{folder}/{uuid.uuid4().hex}")
