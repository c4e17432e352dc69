"""Parquet scans with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pressbox.sources import filesystem


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).drop("id").to(schema.toNullable()).limit(0)


def scan_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder and its partitions, or return an empty DataFrame if it is missing."""
    if not filesystem.exists(spark, folder):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(filesystem.escape_glob(folder))
        .select(*schema.names)
    )
