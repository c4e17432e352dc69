"""Read input tables from a store or from a folder with one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.schemas import INPUT_SCHEMAS
from pressbox.sources import feeds, filesystem, response_files
from pressbox.sources.scans import scan_folder
from pressbox.sources.store import FeedStore


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Payloads can also come from response files.

    Store tables are read at their current version. A store retains every fetch of a feed, so rows
    missing required values are dropped and games are deduplicated to their latest fetch.
    """
    path = f"{data_dir}/{name}"
    schema = INPUT_SCHEMAS[name]
    if not filesystem.exists(spark, path):
        feed_name = name.removesuffix("_payloads")
        if feed_name != name and response_files.has_response_files(spark, data_dir):
            return response_files.read_responses(spark, data_dir, feed_name).select(
                *schema.names
            )
        return (
            spark.read.schema(schema).parquet(f"{path}.parquet").select(*schema.names)
        )
    flat_feed = next((feed for feed in feeds.FLAT_FEEDS if feed.table == name), None)
    store = FeedStore(spark, data_dir)
    table = store.table_of(flat_feed) if flat_feed else store.table(name, schema)
    # The log folder is created before any write adds a data file to the table.
    is_versioned = filesystem.exists(spark, table.log.folder)
    df = table.read() if is_versioned else scan_folder(spark, path, table.schema)
    return flat_feed.current(df).select(*schema.names) if flat_feed else df
