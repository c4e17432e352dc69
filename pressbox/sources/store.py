"""Storage for stat lines and the three flat feeds, partitioned by season under one root folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pressbox import schemas
from pressbox.schemas import INPUT_SCHEMAS, TEXT, schema
from pressbox.session import create_scratch_folder
from pressbox.sources import feeds
from pressbox.sources.response_files import FEED_NAMES
from pressbox.sources.season_table import SeasonTable, rebalance_by_season

# Tables that receive incremental corrections, mapped to the key column used for file pruning.
_TABLE_KEYS = {"stat_lines": "game_id", "games": "game_id"}


class FeedStore:
    """Feed tables holding every entry from every fetch, plus a quarantine table per feed.

    Queries access the feeds through ``read_table``, which returns only current, complete rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.lines = self.table("stat_lines", schemas.STAT_LINES)
        self.games = self.table_of(feeds.SCHEDULES)
        self.ratings = self.table_of(feeds.RATINGS)
        self.rosters = self.table_of(feeds.ROSTERS)

    @classmethod
    def temporary(cls, spark: SparkSession) -> FeedStore:
        """Create an empty store in the shared scratch folder, kept until the application ends."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def quarantine(self, feed_name: str) -> SeasonTable:
        """Return the quarantine table for ``boxscore``, ``schedule``, ``rating`` or ``roster``.

        ``path`` is populated for rejected responses that landed as individual files.
        """
        quarantine_schema = schema(
            INPUT_SCHEMAS[f"{feed_name}_payloads"], reason=TEXT, path=TEXT
        )
        return self.table(f"quarantine/{feed_name}", quarantine_schema)

    def table(
        self, name: str, table_schema: StructType, *subpartitions: str
    ) -> SeasonTable:
        """Return a table in this store, partitioned by season and then by ``subpartitions``."""
        partition_cols = ("season", *subpartitions)
        return SeasonTable(
            self.spark,
            f"{self.root}/{name}",
            table_schema,
            partition_cols,
            _TABLE_KEYS.get(name),
        )

    def feed_tables(self) -> dict[str, SeasonTable]:
        """Return the stat lines table and the three flat feed tables, keyed by name."""
        return {"stat_lines": self.lines} | {
            f.table: self.table_of(f) for f in feeds.FLAT_FEEDS
        }

    def table_of(self, feed: feeds.Feed) -> SeasonTable:
        """Return the table that stores a flat feed."""
        return self.table(feed.table, feed.stored_schema, *feed.subfolders)

    def rewind(self, timestamp: datetime, *seasons: int) -> dict[str, int]:
        """Roll back ``seasons`` (default: all) of the feed and quarantine tables to ``timestamp``.

        Rollback is by timestamp because a run writes to several independently versioned tables.
        Returns the restored version, keyed by path, for each table that has a later version.
        Nothing changes if any target version has expired. An interrupted rollback can be retried.
        """
        tables = [*self.feed_tables().values(), *map(self.quarantine, FEED_NAMES)]
        target_versions = [(table, table.log.number_at(timestamp)) for table in tables]
        to_restore = [
            (table, version)
            for table, version in target_versions
            if version < table.log.current()
        ]
        for table, version in to_restore:
            table.log.require(version)
        for table, version in to_restore:
            table.restore(version, *seasons)
        return {table.path: version for table, version in to_restore}

    def save(self, name: str, df: DataFrame) -> SeasonTable:
        """Save a derived DataFrame with its own schema, overwriting the seasons it contains."""
        table = self.table(name, df.schema)
        table.replace(rebalance_by_season(df))
        return table
