"""A keyed Parquet table for streaming upserts, with write cost proportional to batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressbox.sources import filesystem


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table in which each key's current row has the highest ``version`` values.

    Each batch is written as is to a ring buffer of change folders. Every ``compact_every``-th batch
    instead compacts all current rows into one of two alternating base folders, freeing the change
    folders for reuse. This bounds the table's size, and no write overwrites the only copy of a
    row, so retrying an interrupted batch is idempotent.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    compact_every: int = 16

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. The signature matches the ``foreachBatch`` callback."""
        df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        cycle, slot = divmod(batch_id + 1, self.compact_every)
        folder = f"changes-{slot}" if slot else f"base-{cycle % 2}"
        if not slot:
            other_folders = [name for name in self._folders() if name != folder]
            df = self._current(
                df.unionByName(self._scan(other_folders)) if other_folders else df
            )
        # Sort by key so that readers filtering on season can skip unrelated row groups.
        (
            df.sortWithinPartitions(*self.keys)
            .write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(f"{self.path}/{folder}")
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row for each key, optionally restricted by ``key_filter``.

        The filter is applied before deduplication, so excluded keys are not shuffled.
        """
        return self._current(key_filter(self.versions())).drop("batch_id")

    def versions(self) -> DataFrame:
        """Return all stored rows with their ``batch_id``, including superseded versions."""
        folders = self._folders()
        if not folders:
            raise FileNotFoundError(f"No batch has reached {self.path} yet")
        return self._scan(folders)

    def _folders(self) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, self.path)
            if filesystem.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{name}" for name in folders))

    def _current(self, versions_df: DataFrame) -> DataFrame:
        sort_order = [F.desc(name) for name in (*self.version, "batch_id")]
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*sort_order)
        )
        return versions_df.withColumn("age", row_number).filter("age = 1").drop("age")
