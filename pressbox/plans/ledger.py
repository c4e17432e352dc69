"""Audit log of each landed response's ingest status."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.schemas import INT, LONG, TEXT, TIMESTAMP, schema
from pressbox.sources.scans import scan_folder

LEDGER_SCHEMA = schema(
    feed=TEXT,
    payload_id=LONG,
    season=INT,
    season_type=TEXT,
    week=INT,
    school=TEXT,
    fetched_at=TIMESTAMP,
    status=TEXT,
    row_count=LONG,
    reason=TEXT,
    path=TEXT,
)


@dataclass(frozen=True)
class IngestLedger:
    """A Parquet audit table with one row per response found by the latest run.

    ``status`` is ``quarantined`` if the response is invalid, ``skipped`` if the run does not need
    it, and ``taken`` otherwise. ``row_count`` is the number of rows stored from the response,
    excluding games superseded by a later response.
    """

    spark: SparkSession
    path: str

    def record(self, feed: str, receipts_df: DataFrame, stored_df: DataFrame) -> None:
        """Overwrite one feed's partition. ``stored_df`` holds each stored row's ``payload_id``."""
        status = F.when(F.isnotnull("reason"), "quarantined").when(
            F.col("wanted"), "taken"
        )
        (
            receipts_df.join(
                stored_df.groupBy("payload_id").count(), "payload_id", "left"
            )
            .withColumn("status", status.otherwise("skipped"))
            .withColumn("row_count", F.zeroifnull("count"))
            .to(LEDGER_SCHEMA)
            .drop("feed")
            .write.parquet(f"{self.path}/feed={feed}", mode="overwrite")
        )

    def read(self) -> DataFrame:
        """Read the ledger entries for all feeds."""
        return scan_folder(self.spark, self.path, LEDGER_SCHEMA)
