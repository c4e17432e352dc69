"""Resumable multi-season box-score backfill that is safe to interrupt at any point."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import ALL_SEASONS
from pressbox.plans.ingest import ingest_lines
from pressbox.sources import filesystem
from pressbox.sources.store import FeedStore


class Backfill:
    """Backfill job that checkpoints each season only after its stat lines are written.

    A season without a checkpoint is treated as incomplete and overwritten, regardless of what its
    folder contains. A season with no usable landed data is not checkpointed, so the next run
    retries it. Each run is numbered and recorded when it starts, even if it completes no seasons.
    """

    def __init__(self, store: FeedStore):
        self.store = store
        self.records = f"{store.root}/backfill"
        self.runs = f"{self.records}/_runs"

    def finished(self) -> dict[int, int]:
        """Map each completed season to the number of the run that completed it."""
        spark = self.store.spark
        checkpoints = (
            json.loads(filesystem.read_text(spark, f"{self.records}/{name}"))
            for name in filesystem.list_names(spark, self.records)
        )
        return {checkpoint["season"]: checkpoint["run"] for checkpoint in checkpoints}

    def run(
        self,
        boxscores: DataFrame,
        schedules: DataFrame,
        seasons: Sequence[int] = ALL_SEASONS,
        seasons_per_batch: int = 1,
    ) -> None:
        """Ingest the incomplete ``seasons`` in order. An interruption loses at most one batch."""
        finished = self.finished()
        pending = sorted(set(seasons) - set(finished))
        started_runs = map(int, filesystem.list_names(self.store.spark, self.runs))
        run_number = max([0, *started_runs, *finished.values()]) + 1
        filesystem.create_text(
            self.store.spark, f"{self.runs}/{run_number}", json.dumps(pending)
        )
        for start in range(0, len(pending), seasons_per_batch):
            batch = pending[start : start + seasons_per_batch]
            for season in ingest_lines(boxscores, schedules, self.store, batch):
                checkpoint = json.dumps({"season": season, "run": run_number})
                filesystem.create_text(
                    self.store.spark, f"{self.records}/{season}.json", checkpoint
                )

    def progress(self) -> DataFrame:
        """Return counts for each stored season and the run that completed it (null if none has)."""
        finished = self.finished()
        run_by_season = F.map_from_arrays(
            F.lit(list(finished)).cast("array<int>"),
            F.lit(list(finished.values())).cast("array<int>"),
        )
        return (
            self.store.lines.read()
            .groupBy("season")
            .agg(
                F.count_distinct("game_id").alias("games"),
                F.count_distinct("player_id").alias("players"),
                F.count("*").alias("line_count"),
            )
            .withColumn("written_by_run", F.try_element_at(run_by_season, "season"))
        )
