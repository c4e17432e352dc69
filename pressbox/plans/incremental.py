"""Derived tables that are updated incrementally, without reprocessing earlier batches.

Updates are idempotent: each batch has an ID, and a batch that was already applied is skipped, so
duplicate deliveries and retries after a failure are safe. If two jobs modify the same files
concurrently, the later one fails with a ``ConflictError`` and can be retried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pressbox.catalog import GAME_KEY, PLAYER_SEASON_KEY
from pressbox.functions.ratios import ieee_ratio
from pressbox.operators import players, rosters
from pressbox.operators.careers import CAREER_KEY
from pressbox.plans.corrections import Corrections
from pressbox.schemas import BOOLEAN, INT, LONG, TEXT, schema
from pressbox.session import materialize
from pressbox.sources import filesystem
from pressbox.sources.season_table import SeasonTable


class RangePartitionedPlayerTable:
    """A table range-partitioned by player ID, so that a batch rewrites only the affected files.

    Each batch commits one version of ``table``, which can be read, compacted and expired like any
    other ``SeasonTable``.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType, *partition_cols: str
    ):
        if filesystem.exists(spark, f"{path}/commits"):
            raise ValueError(
                f"{path} holds a whole copy per batch; rebuild it in a new folder"
            )
        self.table = SeasonTable(spark, path, columns, partition_cols, key="player_id")

    def batches(self) -> list[str]:
        """Return the batch ID of each table version, oldest first."""
        return [version.change for version in self.table.history()]

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first batch."""
        return self.table.read()

    def _fill(self, df: DataFrame, batch_id: str, version: int) -> None:
        partitioned_df = materialize(df).repartitionByRange(
            *self.table.partitions, "player_id"
        )
        self.table.overwrite(partitioned_df, batch_id, based_on=version)

    def _add(
        self,
        new_df: DataFrame,
        batch_id: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> bool:
        """Upsert the players in ``new_df``, combining existing and new rows with ``merge_fn``."""
        applied_batches = self.batches()
        if batch_id in applied_batches:
            return False
        if version := len(applied_batches):
            new_df = materialize(new_df)
            keys_df = new_df.select("player_id")
            self.table.merge(
                keys_df,
                merge_fn(self.table.matching(keys_df, version), new_df),
                batch_id,
                version,
            )
        else:
            self._fill(merge_fn(self.table.read(version=0), new_df), batch_id, version)
        return True


class CareerTotals(RangePartitionedPlayerTable):
    """Receiving totals per player ID and name, updated incrementally from new season rows."""

    SUMS = ("games", "receptions", "rec_yds", "rec_tds", "team_rec_yds")

    def __init__(self, spark: SparkSession, path: str):
        # Store the set of seasons, not a count, so a season split across batches is counted once.
        base_schema = schema(player_id=LONG, player_name=TEXT, played=ArrayType(INT))
        super().__init__(
            spark, path, schema(base_schema, **dict.fromkeys(self.SUMS, LONG))
        )

    def add(self, skill_stats: DataFrame, batch_id: str) -> bool:
        """Upsert career totals. Return False if the batch was already applied."""
        sum_exprs = [F.sum(name).alias(name) for name in self.SUMS]
        seasons_played = F.array_distinct(F.flatten(F.collect_list("played"))).alias(
            "played"
        )

        def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(new_df)
                .groupBy(*CAREER_KEY)
                .agg(seasons_played, *sum_exprs)
            )

        batch_df = skill_stats.groupBy(*CAREER_KEY).agg(
            F.collect_set("season").alias("played"), *sum_exprs
        )
        return self._add(batch_df, batch_id, merge_totals)

    def read(self) -> DataFrame:
        """Read the current career totals, with each player's share of team receiving yards."""
        return self.table.read().select(
            *CAREER_KEY,
            F.size("played").cast("bigint").alias("seasons"),
            F.array_max("played").alias("last_season"),
            *self.SUMS,
            ieee_ratio("rec_yds", "team_rec_yds").alias("ms_rec_yds"),
        )


class RosterHistory(RangePartitionedPlayerTable):
    """Each player's school and position history (SCD Type 2), updated from new rosters."""

    def __init__(self, spark: SparkSession, path: str):
        interval_schema = schema(player_id=LONG, from_season=INT, to_season=INT)
        history_schema = schema(
            interval_schema, school=TEXT, player_position=TEXT, is_latest=BOOLEAN
        )
        super().__init__(spark, path, history_schema)

    def add(self, new_rosters: DataFrame, batch_id: str) -> bool:
        """Extend, merge or insert validity intervals using rosters from any season.

        Return False if the batch was already applied.
        """
        batch_df = new_rosters.select(
            *PLAYER_SEASON_KEY, "school", "player_position"
        ).distinct()
        return self._add(batch_df, batch_id, rosters.extend_spells)


class ReceivingSeasons(RangePartitionedPlayerTable):
    """Receiving totals per player-season, updated from game corrections, with a change data feed.

    All three totals are additive over games. A correction therefore subtracts the old version of
    each corrected game and adds the new one, without re-aggregating any other game.
    """

    TOTALS = ("rec_games", "rec_yds", "team_rec_yds")

    def __init__(self, spark: SparkSession, path: str):
        totals_schema = schema(
            season=INT, player_id=LONG, **dict.fromkeys(self.TOTALS, LONG)
        )
        super().__init__(spark, path, totals_schema, "season")

    def rebuild(self, lines: DataFrame, batch_id: str) -> bool:
        """Recompute all totals from ``lines``. Return False if the batch was already applied."""
        applied_batches = self.batches()
        if batch_id in applied_batches:
            return False
        self._fill(self._totals(lines), batch_id, len(applied_batches))
        return True

    def correct(
        self, lines: DataFrame, corrections: Corrections, batch_id: str
    ) -> DataFrame:
        """Apply corrections and return the player-seasons that changed, teammates included.

        ``lines`` must match the stored totals, so call this before merging the corrections into
        the stat lines. Replaying a batch returns the changes from its first run.
        """
        spark = self.table.spark
        applied_batches = self.batches()
        version = [*applied_batches, batch_id].index(batch_id)
        # Concurrent batches may share a base version, so the path also includes the batch ID hash.
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()[:16]
        changes_path = f"{self.table.path}/changes/{version:08d}-{batch_hash}"
        if batch_id in applied_batches:
            return spark.read.parquet(filesystem.escape_glob(changes_path))
        old_lines = lines.join(corrections.games, list(GAME_KEY), "left_semi")
        self._changes(old_lines, corrections.lines, version).write.mode(
            "overwrite"
        ).parquet(changes_path)
        changes_df = spark.read.parquet(filesystem.escape_glob(changes_path))
        upserts_df = changes_df.filter("change_type != 'delete'").select(
            *PLAYER_SEASON_KEY,
            *(F.col(f"new_{name}").alias(name) for name in self.TOTALS),
        )
        self.table.merge(
            changes_df.select(*PLAYER_SEASON_KEY), upserts_df, batch_id, version
        )
        return changes_df

    def _totals(self, lines: DataFrame, sign: int = 1) -> DataFrame:
        totals_df = players.compute_receiving_yards(lines)
        return totals_df.select(
            *PLAYER_SEASON_KEY, *((sign * F.col(c)).alias(c) for c in self.TOTALS)
        )

    def _changes(
        self, old_lines: DataFrame, new_lines: DataFrame, version: int
    ) -> DataFrame:
        deltas_df = materialize(
            self._totals(new_lines)
            .union(self._totals(old_lines, sign=-1))
            .groupBy(*PLAYER_SEASON_KEY)
            .agg(*(F.sum(name).alias(f"{name}_moved") for name in self.TOTALS))
            .filter(" OR ".join(f"{name}_moved != 0" for name in self.TOTALS))
        )
        existing_df = self.table.matching(deltas_df.select(*PLAYER_SEASON_KEY), version)
        new_totals = {
            name: F.zeroifnull(name) + F.col(f"{name}_moved") for name in self.TOTALS
        }
        has_games = new_totals["rec_games"] > 0
        change_type = F.when(F.col("rec_games").isNull(), "insert").when(
            has_games, "update"
        )
        columns = [change_type.otherwise("delete").alias("change_type")]
        for name in self.TOTALS:
            columns.append(F.col(name).alias(f"old_{name}"))
            columns.append(F.when(has_games, new_totals[name]).alias(f"new_{name}"))
        return deltas_df.join(existing_df, list(PLAYER_SEASON_KEY), "left").select(
            *PLAYER_SEASON_KEY, *columns
        )
