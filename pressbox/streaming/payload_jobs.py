"""Streaming jobs that process incoming response payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pressbox.catalog import GAME_KEY, YARDAGE_MEASURES
from pressbox.operators.lines import is_clean, aggregate_measures
from pressbox.schemas import BOXSCORE_PAYLOADS, INT, LONG, STAT_LINES, TEXT, schema
from pressbox.session import cached
from pressbox.sources import boxscores, feeds, payloads
from pressbox.streaming.append_table import AppendTable
from pressbox.streaming.job import LiveAggregate, LiveJob
from pressbox.streaming.live_table import LiveTable


class BoxscoreIngest(LiveJob):
    """Append clean stat lines from valid responses and quarantine invalid ones, exactly once."""

    inputs = ("boxscore_payloads",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        lines_schema = schema(
            schema(payload_id=LONG, season_type=TEXT, week=INT), STAT_LINES
        )
        quarantine_schema = schema(BOXSCORE_PAYLOADS, reason=TEXT)
        self.lines = AppendTable(spark, f"{folder}/stat_lines", lines_schema)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", quarantine_schema)

    def sink(self, responses_df: DataFrame) -> DataStreamWriter:
        return boxscores.screen(responses_df).writeStream.foreachBatch(self.append)

    def append(self, validated_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of validated responses to the stat lines and quarantine tables."""
        with cached(validated_df):
            self.lines.append(
                boxscores.extract_lines_with_lineage(validated_df).filter(is_clean()),
                batch_id,
            )
            self.quarantine.append(
                payloads.get_rejected_responses(validated_df), batch_id
            )

    def read(self) -> DataFrame:
        return self.lines.read()


class GameTotals(LiveJob):
    """Track team yardage totals from each game's latest fetch, regardless of arrival order."""

    inputs = ("boxscore_payloads",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = LiveTable(
            spark, f"{folder}/games", GAME_KEY, ("fetched_at", "payload_id")
        )

    def sink(self, responses_df: DataFrame) -> DataStreamWriter:
        return boxscores.documents(
            boxscores.screen(responses_df)
        ).writeStream.foreachBatch(self.upsert)

    def upsert(self, documents_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per game, so teams missing from a newer version are also removed."""
        game_version_cols = [*GAME_KEY, *self.table.version]
        team_struct = F.struct(
            "school",
            "line_count",
            *(F.col(n).alias(f"team_{n}") for n in YARDAGE_MEASURES),
        )
        with cached(boxscores.latest(documents_df)) as games_df:
            lines_df = boxscores.flatten(games_df, *self.table.version)
            # The collected list is bounded by the schools of one game in one response.
            teams_df = (
                aggregate_measures(
                    lines_df,
                    [*game_version_cols, "school"],
                    YARDAGE_MEASURES,
                    F.count("*").alias("line_count"),
                )
                .groupBy(*game_version_cols)
                .agg(F.collect_list(team_struct).alias("teams"))
            )
            self.table.upsert(
                games_df.select(*game_version_cols).join(
                    teams_df, game_version_cols, "left"
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        teams_df = self.table.read().select(*GAME_KEY, "payload_id", F.inline("teams"))
        return teams_df.select(
            *GAME_KEY, "school", *teams_df.drop(*GAME_KEY, "school").columns
        )


class FetchHealth(LiveAggregate):
    """Count responses, rejections and games in hourly windows of fetch time."""

    inputs = ("boxscore_payloads",)
    keys = ("window_start",)

    def aggregate(self, responses_df: DataFrame) -> DataFrame:
        return (
            boxscores.screen(responses_df)
            .groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"))
            .agg(
                F.count("*").alias("payloads"),
                F.count("reason").alias("rejected"),
                F.zeroifnull(F.sum(F.array_size("entries"))).alias("games"),
            )
            .withColumn("reject_rate", F.col("rejected") / F.col("payloads"))
        )


class ScheduleMatch(LiveAggregate):
    """Track when each game first appears in a schedule and a box score, and which is still missing.

    Uses a union and an aggregation instead of a stream-stream join. This keeps one state row per
    game no matter how often it is fetched, and emits a game as soon as it appears in either stream.
    """

    inputs = ("schedule_payloads", "boxscore_payloads")
    keys = GAME_KEY

    def aggregate(
        self, schedule_responses_df: DataFrame, boxscore_responses_df: DataFrame
    ) -> DataFrame:
        schedules_df = feeds.SCHEDULES.read(schedule_responses_df).dropna(
            subset="game_id"
        )
        boxscores_df = boxscores.documents(boxscores.screen(boxscore_responses_df))
        fetch_events_df = schedules_df.select(
            *GAME_KEY, F.col("fetched_at").alias("scheduled_at")
        ).unionByName(
            boxscores_df.select(*GAME_KEY, F.col("fetched_at").alias("boxed_at")),
            allowMissingColumns=True,
        )
        status = (
            F.when(F.col("boxed_at").isNull(), "awaiting_boxscore")
            .when(F.col("scheduled_at").isNull(), "unscheduled")
            .otherwise("matched")
        )
        return (
            fetch_events_df.groupBy(*GAME_KEY)
            .agg(*(F.min(name).alias(name) for name in ("scheduled_at", "boxed_at")))
            .withColumn("status", status)
        )
