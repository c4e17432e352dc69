"""Rushing and receiving game logs: running totals, rolling averages and streaks.

Both operators check the largest group for skew. A player normally has a few dozen games, which a
plain window handles best. If an id has far more, such as a feed's placeholder for all unknown
players, the logs are range-partitioned into blocks so that no task processes the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.catalog import GAME_KEY, PLAYER_SEASON_KEY
from pressbox.operators import schedule
from pressbox.operators.lines import is_appearance, aggregate_measures
from pressbox.operators.skew import (
    MAX_GROUP_ROWS,
    with_blockwise_running_sums,
    groups_fit_in_window,
    assign_range_blocks,
)
from pressbox.session import materialize

RECENT_FORM_GAMES = 3

_GAME_TIME_COLUMNS = ("season_type", "week", "start_date")


def build_player_games(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Return ``scrimmage_yds`` for each scheduled game in which a player rushed or received."""
    scrimmage_lines = lines.filter(is_appearance("rushing", "receiving"))
    return (
        aggregate_measures(
            scrimmage_lines, (*GAME_KEY, "player_id"), ("rush_yds", "rec_yds")
        )
        .transform(schedule.with_game, games, *_GAME_TIME_COLUMNS)
        .filter(F.col("week").isNotNull())
        .withColumn("scrimmage_yds", F.col("rush_yds") + F.col("rec_yds"))
        .select(*PLAYER_SEASON_KEY, "game_id", *_GAME_TIME_COLUMNS, "scrimmage_yds")
    )


def game_log(
    lines: DataFrame, games: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Number each player-season's games and add running yards and a three-game rolling average."""
    player_games = materialize(build_player_games(lines, games))
    increments = {"game_no": F.lit(1), "running_yds": F.col("scrimmage_yds")}
    if groups_fit_in_window(player_games, PLAYER_SEASON_KEY, max_group_rows):
        season_window = Window.partitionBy(*PLAYER_SEASON_KEY).orderBy(
            *_kickoff_order()
        )
        running_window = season_window.rowsBetween(Window.unboundedPreceding, 0)
        player_games = player_games.withColumns(
            {
                name: F.sum(column).over(running_window)
                for name, column in increments.items()
            }
        )
        player_games = player_games.withColumn(
            "earlier_yds", F.lag("running_yds", RECENT_FORM_GAMES).over(season_window)
        )
    else:
        blocks = assign_range_blocks(
            player_games, [*PLAYER_SEASON_KEY, *_kickoff_order()], max_group_rows
        )
        player_games = with_blockwise_running_sums(
            blocks, PLAYER_SEASON_KEY, _kickoff_order(), increments
        )
        lagged_totals = player_games.select(
            *PLAYER_SEASON_KEY,
            (F.col("game_no") + RECENT_FORM_GAMES).alias("game_no"),
            F.col("running_yds").alias("earlier_yds"),
        )
        player_games = player_games.join(
            lagged_totals, [*PLAYER_SEASON_KEY, "game_no"], "left"
        )
    recent_yds = F.col("running_yds") - F.zeroifnull("earlier_yds")
    return player_games.select(
        *PLAYER_SEASON_KEY,
        "game_id",
        *_GAME_TIME_COLUMNS,
        F.col("game_no").cast("int"),
        "scrimmage_yds",
        "running_yds",
        (recent_yds / F.least("game_no", F.lit(RECENT_FORM_GAMES))).alias("last3_avg"),
    )


def streaks(
    lines: DataFrame,
    games: DataFrame,
    min_yards: int = 100,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find streaks of two or more consecutive games with at least ``min_yards``, across seasons.

    Uses gaps and islands: games in a streak share the same count of earlier below-threshold games.
    """
    player_games = materialize(
        build_player_games(lines, games).drop("season_type", "week")
    )
    sort_columns = ["season", *_kickoff_order()]
    below_threshold = F.col("scrimmage_yds") < min_yards
    if groups_fit_in_window(player_games, ["player_id"], max_group_rows):
        player_window = Window.partitionBy("player_id").orderBy(*sort_columns)
        player_games = player_games.withColumn(
            "run", F.count_if(below_threshold).over(player_window)
        )
    else:
        blocks = assign_range_blocks(
            player_games, ["player_id", *sort_columns], max_group_rows
        )
        player_games = with_blockwise_running_sums(
            blocks, ["player_id"], sort_columns, {"run": below_threshold.cast("int")}
        )
    game_sort_key = F.struct("season", F.isnull("start_date"), "start_date", "game_id")
    return (
        player_games.filter(~below_threshold)
        .groupBy("player_id", "run")
        .agg(
            F.min(game_sort_key)["game_id"].alias("first_game_id"),
            F.max(game_sort_key)["game_id"].alias("last_game_id"),
            F.min("season").alias("first_season"),
            F.count("*").alias("outings"),
            F.sum("scrimmage_yds").alias("total_yds"),
        )
        .filter("outings > 1")
        .drop("run")
    )


def _kickoff_order() -> list[Column]:
    return [F.asc_nulls_last("start_date"), F.asc("game_id")]
