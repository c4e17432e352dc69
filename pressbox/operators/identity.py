"""Player identity resolution: the names and schools for each id, and transfers between schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.catalog import PLAYER_GAME_KEY, PLAYER_SEASON_KEY
from pressbox.operators.lines import is_clean, aggregate_measures

IDENTITY_COLUMNS = (*PLAYER_SEASON_KEY, "player_name", "school")


def primary_identities(lines: DataFrame) -> DataFrame:
    """Apply ``select_most_frequent_identities`` to the clean lines from all categories."""
    return select_most_frequent_identities(lines.filter(is_clean()))


def select_most_frequent_identities(appearances: DataFrame) -> DataFrame:
    """Return the identity with the most games in each player-season.

    Ties are broken by name (ascending, nulls last), then by school (ascending).
    """
    sort_key = F.struct(
        -F.col("identity_games"),
        F.isnull("player_name"),
        "player_name",
        "school",
        "identity_games",
    )
    return (
        appearances.groupBy(*IDENTITY_COLUMNS)
        .agg(F.count_distinct("game_id").alias("identity_games"))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.min(sort_key).alias("main"), F.count("*").alias("identities"))
        .select(
            *PLAYER_SEASON_KEY,
            "main.player_name",
            "main.school",
            "main.identity_games",
            "identities",
        )
    )


def find_transfers(lines: DataFrame) -> DataFrame:
    """Return the seasons in which a player's primary school changed from their previous season."""
    total_yards = F.sum(F.col("rush_yds") + F.col("rec_yds"))
    player_seasons = (
        aggregate_measures(lines, PLAYER_GAME_KEY, ("rush_yds", "rec_yds"))
        .groupBy(*PLAYER_SEASON_KEY, "school")
        .agg(F.count("*").alias("games"), total_yards.alias("yards"))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.min(F.struct(-F.col("games"), "school"))["school"].alias("school"),
            F.sum("yards").alias("yards"),
        )
    )
    career_window = Window.partitionBy("player_id").orderBy("season")
    return player_seasons.select(
        "player_id",
        "season",
        F.lag("season").over(career_window).alias("prev_season"),
        F.lag("school").over(career_window).alias("from_school"),
        F.col("school").alias("to_school"),
        F.lag("yards").over(career_window).alias("yds_before"),
        F.col("yards").alias("yds_after"),
    ).filter(F.col("from_school") != F.col("to_school"))
