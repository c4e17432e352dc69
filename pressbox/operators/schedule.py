"""Views of the stored schedule. Rows with the same ``game_id`` are duplicates and count once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import GAME_KEY
from pressbox.operators.components import connected_components
from pressbox.operators.skew import join_lookup


def with_game(rows: DataFrame, games: DataFrame, *columns: str) -> DataFrame:
    """Left join each game's home team, away team and given columns; null for unscheduled games."""
    return join_lookup(
        rows,
        games.select(*GAME_KEY, "home_team", "away_team", *columns).distinct(),
        GAME_KEY,
    )


def select_home_or_away(*, home: str, away: str) -> Column:
    """Select the ``home`` or ``away`` column to match the row's school; null if it is neither team."""
    school = F.col("school")
    return F.when(school == F.col("home_team"), F.col(home)).when(
        school == F.col("away_team"), F.col(away)
    )


def get_team_results(games: DataFrame) -> DataFrame:
    """Return the rows of ``explode_team_fixtures`` that have a final score."""
    return explode_team_fixtures(games.filter(_was_played()))


def explode_team_fixtures(games: DataFrame) -> DataFrame:
    """Explode each game between distinct teams into two rows, one per team."""

    def build_team_struct(side: str, opponent_side: str) -> Column:
        return F.struct(
            F.col(f"{side}_team").alias("school"),
            F.col(f"{opponent_side}_team").alias("opponent"),
            F.col(f"{side}_points").cast("bigint").alias("points_for"),
            F.col(f"{opponent_side}_points").cast("bigint").alias("points_against"),
        )

    game_cols = (*GAME_KEY, "season_type", "week")
    return (
        games.filter("home_team != away_team")
        .select(*game_cols, "home_team", "away_team", "home_points", "away_points")
        .distinct()
        .select(
            *game_cols,
            F.inline(
                F.array(
                    build_team_struct("home", "away"), build_team_struct("away", "home")
                )
            ),
        )
    )


def find_schedule_components(games: DataFrame) -> DataFrame:
    """Find each season's connected components, labelled by their alphabetically first school."""
    edges = games.filter(_was_played()).select("season", "home_team", "away_team")
    components = connected_components(
        edges, "home_team", "away_team", within=["season"]
    )
    return components.withColumnRenamed("node", "school")


def _was_played() -> Column:
    has_scores = F.col("home_points").isNotNull() & F.col("away_points").isNotNull()
    return has_scores & (F.col("home_team") != F.col("away_team"))
