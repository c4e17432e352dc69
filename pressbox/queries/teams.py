"""Queries for team aggregates by game and by season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.catalog import TEAM_GAME_KEY
from pressbox.operators import pivots, players, teams
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table


def team_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passing, rushing, receiving and defensive totals per team-game."""
    return teams.aggregate_team_games(read_table(spark, data_dir, "stat_lines"))


def team_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completions, attempts, yards, touchdowns and interceptions thrown per team-game."""
    return teams.team_category(read_table(spark, data_dir, "stat_lines"), "passing")


def team_rushing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carries, rushing yards and rushing touchdowns per team-game."""
    return teams.team_category(read_table(spark, data_dir, "stat_lines"), "rushing")


def team_receiving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receptions, receiving yards and receiving touchdowns per team-game."""
    return teams.team_category(read_table(spark, data_dir, "stat_lines"), "receiving")


def team_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven defensive totals and interceptions per team-game, preserving half sacks."""
    lines = read_table(spark, data_dir, "stat_lines")
    return teams.team_category(lines, "defensive", "interceptions")


def team_interceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defensive interceptions per team-game."""
    return teams.team_category(
        read_table(spark, data_dir, "stat_lines"), "interceptions"
    )


def team_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate punt returns and kick returns per team-game."""
    return teams.aggregate_team_returns(read_table(spark, data_dir, "stat_lines"))


def category_table_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write interceptions pivoted by team-game and return the keys and three main stat columns."""
    lines = read_table(spark, data_dir, "stat_lines")
    pivoted_df = pivots.by_team_game(lines, "interceptions", expected=("YDS", "TD"))
    stored_df = FeedStore.temporary(spark).save("team_interceptions", pivoted_df).read()
    return stored_df.select(*TEAM_GAME_KEY, "stat_int", "stat_yds", "stat_td")


def lines_with_team_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean stat line with its team's nineteen totals for that game."""
    return teams.lines_with_team_context(read_table(spark, data_dir, "stat_lines"))


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each school's season: record, points, and yards gained and allowed."""
    return teams.build_season_summaries(
        read_table(spark, data_dir, "games"), read_table(spark, data_dir, "stat_lines")
    )


def target_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of receiving yards among players per school and season."""
    return players.compute_target_concentration(
        read_table(spark, data_dir, "stat_lines")
    )


def conference_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up passing and rushing volume by school, conference and season, with subtotals."""
    return teams.build_conference_rollup(
        read_table(spark, data_dir, "stat_lines"), read_table(spark, data_dir, "games")
    )
