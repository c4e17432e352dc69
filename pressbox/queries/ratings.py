"""Queries for team ratings and opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.operators import elo, ratings, schedule
from pressbox.sources import feeds
from pressbox.sources.tables import read_table


def simple_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by mean scoring margin, adjusted for strength of schedule."""
    return ratings.simple_ratings(read_table(spark, data_dir, "games"))


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each season's connected components of schools, within which ratings are comparable."""
    return schedule.find_schedule_components(read_table(spark, data_dir, "games"))


def weekly_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's Elo rating before and after every week in which it played."""
    return elo.weekly_ratings(read_table(spark, data_dir, "games"))


def opponent_adjusted_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's yards gained and allowed per game, adjusted for opponent strength."""
    return ratings.adjusted_yards(read_table(spark, data_dir, "stat_lines"))


def opponent_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean opponent rating per player-season for passing, rushing and receiving."""
    return ratings.compute_opponent_strength(
        read_table(spark, data_dir, "stat_lines"),
        read_table(spark, data_dir, "games"),
        read_table(spark, data_dir, "team_ratings"),
    )


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ratings of each school's past and remaining opponents."""
    return ratings.compute_schedule_strength(
        read_table(spark, data_dir, "games"),
        read_table(spark, data_dir, "team_ratings"),
    )


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings that the provider has added or revised relative to the stored table."""
    responses = read_table(spark, data_dir, "rating_payloads")
    landed_ratings = feeds.RATINGS.read(responses)
    return ratings.find_rating_revisions(
        read_table(spark, data_dir, "team_ratings"), landed_ratings
    )
