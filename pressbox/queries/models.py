"""Queries for projection, classification, clustering and similarity models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.models import archetypes, comparables, positions, projection, wins
from pressbox.sources.tables import read_table


def next_season_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each receiver's next-season yards with a model trained on seasons up to 2015."""
    return projection.next_season_yards(read_table(spark, data_dir, "skill_seasons"))


def position_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's position from box scores with a model trained on seasons up to 2017."""
    return positions.predict_positions(
        read_table(spark, data_dir, "stat_lines"),
        read_table(spark, data_dir, "rosters"),
    )


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster skill players into five archetypes by usage."""
    return archetypes.cluster_archetypes(read_table(spark, data_dir, "skill_seasons"))


def similar_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar careers for each productive receiver."""
    return comparables.find_similar_receivers(
        read_table(spark, data_dir, "skill_seasons")
    )


def win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's home win probability with a model trained on seasons up to 2016."""
    return wins.predict_win_probabilities(
        read_table(spark, data_dir, "games"),
        read_table(spark, data_dir, "team_ratings"),
    )
