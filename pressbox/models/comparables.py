"""Find the most similar careers for each productive receiver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import get_measure_names
from pressbox.operators.careers import PRODUCTIVE_RECEPTIONS_THRESHOLD
from pressbox.operators.neighbors import nearest_neighbors
from pressbox.operators.trajectories import deduplicate_player_seasons
from pressbox.session import materialize


def build_career_features(skill_stats: DataFrame) -> DataFrame:
    """Return productive receivers' career totals and season highs in receptions, yards and TDs."""
    receiving_cols = get_measure_names("receiving")
    return (
        deduplicate_player_seasons(skill_stats)
        .groupBy("player_id")
        .agg(
            *(F.sum(name).alias(f"{name}_career") for name in receiving_cols),
            *(F.max(name).alias(f"{name}_max") for name in receiving_cols),
        )
        .filter(F.col("receptions_max") > PRODUCTIVE_RECEPTIONS_THRESHOLD)
    )


def find_similar_receivers(skill_stats: DataFrame, num_neighbors: int = 5) -> DataFrame:
    """Find each receiver's exact nearest neighbors on career features scaled to unit variance."""
    receivers = materialize(build_career_features(skill_stats))
    feature_cols = receivers.drop("player_id").columns
    stddevs = receivers.agg(*map(F.stddev_pop, feature_cols)).first()
    scaled_cols = [
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(feature_cols, stddevs)
    ]
    points = receivers.select(
        F.col("player_id").alias("id"), F.array(*scaled_cols).alias("point")
    )
    return nearest_neighbors(points, num_neighbors).withColumnRenamed("id", "player_id")
