"""Predict positions from a season's box scores, for players missing from the rosters."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import MEASURES, PLAYER_SEASON_KEY
from pressbox.functions.text import position
from pressbox.operators.lines import fractions_as, records, aggregate_measures
from pressbox.session import materialize

POSITIONS = ["QB", "RB", "WR", "TE", "DL", "LB", "DB"]

# Rates distinguish positions regardless of playing time. Values are (numerator, denominator).
RATE_FEATURES = {
    "yds_per_catch": ("rec_yds", "receptions"),
    "catches_per_carry": ("receptions", "carries"),
    "sacks_per_tackle": ("def_sacks", "def_tot"),
    "losses_per_tackle": ("def_tfl", "def_tot"),
    "hurries_per_tackle": ("def_qb_hur", "def_tot"),
    "breakups_per_tackle": ("def_pd", "def_tot"),
}


def get_position_labels(rosters: DataFrame) -> DataFrame:
    """Return the roster position of each player-season listed at exactly one of ``POSITIONS``."""
    return (
        rosters.filter(position().isin(POSITIONS))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.min(position()).alias("roster_position"), F.max(position()).alias("other")
        )
        .filter("roster_position = other")
        .drop("other")
    )


def predict_positions(
    lines: DataFrame, rosters: DataFrame, last_training_season: int = 2017
) -> DataFrame:
    """Train a random forest through ``last_training_season`` and classify later player-seasons.

    Predictions are null if there is no training data.
    """
    examples = materialize(
        aggregate_measures(
            lines.filter(records(*MEASURES)), PLAYER_SEASON_KEY, list(MEASURES)
        )
        .transform(fractions_as, "double")
        .withColumns(
            {
                name: F.zeroifnull(F.try_divide(*operands))
                for name, operands in RATE_FEATURES.items()
            }
        )
        .join(get_position_labels(rosters), list(PLAYER_SEASON_KEY), "left")
    )
    features_df = VectorAssembler(
        inputCols=[*MEASURES, *RATE_FEATURES], outputCol="features"
    ).transform(examples)
    is_training = F.col("season") <= last_training_season
    train_df = features_df.filter(is_training).dropna(subset="roster_position")
    test_df = features_df.filter(~is_training)
    if train_df.isEmpty():
        prediction = F.lit(None).cast("string")
    else:
        label = F.array_position(F.lit(POSITIONS), F.col("roster_position")) - 1
        classifier = RandomForestClassifier(
            numTrees=12, maxDepth=8, featureSubsetStrategy="0.5", seed=1
        )
        test_df = classifier.fit(train_df.withColumn("label", label)).transform(test_df)
        prediction = F.lit(POSITIONS)[F.col("prediction").cast("int")]
    return test_df.select(
        *PLAYER_SEASON_KEY, "roster_position", prediction.alias("predicted_position")
    )
