"""Predict a receiver's yards for the next season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.operators.trajectories import deduplicate_player_seasons
from pressbox.session import materialize

FEATURES = (
    "rec_yds",
    "receptions",
    "mean_yds",
    "yds_per_game",
    "experience",
    "games",
    "rush_yds",
)
# Ridge penalty strength, as a number of pseudo-observations that fit the baseline exactly.
PRIOR_EXAMPLES = 100


def build_examples(skill_stats: DataFrame) -> DataFrame:
    """Build point-in-time features for each player-season with a reception.

    The label, ``actual_yds``, is the next season's receiving yards.
    """
    career_window = Window.partitionBy("player_id").orderBy("season")
    derived_features = {
        "mean_yds": F.avg("rec_yds").over(career_window),
        "experience": F.count("*").over(career_window),
        "yds_per_game": F.col("rec_yds") / F.greatest("games", F.lit(1)),
    }
    return (
        deduplicate_player_seasons(skill_stats)
        .withColumns(
            {
                **derived_features,
                "actual_yds": F.max("rec_yds").over(career_window.rangeBetween(1, 1)),
            }
        )
        .filter("receptions > 0")
        .select("player_id", "season", "actual_yds", *FEATURES)
    )


def next_season_yards(
    skill_stats: DataFrame, last_training_season: int = 2015
) -> DataFrame:
    """Train a linear model through ``last_training_season`` and apply it to later seasons.

    A baseline regression on the season's yards is corrected by a ridge regression of its residuals
    on all features. Regularization keeps the correction small until enough examples support it.
    Predictions are null if there is no training data.
    """
    examples = materialize(build_examples(skill_stats)).withColumn(
        "predicted_yds", F.lit(0.0)
    )
    is_training = F.col("season") <= last_training_season
    for feature_cols, prior_examples in ((["rec_yds"], 0), (FEATURES, PRIOR_EXAMPLES)):
        train_df = examples.filter(is_training).withColumn(
            "label", F.expr("actual_yds - predicted_yds")
        )
        correction = _fit_linear_model(
            train_df.dropna(subset="label"), feature_cols, prior_examples
        )
        examples = examples.withColumn(
            "predicted_yds", F.col("predicted_yds") + correction
        )
    return examples.filter(~is_training).select(
        "player_id", "season", "actual_yds", "predicted_yds"
    )


def _fit_linear_model(
    train_df: DataFrame, feature_cols: Sequence[str], prior_examples: int
) -> Column:
    num_examples, mean, stddev = train_df.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if not stddev:
        return F.lit(mean).cast("double")
    # Spark divides the penalty by the standard deviation of the labels.
    regression = LinearRegression(
        solver="normal", regParam=stddev * prior_examples / num_examples
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = regression.fit(assembler.transform(train_df))
    weights = zip(feature_cols, model.coefficients.toArray().tolist())
    return model.intercept + sum(F.col(name) * weight for name, weight in weights)
