"""Predict the home team's win probability from both teams' previous-season ratings."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.operators.ratings import provider_ratings
from pressbox.operators.skew import join_lookup
from pressbox.session import materialize

FEATURES = ["rating_lead", "at_neutral_site"]

# Variance of the Gaussian prior on the weights. The prior is weak for the rating lead, but
# prevents overfitting to a handful of neutral-site games.
_PRIOR_VARIANCE = 0.1
# Log-odds are clipped to this magnitude so that probabilities never reach 0 or 1.
_MAX_LOG_ODDS = 20.0


def build_matchup_features(games: DataFrame, team_ratings: DataFrame) -> DataFrame:
    """Build features for games between rated teams. ``home_won`` is null if tied or unplayed."""
    previous_ratings = provider_ratings(team_ratings).withColumn(
        "season", F.col("season") + 1
    )
    home_points = F.col("home_points")
    away_points = F.col("away_points")
    matchups = games.select(
        "game_id",
        "season",
        "home_team",
        "away_team",
        F.when(home_points != away_points, home_points > away_points).alias("home_won"),
        F.col("neutral_site").eqNullSafe(True).cast("double").alias("at_neutral_site"),
    ).distinct()
    for side in ("home", "away"):
        join_keys = ("season", f"{side}_team")
        matchups = join_lookup(
            matchups, previous_ratings.toDF(*join_keys, f"{side}_rating"), join_keys
        )
    return (
        matchups.withColumn("rating_lead", F.col("home_rating") - F.col("away_rating"))
        .filter(F.col("rating_lead").isNotNull())
        .select("game_id", "season", "home_won", *FEATURES)
    )


def predict_win_probabilities(
    games: DataFrame, team_ratings: DataFrame, last_training_season: int = 2016
) -> DataFrame:
    """Train a logistic regression through ``last_training_season`` and apply it to later games.

    Predictions are null if there is no training data.
    """
    matchups = materialize(build_matchup_features(games, team_ratings))
    is_training = F.col("season") <= last_training_season
    win_prob = _fit_logistic_model(
        matchups.filter(is_training).dropna(subset="home_won")
    ).alias("home_win_prob")
    return matchups.filter(~is_training).select(
        "game_id", "season", "home_won", win_prob
    )


def _fit_logistic_model(train_df: DataFrame) -> Column:
    num_games, num_wins = train_df.agg(F.count("*"), F.count_if("home_won")).first()
    if not num_games:
        return F.lit(None).cast("double")
    if num_wins in (0, num_games):
        return F.lit((num_wins + 1) / (num_games + 2))
    features_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        train_df
    )
    regression = LogisticRegression(
        regParam=1 / (num_games * _PRIOR_VARIANCE), standardization=False
    )
    model = regression.fit(
        features_df.withColumn("label", F.col("home_won").cast("double"))
    )
    weights = zip(FEATURES, model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(F.col(name) * weight for name, weight in weights)
    clipped_log_odds = F.greatest(
        F.lit(-_MAX_LOG_ODDS), F.least(F.lit(_MAX_LOG_ODDS), log_odds)
    )
    return 1 / (1 + F.exp(-clipped_log_odds))
