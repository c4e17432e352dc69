"""Cluster skill players into archetypes by their distribution of touch types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.operators.trajectories import deduplicate_player_seasons
from pressbox.session import materialize

# Maps each touch type to the column that holds its share of career touches.
TOUCH_SHARE_COLUMNS = {
    "carries": "carry_mix",
    "receptions": "reception_mix",
    "punt_returns": "punt_mix",
    "kick_returns": "kick_mix",
}
# Maximum fraction of unexplained variance for a clustering to count as a good fit.
GOOD_FIT_THRESHOLD = 0.1


def compute_touch_shares(
    skill_stats: DataFrame, touches_threshold: int = 30
) -> DataFrame:
    """Return career touches and the share of each type for players above ``touches_threshold``."""
    return (
        deduplicate_player_seasons(skill_stats)
        .groupBy("player_id")
        .agg(*(F.sum(name).alias(name) for name in TOUCH_SHARE_COLUMNS))
        .withColumn("touches", sum(map(F.col, TOUCH_SHARE_COLUMNS)))
        .filter(F.col("touches") > touches_threshold)
        .select(
            "player_id",
            "touches",
            *(
                F.try_divide(name, "touches").alias(share_col)
                for name, share_col in TOUCH_SHARE_COLUMNS.items()
            ),
        )
    )


def cluster_archetypes(
    skill_stats: DataFrame, num_clusters: int = 5, max_attempts: int = 5
) -> DataFrame:
    """Cluster touch shares with k-means, restarting if a cluster is empty or the fit is poor."""
    players = materialize(compute_touch_shares(skill_stats))
    share_cols = list(TOUCH_SHARE_COLUMNS.values())
    (total_sum_squares,) = players.agg(
        sum(map(F.var_pop, share_cols)) * F.count("*")
    ).first()
    if not total_sum_squares:
        return players.withColumn("archetype", F.lit(0))

    def evaluate_fit(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return (
            num_clusters - num_nonempty,
            model.summary.trainingCost / total_sum_squares,
        )

    features_df = VectorAssembler(inputCols=share_cols, outputCol="features").transform(
        players
    )
    models = []
    for attempt in range(max_attempts):
        models.append(
            KMeans(
                k=num_clusters, seed=attempt, initSteps=2 + attempt, maxIter=100
            ).fit(features_df)
        )
        if evaluate_fit(models[-1]) <= (0, GOOD_FIT_THRESHOLD):
            break
    best_model = min(models, key=evaluate_fit).setPredictionCol("archetype")
    return best_model.transform(features_df).drop("features")
