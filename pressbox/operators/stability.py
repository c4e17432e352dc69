"""Year-over-year stability of receiving metrics."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import PLAYER_SEASON_KEY
from pressbox.functions.ratios import RECEIVING_RATIOS, receiving_ratios
from pressbox.operators.careers import PRODUCTIVE_RECEPTIONS_THRESHOLD
from pressbox.operators.skew import (
    MAX_GROUP_ROWS,
    with_blockwise_running_sums,
    assign_range_blocks,
)
from pressbox.operators.trajectories import deduplicate_player_seasons
from pressbox.session import materialize

_METRIC_PAIR_KEY = ["metric", "next_metric"]


def metric_stability(
    skill_stats: DataFrame,
    receptions_threshold: int = PRODUCTIVE_RECEPTIONS_THRESHOLD,
    rows_per_block: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Correlate each ratio in a productive season with each ratio in the player's next season.

    Always returns one row per pair of ratios. ``pairs`` counts the season pairs used: those where
    both ratios are defined. ``spearman`` is the rank correlation, with ties assigned their mean
    rank. Both correlations are null if either side has no variance.
    """
    pairs = materialize(_pair_consecutive_seasons(skill_stats, receptions_threshold))
    ranks = materialize(_compute_mean_ranks(pairs, rows_per_block))
    for side in ("earlier", "later"):
        side_ranks = (
            ranks.filter(F.col("side") == side)
            .drop("side")
            .toDF(*_METRIC_PAIR_KEY, side, f"{side}_rank")
        )
        pairs = pairs.join(side_ranks, [*_METRIC_PAIR_KEY, side])
    correlations = pairs.groupBy(*_METRIC_PAIR_KEY).agg(
        F.count("*").alias("pairs"),
        _correlation("earlier", "later").alias("pearson"),
        _correlation("earlier_rank", "later_rank").alias("spearman"),
    )
    pair_structs = [
        F.struct(*map(F.lit, pair)) for pair in product(RECEIVING_RATIOS, repeat=2)
    ]
    metric_pairs = (
        skill_stats.sparkSession.range(1)
        .select(F.inline(F.array(pair_structs)))
        .toDF(*_METRIC_PAIR_KEY)
    )
    return metric_pairs.join(correlations, _METRIC_PAIR_KEY, "left").fillna(
        {"pairs": 0}
    )


def _pair_consecutive_seasons(
    skill_stats: DataFrame, receptions_threshold: int
) -> DataFrame:
    ratios = receiving_ratios(F.try_divide)
    ratio_map = F.map_from_arrays(F.lit(list(ratios)), F.array(*ratios.values()))
    player_seasons = materialize(
        deduplicate_player_seasons(skill_stats).select(
            *PLAYER_SEASON_KEY, "receptions", ratio_map.alias("ratios")
        )
    )
    next_seasons = player_seasons.selectExpr(
        "bigint(season) - 1 AS season", "player_id", "ratios AS next"
    )
    return (
        player_seasons.filter(F.col("receptions") > receptions_threshold)
        .join(next_seasons, list(PLAYER_SEASON_KEY))
        .select(F.explode("ratios").alias("metric", "earlier"), "next")
        .select("metric", "earlier", F.explode("next").alias("next_metric", "later"))
        .dropna()
    )


def _compute_mean_ranks(pairs: DataFrame, rows_per_block: int) -> DataFrame:
    """Compute the mean rank of each distinct value on each side using blockwise running sums."""
    group_keys = [*_METRIC_PAIR_KEY, "side"]
    values = pairs.unpivot(_METRIC_PAIR_KEY, ["earlier", "later"], "side", "value")
    counts = materialize(values.groupBy(*group_keys, "value").count())
    blocks = assign_range_blocks(counts, [*group_keys, "value"], rows_per_block)
    running_counts = with_blockwise_running_sums(
        blocks, group_keys, ["value"], {"up_to": F.col("count")}
    )
    return running_counts.selectExpr(
        *group_keys, "value", "up_to - (count - 1) / 2 AS rank"
    )


def _correlation(x_col: str, y_col: str) -> Column:
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    coefficient = F.try_divide(
        F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
    )
    return F.when(both_vary, F.greatest(F.least(coefficient, F.lit(1.0)), F.lit(-1.0)))
