"""Leaderboards, record books and the distribution of single-game performances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.catalog import (
    MEASURES,
    PLAYER_GAME_KEY,
    PLAYER_SEASON_KEY,
    YARDAGE_MEASURES,
)
from pressbox.operators.lines import (
    fractions_as,
    records,
    aggregate_measures,
    sum_yards_by,
)
from pressbox.operators.skew import join_lookup
from pressbox.session import materialize

LEADER_MEASURES = (*YARDAGE_MEASURES, "receptions", "def_tot", "def_sacks", "def_int")


def rank_season_leaders(
    lines: DataFrame, measures: Sequence[str] = LEADER_MEASURES, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` players per season and measure. Ties share a rank and are all kept.

    Ranks distinct totals instead of players, so a very large tie never ends up in a single task.
    """
    totals = materialize(
        aggregate_measures(
            lines.filter(records(*measures)), PLAYER_SEASON_KEY, measures
        )
        .transform(fractions_as, "double")
        .unpivot(list(PLAYER_SEASON_KEY), list(measures), "measure", "total")
        .withColumn("total", F.col("total").cast("double"))
        .filter("total > 0")
    )
    rank_window = Window.partitionBy("season", "measure").orderBy(F.desc("total"))
    players_ahead = F.sum("count").over(rank_window) - F.col("count")
    ranks = (
        totals.groupBy("season", "measure", "total")
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("leader_rank", players_ahead + 1)
        .filter(F.col("leader_rank") <= top_n)
    )
    return join_lookup(totals, ranks, ["season", "measure", "total"], "inner").select(
        "season", "measure", "player_id", "total", F.col("leader_rank").cast("int")
    )


def performances(lines: DataFrame) -> DataFrame:
    """Return ``yards`` per player, game and category (passing, rushing or receiving)."""
    return sum_yards_by(lines, (*PLAYER_GAME_KEY, "category"), YARDAGE_MEASURES)


def build_record_book(lines: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each school's best single games per yardage measure; ties go to the earlier game."""
    measure = F.map_from_arrays(
        F.lit([MEASURES[name].category for name in YARDAGE_MEASURES]),
        F.lit(list(YARDAGE_MEASURES)),
    )[F.col("category")]
    rank_window = Window.partitionBy("school", "category").orderBy(
        F.desc("yards"), "season", "game_id", "player_id"
    )
    return (
        performances(lines)
        .filter("yards > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("measure", measure)
        .select("school", "measure", "place", "yards", "season", "game_id", "player_id")
    )


def compute_yardage_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate single-game yardage percentiles per season and category, to 0.01% rank error."""
    quantiles = F.percentile_approx(
        "yards", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        performances(lines)
        .groupBy("season", "category")
        .agg(
            F.count("*").alias("performances"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
