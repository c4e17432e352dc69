"""The three data marts derived from the master table. None filters players by position.

Rows with a null player name have an incomplete key, so they appear only in the master table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressbox.catalog import PLAYER_SEASON_KEY
from pressbox.schemas import DEFENSE_STATS, QB_STATS, SKILL_STATS

NAMED_SEASON_KEY = (*PLAYER_SEASON_KEY, "player_name")


def skill_stats(player_seasons: DataFrame) -> DataFrame:
    """Select rushing, receiving, fumble and return stats, plus the market share denominators."""
    return _filter_named_players(player_seasons).select(*SKILL_STATS.names)


def qb_stats(player_seasons: DataFrame) -> DataFrame:
    """Sum passing, rushing and fumble stats across a player's schools in each season."""
    return _sum_across_schools(player_seasons, QB_STATS)


def defense_stats(player_seasons: DataFrame) -> DataFrame:
    """Sum individual and team defensive stats across a player's schools in each season."""
    return _sum_across_schools(player_seasons, DEFENSE_STATS)


def _filter_named_players(player_seasons: DataFrame) -> DataFrame:
    return player_seasons.filter(F.col("player_name").isNotNull())


def _sum_across_schools(
    player_seasons: DataFrame, mart_schema: StructType
) -> DataFrame:
    """Sum across schools. Each row has the full totals, so two schools in a season double-count."""
    sums = [
        F.sum(name).alias(name)
        for name in mart_schema.names
        if name not in NAMED_SEASON_KEY
    ]
    return _filter_named_players(player_seasons).groupBy(*NAMED_SEASON_KEY).agg(*sums)
