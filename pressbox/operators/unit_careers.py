"""Career aggregates built from stat lines for passers, defenders and people with multiple ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import PLAYER_SEASON_KEY, YARDAGE_MEASURES, get_measure_names
from pressbox.operators import players
from pressbox.operators.lines import records, aggregate_measures
from pressbox.operators.rosters import people

# Minimum pass attempts for a season to qualify as a passer's peak season.
FULL_SEASON_ATTEMPTS = 100


def passer_profiles(
    lines: DataFrame, min_attempts: int = FULL_SEASON_ATTEMPTS
) -> DataFrame:
    """Compute each passer's career totals, rates and most efficient qualifying season."""
    sort_key = F.struct(
        F.round("efficiency", 9).alias("efficiency"), -F.col("season"), "season"
    )
    return (
        players.passer_ratings(lines)
        .groupBy("player_id")
        .agg(
            *_season_range_columns(),
            *_sum_columns(*get_measure_names("passing")),
            F.max(F.when(F.col("attempts") >= min_attempts, sort_key)).alias("peak"),
        )
        .withColumns(players.passing_rates())
        .withColumns(
            {f"peak_{name}": F.col("peak")[name] for name in ("efficiency", "season")}
        )
        .drop("peak")
    )


def build_defender_profiles(lines: DataFrame) -> DataFrame:
    """Compute each defender's career totals, season highs and team shares in games played."""
    return (
        players.player_category(lines, "defensive", "interceptions")
        .groupBy("player_id")
        .agg(
            *_season_range_columns(),
            *_sum_columns(
                "def_games", "def_tot", "def_tfl", "def_sacks", "def_pd", "def_int"
            ),
            F.max("def_tot").alias("def_tot_max"),
            F.max("def_sacks").alias("def_sacks_max"),
            F.try_divide(F.sum("def_tot"), F.sum("team_def_tot")).alias("tackle_share"),
            F.try_divide(F.sum("def_sacks"), F.sum("team_def_sacks")).alias(
                "sack_share"
            ),
        )
    )


def person_careers(lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """Aggregate career yardage per person. An id not on any roster counts as a separate person."""
    return (
        aggregate_measures(
            lines.filter(records(*YARDAGE_MEASURES)),
            PLAYER_SEASON_KEY,
            YARDAGE_MEASURES,
        )
        .groupBy("player_id")
        .agg(*_season_range_columns(), *_sum_columns(*YARDAGE_MEASURES))
        .join(people(rosters), "player_id", "left")
        .groupBy(F.coalesce("person_id", "player_id").alias("person_id"))
        .agg(
            F.count("*").alias("ids_with_yards"),
            F.min("first_season").alias("first_season"),
            F.max("last_season").alias("last_season"),
            *_sum_columns(*YARDAGE_MEASURES),
        )
    )


def _season_range_columns() -> list[Column]:
    return [F.min("season").alias("first_season"), F.max("season").alias("last_season")]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
