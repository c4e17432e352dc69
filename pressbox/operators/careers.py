"""Receiver peak-season and career statistics, from season totals in the ``skill_stats`` schema.

Careers are keyed by player id and exact name, so each spelling of a name is a separate career.
``pressbox.operators.trajectories`` keys on the id alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions.ratios import RECEIVING_RATIOS, receiving_ratios
from pressbox.operators.skew import join_lookup
from pressbox.schemas import SKILL_STATS
from pressbox.session import materialize

CAREER_KEY = ("player_id", "player_name")
SEASON_ROW_KEY = ("season", *CAREER_KEY, "school")
SKILL_MEASURES = tuple(name for name in SKILL_STATS.names if name not in SEASON_ROW_KEY)

# A receiver counts as productive if they exceed this many receptions in any season.
PRODUCTIVE_RECEPTIONS_THRESHOLD = 30
# Careers ending in or before this season are incomplete: they began before the data starts.
PARTIAL_CAREER_CUTOFF_SEASON = 2005

_PEAK_MEASURES = (
    "rush_yds",
    "receptions",
    "rec_yds",
    "rec_tds",
    "punt_return_yds",
    "kick_return_yds",
    *RECEIVING_RATIOS,
)


def compute_market_shares(skill_stats: DataFrame) -> DataFrame:
    """Return each row's receiving ratios and the last season of the player's career."""
    last_seasons = skill_stats.groupBy(*CAREER_KEY).agg(
        F.max("season").alias("max_season")
    )
    return (
        join_lookup(skill_stats, last_seasons, CAREER_KEY)
        .withColumns(receiving_ratios())
        .select(*SEASON_ROW_KEY, *RECEIVING_RATIOS, "max_season")
    )


def compute_season_peaks(
    skill_stats: DataFrame, receptions_threshold: int = PRODUCTIVE_RECEPTIONS_THRESHOLD
) -> DataFrame:
    """Return each productive receiver's maximum per measure, possibly from different seasons.

    A 0/0 ratio in any season makes the peak undefined, which excludes the receiver.
    """
    return _select_peaks(_aggregate_careers(skill_stats), receptions_threshold)


def compute_career_totals(
    skill_stats: DataFrame, cutoff_season: int = PARTIAL_CAREER_CUTOFF_SEASON
) -> DataFrame:
    """Return career totals and the receiving ratios computed from them."""
    return _totals(_aggregate_careers(skill_stats), cutoff_season)


def build_receiver_profiles(
    skill_stats: DataFrame,
    receptions_threshold: int = PRODUCTIVE_RECEPTIONS_THRESHOLD,
    cutoff_season: int = PARTIAL_CAREER_CUTOFF_SEASON,
) -> DataFrame:
    """Join season peaks to career totals on player id (many-to-many), scanning the input once."""
    summaries = materialize(_aggregate_careers(skill_stats))
    join_condition = F.col("player_id_max") == F.col("player_id_career")
    return (
        _select_peaks(summaries, receptions_threshold)
        .join(_totals(summaries, cutoff_season), join_condition)
        .drop("player_id_career")
    )


def _aggregate_careers(skill_stats: DataFrame) -> DataFrame:
    """Aggregate by career. Spark sorts NaN above all numbers, so any NaN propagates to the max."""
    return (
        skill_stats.withColumns(receiving_ratios())
        .groupBy(*CAREER_KEY)
        .agg(
            F.max("season").alias("last_season"),
            *(F.max(name).alias(f"{name}_max") for name in _PEAK_MEASURES),
            *(F.sum(name).alias(name) for name in SKILL_MEASURES),
        )
    )


def _select_peaks(summaries: DataFrame, receptions_threshold: int) -> DataFrame:
    peak_columns = [f"{name}_max" for name in _PEAK_MEASURES]
    return (
        summaries.filter(F.col("receptions_max") > receptions_threshold)
        .dropna(subset=peak_columns)
        .select(
            *(F.col(name).alias(f"{name}_max") for name in CAREER_KEY), *peak_columns
        )
    )


def _totals(summaries: DataFrame, cutoff_season: int) -> DataFrame:
    player_measures = [name for name in SKILL_MEASURES if not name.startswith("team_")]
    output_columns = ("player_id", *player_measures, *RECEIVING_RATIOS)
    return (
        summaries.filter(F.col("last_season") > cutoff_season)
        .withColumns(receiving_ratios())
        .select(*(F.col(name).alias(f"{name}_career") for name in output_columns))
    )
