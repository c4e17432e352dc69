"""Queries for market shares, season peaks and career statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.operators import (
    ages,
    careers,
    marts,
    players,
    stability,
    trajectories,
    unit_careers,
)
from pressbox.plans.publish import profile_receivers
from pressbox.schemas import SKILL_STATS
from pressbox.session import create_scratch_folder
from pressbox.sources.csv_files import write_csv
from pressbox.sources.tables import read_table


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receiving market shares and estimated yards per route for each player-season."""
    return careers.compute_market_shares(_read_skill_seasons(spark, data_dir))


def season_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each productive receiver's peak single-season stats and market shares."""
    return careers.compute_season_peaks(_read_skill_seasons(spark, data_dir))


def career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's career totals and career market shares."""
    return careers.compute_career_totals(_read_skill_seasons(spark, data_dir))


def receiver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export season totals as CSV and build receiver peak and career profiles from the export."""
    export_path = f"{create_scratch_folder(spark, 'csv')}/skill_stats"
    write_csv(_read_skill_seasons(spark, data_dir), export_path)
    return profile_receivers(spark, export_path)


def receiver_profile_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build receiver peak and career profiles directly from the stored stat lines."""
    lines = read_table(spark, data_dir, "stat_lines")
    master = players.player_seasons(lines, columns=SKILL_STATS.names)
    return careers.build_receiver_profiles(marts.skill_stats(master))


def receiver_profile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build exactly one profile per productive receiver, across name and school changes."""
    return trajectories.receiver_profiles(_read_skill_seasons(spark, data_dir))


def rusher_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rusher's career totals and peak share of team rushing."""
    return trajectories.build_rusher_profiles(_read_skill_seasons(spark, data_dir))


def passer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passer's career totals and efficiency, and their most efficient full season."""
    return unit_careers.passer_profiles(read_table(spark, data_dir, "stat_lines"))


def defender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defender's career totals, best seasons and shares of team tackles and sacks."""
    return unit_careers.build_defender_profiles(
        read_table(spark, data_dir, "stat_lines")
    )


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate career yardage per person, across all player IDs linked through the rosters."""
    return unit_careers.person_careers(
        read_table(spark, data_dir, "stat_lines"),
        read_table(spark, data_dir, "rosters"),
    )


def breakout_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each receiver's first season as a main target, and how early in their career it was."""
    return trajectories.find_breakout_seasons(_read_skill_seasons(spark, data_dir))


def share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's yardage share, with its season rank and year-over-year change."""
    return trajectories.compute_share_trends(_read_skill_seasons(spark, data_dir))


def metric_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each receiving ratio in a productive season predicts each in the next."""
    return stability.metric_stability(_read_skill_seasons(spark, data_dir))


def receiver_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join productive receivers to the manually maintained age table, one row per receiver."""
    return ages.join_receiver_ages(
        _read_skill_seasons(spark, data_dir), read_table(spark, data_dir, "player_ages")
    )


def prospect_board(
    spark: SparkSession, data_dir: str, age_season: int | None = None
) -> DataFrame:
    """List receivers of known age with their dominator ratings and breakout ages."""
    ages_df = read_table(spark, data_dir, "player_ages")
    return ages.prospect_board(
        _read_skill_seasons(spark, data_dir), ages_df, age_season
    )


def fuzzy_name_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names in the age table to players, tolerating suffixes, punctuation and typos."""
    return ages.match_player_names(
        read_table(spark, data_dir, "player_ages"), _read_skill_seasons(spark, data_dir)
    )


def _read_skill_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_seasons")
