"""Player queries at the stat line, game and season level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.catalog import PLAYER_SEASON_KEY, TEAM_MEASURES, get_team_columns
from pressbox.operators import (
    game_logs,
    identity,
    leaders,
    participation,
    pivots,
    players,
)
from pressbox.operators.lines import parse_stat_lines
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table


def typed_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse clean, catalogued stat lines into named numeric measures, each with a validity flag."""
    return parse_stat_lines(_lines(spark, data_dir))


def player_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passer's season totals, with team completions in games where they passed."""
    return players.player_category(_lines(spark, data_dir), "passing")


def player_rushing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rusher's season totals, with team rushing totals in games where they rushed."""
    return players.player_category(_lines(spark, data_dir), "rushing")


def player_receiving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receiver season totals, with team receiving and pass attempts in their games."""
    return players.player_category(_lines(spark, data_dir), "receiving")


def player_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute defender season totals, preserving half sacks, with team totals in their games."""
    return players.player_category(
        _lines(spark, data_dir), "defensive", "interceptions"
    )


def player_interceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interceptions per player-season, and the number of games in which they occurred."""
    return players.player_category(_lines(spark, data_dir), "interceptions")


def player_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punt and kick return totals per player-season."""
    return players.compute_player_totals(
        _lines(spark, data_dir), "puntReturns", "kickReturns"
    )


def player_punt_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each punt returner's returns, yards and touchdowns per season."""
    return players.compute_player_totals(_lines(spark, data_dir), "puntReturns")


def player_kick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each kick returner's returns, yards and touchdowns per season."""
    return players.compute_player_totals(_lines(spark, data_dir), "kickReturns")


def player_fumbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fumble totals per player-season."""
    return players.compute_player_totals(_lines(spark, data_dir), "fumbles")


def player_season_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a master table that is safe to sum: one row per player-season, fractions preserved."""
    return players.player_seasons(
        _lines(spark, data_dir), one_identity=True, keep_fractions=True
    )


def category_table_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table of fumbles per player-season, and return its main columns."""
    wide_df = pivots.by_player_season(
        _lines(spark, data_dir), "fumbles", expected=("LOST", "REC")
    )
    stored_df = FeedStore.temporary(spark).save("player_fumbles", wide_df).read()
    return stored_df.select(
        *PLAYER_SEASON_KEY,
        "games",
        "stat_fum",
        "stat_lost",
        "stat_rec",
        *get_team_columns(*TEAM_MEASURES),
    )


def games_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's games three ways: per category, as published, and with any stat line."""
    return players.games_played(_lines(spark, data_dir))


def primary_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the name and school pair with the most games for each player-season."""
    return identity.primary_identities(_lines(spark, data_dir))


def school_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who changed school between seasons, with their yards before and after."""
    return identity.find_transfers(_lines(spark, data_dir))


def receiving_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's share of team yards in their own games and over the full season."""
    return players.receiving_shares(_lines(spark, data_dir))


def defense_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defender's share of team tackles, sacks, tackles for loss and passes defended."""
    return players.compute_defense_shares(_lines(spark, data_dir))


def passer_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passer's season rating using the college passing efficiency formula."""
    return players.passer_ratings(_lines(spark, data_dir))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's top ten, including ties, in the main offensive and defensive measures."""
    return leaders.rank_season_leaders(_lines(spark, data_dir))


def school_record_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each school's top three single-game passing, rushing and receiving performances."""
    return leaders.build_record_book(_lines(spark, data_dir))


def approx_yardage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of single-game yardage for each season."""
    return leaders.compute_yardage_quantiles(_lines(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per category, by season and overall, from stored sketches."""
    sketches_df = participation.build_player_sketches(_lines(spark, data_dir))
    return participation.estimate_distinct_players(
        FeedStore.temporary(spark).save("sketches", sketches_df).read()
    )


def player_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rusher's and receiver's yards by game, with running totals and recent form."""
    return game_logs.game_log(
        _lines(spark, data_dir), read_table(spark, data_dir, "games")
    )


def hundred_yard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive games with at least 100 yards from scrimmage."""
    return game_logs.streaks(
        _lines(spark, data_dir), read_table(spark, data_dir, "games")
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_lines")
