"""Per-game team totals, and the season summaries and conference rollup derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import (
    CATEGORIES,
    GAME_KEY,
    SCHOOL_SEASON_KEY,
    TEAM_GAME_KEY,
    TEAM_MEASURES,
    get_measure_names,
    get_team_columns,
)
from pressbox.operators import schedule
from pressbox.operators.lines import (
    fractions_as,
    is_clean,
    records,
    is_appearance,
    aggregate_measures,
    sum_yards_by,
)
from pressbox.operators.skew import join_lookup


def compute_team_totals(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate the clean ``lines`` to one row per team-game, with exact ``team_`` totals."""
    return aggregate_measures(lines, TEAM_GAME_KEY, measures).toDF(
        *TEAM_GAME_KEY, *get_team_columns(*measures)
    )


def with_team_totals(
    df: DataFrame, lines: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add exact team-game totals to each row, or nulls if the team-game has none of the measures."""
    return join_lookup(
        df,
        compute_team_totals(lines.filter(records(*measures)), measures),
        TEAM_GAME_KEY,
    )


def aggregate_team_games(lines: DataFrame) -> DataFrame:
    """Aggregate passing, rushing, receiving and defense per team-game. Supports streaming input."""
    known_category_lines = lines.filter(F.col("category").isin(*CATEGORIES))
    return fractions_as(
        compute_team_totals(known_category_lines, TEAM_MEASURES), "double"
    )


def team_category(lines: DataFrame, *categories: str) -> DataFrame:
    """Aggregate the given categories for each team-game with a player appearance in any of them."""
    appearances = lines.filter(is_appearance(*categories))
    return fractions_as(
        compute_team_totals(appearances, get_measure_names(*categories)), "double"
    )


def aggregate_team_returns(lines: DataFrame) -> DataFrame:
    """Aggregate returns per team-game, with punt and kick returns in separate rows."""
    columns_by_stat_type = {
        "NO": "team_returns",
        "YDS": "team_return_yds",
        "TD": "team_return_tds",
    }
    totals = [
        F.zeroifnull(
            F.sum(F.when(F.col("stat_type") == stat_type, F.col("amount")))
        ).alias(name)
        for stat_type, name in columns_by_stat_type.items()
    ]
    returns = lines.filter(is_appearance("puntReturns", "kickReturns"))
    return aggregate_measures(returns, (*TEAM_GAME_KEY, "category"), (), *totals)


def lines_with_team_context(lines: DataFrame) -> DataFrame:
    """Join each clean stat line to its team's totals for that game."""
    totals = aggregate_team_games(lines.filter(records(*TEAM_MEASURES)))
    with_totals = join_lookup(lines.filter(is_clean()), totals, TEAM_GAME_KEY)
    return with_totals.fillna(0, get_team_columns(*TEAM_MEASURES))


def compute_game_yards(lines: DataFrame) -> DataFrame:
    """Sum passing and rushing ``yards`` for each team-game with a stat line for either."""
    return sum_yards_by(lines, TEAM_GAME_KEY, ("pass_yds", "rush_yds"))


def build_season_summaries(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize each school's win-loss record, points and yards per season.

    Yardage only includes games that have box scores for both teams.
    """
    yards = compute_game_yards(lines)
    has_both_box_scores = F.col("gained").isNotNull() & F.col("allowed").isNotNull()
    margin = F.col("points_for") - F.col("points_against")
    return (
        schedule.get_team_results(games)
        .join(yards.toDF(*GAME_KEY, "school", "gained"), [*GAME_KEY, "school"], "left")
        .join(
            yards.toDF(*GAME_KEY, "opponent", "allowed"),
            [*GAME_KEY, "opponent"],
            "left",
        )
        .groupBy(*SCHOOL_SEASON_KEY)
        .agg(
            F.count_if(margin > 0).alias("wins"),
            F.count_if(margin < 0).alias("losses"),
            F.count_if(margin == 0).alias("ties"),
            F.sum("points_for").alias("points_for"),
            F.sum("points_against").alias("points_against"),
            F.count_if(has_both_box_scores).alias("boxed_games"),
            F.sum(F.when(has_both_box_scores, F.col("gained")).otherwise(0)).alias(
                "yds_for"
            ),
            F.sum(F.when(has_both_box_scores, F.col("allowed")).otherwise(0)).alias(
                "yds_against"
            ),
        )
    )


def build_conference_rollup(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Roll up passing and rushing volume by school, conference and season, with a grand total."""
    volume_measures = ("attempts", "pass_yds", "carries", "rush_yds")
    levels = ("season", "conference", "school")
    sums = [F.sum(name).alias(name) for name in volume_measures]
    conference = schedule.select_home_or_away(
        home="home_conference", away="away_conference"
    )
    # Pre-aggregate by school so the rollup expands one row per school instead of one per game.
    school_totals = (
        aggregate_measures(
            lines.filter(is_appearance("passing", "rushing")),
            TEAM_GAME_KEY,
            volume_measures,
        )
        .transform(schedule.with_game, games, "home_conference", "away_conference")
        .withColumn("conference", F.coalesce(conference, F.lit("Unknown")))
        .groupBy(*levels)
        .agg(F.count("*").alias("team_games"), *sums)
    )
    grain = F.lit(["school", "conference", "season", "all"])[
        F.bit_count(F.grouping_id())
    ]
    return (
        school_totals.rollup(*levels)
        .agg(grain.alias("grain"), F.sum("team_games").alias("team_games"), *sums)
        .select("grain", *levels, "team_games", *volume_measures)
        .withColumn(
            "pass_rate", F.try_divide("attempts", F.col("attempts") + F.col("carries"))
        )
    )
