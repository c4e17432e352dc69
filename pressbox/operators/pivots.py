"""Pivot one category into a wide table with a column per stat type, including uncatalogued ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import (
    FRACTIONAL_CATEGORY,
    PAIR_MEASURE,
    PLAYER_GAME_KEY,
    PLAYER_SEASON_KEY,
    TEAM_GAME_KEY,
    TEAM_MEASURES,
    get_stat_types,
    get_team_columns,
)
from pressbox.functions.text import column_names
from pressbox.functions.values import DECIMAL_TYPE
from pressbox.operators.lines import fractions_as, is_clean, aggregate_measures
from pressbox.operators.teams import with_team_totals


def by_team_game(
    lines: DataFrame, category: str, expected: Sequence[str] = ()
) -> DataFrame:
    """Sum each stat type of the category per team-game, into columns named ``stat_<type>``.

    Catalogued and ``expected`` types get a column even if they never occur. A sum is null where
    there is no line of its type.
    """
    sum_exprs = _sum_by_stat_type(lines, category, expected)
    return fractions_as(
        aggregate_measures(
            _filter_category(lines, category), TEAM_GAME_KEY, (), *sum_exprs.values()
        ),
        "double",
    )


def by_player_season(
    lines: DataFrame, category: str, expected: Sequence[str] = ()
) -> DataFrame:
    """Pivot stat types per player-season, adding games played and all team totals in those games."""
    sum_exprs = _sum_by_stat_type(lines, category, expected)
    player_games = aggregate_measures(
        _filter_category(lines, category), PLAYER_GAME_KEY, (), *sum_exprs.values()
    )
    season_totals = (
        with_team_totals(player_games, lines, TEAM_MEASURES)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.count("*").alias("games"),
            *(F.sum(name).alias(name) for name in sum_exprs),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in get_team_columns(*TEAM_MEASURES)
            ),
        )
    )
    return fractions_as(season_totals, "double")


def _filter_category(lines: DataFrame, category: str) -> DataFrame:
    return lines.filter(F.col("category") == category)


def _sum_by_stat_type(
    lines: DataFrame, category: str, expected: Sequence[str]
) -> dict[str, Column]:
    known_types = [*get_stat_types(category), *expected]
    distinct_types = (
        _filter_category(lines, category)
        .filter(is_clean())
        .select("stat_type")
        .distinct()
    )
    observed_types = sorted(row.stat_type for row in distinct_types.collect())

    decimal_amount = F.coalesce("exact_amount", F.col("amount").cast(DECIMAL_TYPE))
    amount = decimal_amount if category == FRACTIONAL_CATEGORY else "amount"
    aggregations = []
    for stat_type in dict.fromkeys([*known_types, *observed_types]):
        if (category, stat_type) == PAIR_MEASURE.statistic:
            parts = zip(stat_type.split("/"), ("amount", "second_amount"))
        else:
            parts = [(stat_type, amount)]
        for label, source_col in parts:
            value = F.when(F.col("stat_type") == stat_type, F.zeroifnull(source_col))
            aggregations.append((f"stat {label}", F.sum(value)))
    names = column_names(label for label, _ in aggregations)
    return {name: total.alias(name) for name, (_, total) in zip(names, aggregations)}
