"""Data quality checks on the stored stat lines. Each returns the rows that need review."""

from __future__ import annotations

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import (
    CATEGORIES,
    GAME_KEY,
    MEASURES,
    PLAYER_GAME_KEY,
    TEAM_GAME_KEY,
    YARDAGE_MEASURES,
    get_stat_types,
)
from pressbox.functions.text import normalize_text
from pressbox.functions.values import IS_WELL_FORMED_SQL
from pressbox.operators import packed, schedule
from pressbox.operators.lines import (
    is_clean,
    records,
    is_appearance,
    aggregate_measures,
    with_amounts,
)
from pressbox.schemas import STAT_LINES
from pressbox.session import materialize

# Maps each passing measure to the receiving measure that counts the same plays.
_PASSING_TO_RECEIVING = {
    "completions": "receptions",
    "pass_yds": "rec_yds",
    "pass_tds": "rec_tds",
}
# Touchdown measures that sum without double counting, and points per touchdown before the PAT.
_TOUCHDOWN_MEASURES = ("rush_tds", "rec_tds", "punt_return_tds", "kick_return_tds")
_TOUCHDOWN_POINTS = 6


def bad_values(lines: DataFrame) -> DataFrame:
    """Return the distinct null or malformed values of catalogued stats, which are treated as 0."""
    problem = F.when(F.col("stat_value").isNull(), "missing").otherwise("malformed")
    return (
        lines.filter(
            is_clean()
            & records(*MEASURES)
            & F.expr(f"{IS_WELL_FORMED_SQL} IS NOT TRUE")
        )
        .groupBy("season", "category", "stat_type", "stat_value")
        .agg(
            problem.alias("problem"),
            F.count("*").alias("line_count"),
            F.min("game_id").alias("first_game_id"),
        )
    )


def compute_game_control_totals(lines: DataFrame) -> DataFrame:
    """Compute per-game line counts, including placeholders, and yardage totals for reconciliation."""
    yardage_totals = (
        F.zeroifnull(F.sum(F.when(is_clean() & records(name), F.col("amount")))).alias(
            name
        )
        for name in YARDAGE_MEASURES
    )
    return (
        with_amounts(lines)
        .groupBy(*GAME_KEY)
        .agg(F.count("*").alias("line_count"), *yardage_totals)
    )


def changed_games(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the games whose stat lines changed, with counts of removed and added lines."""
    count_delta = F.col("gain")
    return (
        old_lines.withColumn("gain", F.lit(-1))
        .unionByName(new_lines.withColumn("gain", F.lit(1)))
        .groupBy(*STAT_LINES.names)
        .agg(F.sum(count_delta).alias("gain"))
        .filter(count_delta != 0)
        .groupBy(*GAME_KEY)
        .agg(
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("lines_removed"),
            F.sum(F.greatest(count_delta, F.lit(0))).alias("lines_added"),
        )
    )


def find_invalid_entries(lines: DataFrame) -> DataFrame:
    """Find missing or duplicate stats in each player's entry for a game and category.

    A first pass counts each entry's lines and stat types, which filters out nearly all entries.
    Values are only compared for the entries that fail this check.
    """
    entry_key = [*PLAYER_GAME_KEY, "category"]
    expected_types = _expected_stat_types()
    catalogued_lines = lines.filter(is_clean() & records(*MEASURES)).select(
        *entry_key,
        "stat_type",
        "stat_value",
        F.size(expected_types).alias("types"),
        F.expr("1L AS copies"),
    )

    def select_invalid_entries(value_counts: pa.Table) -> pa.Table:
        entries = (
            value_counts.append_column("row", pa.array(np.arange(len(value_counts))))
            .group_by([*entry_key, "types"], use_threads=False)
            .aggregate(
                [("copies", "sum"), ("stat_type", "count_distinct"), ("row", "list")]
            )
        )
        counts = (entries["copies_sum"], entries["stat_type_count_distinct"])
        is_invalid = pc.or_(
            *(pc.not_equal(count, entries["types"]) for count in counts)
        )
        return value_counts.take(
            pc.list_flatten(entries["row_list"].filter(is_invalid))
        )

    value_counts = materialize(
        packed.sum_by_group(
            catalogued_lines, ["copies"], select_invalid_entries, together=entry_key
        )
    )
    invalid_entries = value_counts.select(*entry_key).distinct()
    stat_counts = value_counts.groupBy(*entry_key, "stat_type").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("distinct_values")
    )
    problem = (
        F.when(F.col("copies") == 0, "missing")
        .when(F.col("distinct_values") == 1, "repeated")
        .otherwise("conflicting")
    )
    return (
        invalid_entries.withColumn("stat_type", F.explode(expected_types))
        .join(stat_counts, [*entry_key, "stat_type"], "left")
        .fillna(0, ["copies", "distinct_values"])
        .filter("copies != 1")
        .select(
            *entry_key,
            "stat_type",
            problem.alias("problem"),
            "copies",
            "distinct_values",
        )
    )


def find_passing_mismatches(lines: DataFrame) -> DataFrame:
    """Return the team-games whose passing totals differ from their receiving totals."""
    measures = [name for pair in _PASSING_TO_RECEIVING.items() for name in pair]
    problem = (
        F.when(~F.bool_or(F.col("category") == "passing"), "no_passing")
        .when(~F.bool_or(F.col("category") == "receiving"), "no_receiving")
        .otherwise("mismatch")
    )
    mismatches = (
        F.col(pass_col) != F.col(rec_col)
        for pass_col, rec_col in _PASSING_TO_RECEIVING.items()
    )
    pass_and_rec_lines = lines.filter(is_appearance("passing", "receiving"))
    totals = aggregate_measures(
        pass_and_rec_lines, TEAM_GAME_KEY, measures, problem.alias("problem")
    )
    return totals.filter(reduce(operator.or_, mismatches))


def compute_boxscore_coverage(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Report box score completeness for every game in the schedule or the stat lines."""
    has_score = F.col("home_points").isNotNull() & F.col("away_points").isNotNull()
    scheduled_games = games.select(
        *GAME_KEY, "home_team", "away_team", has_score.alias("scored")
    ).distinct()
    line_count = F.zeroifnull(F.sum("count"))
    status = (
        F.when(F.count("scored") == 0, "unscheduled")
        .when((line_count == 0) & ~F.bool_or("scored"), "unplayed")
        .when(line_count == 0, "missing")
        .when(
            F.expr("bool_or(school = home_team) AND bool_or(school = away_team)"),
            "complete",
        )
        .otherwise("partial")
    )
    return (
        lines.groupBy(*TEAM_GAME_KEY)
        .count()
        .join(scheduled_games, list(GAME_KEY), "full")
        .groupBy(*GAME_KEY)
        .agg(line_count.alias("line_count"), status.alias("status"))
    )


def find_impossible_scores(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Return the team-games whose touchdown points alone exceed the final score.

    This catches games that were loaded twice, which still reconcile in every other check.
    """
    touchdown_totals = aggregate_measures(
        lines.filter(records(*_TOUCHDOWN_MEASURES)), TEAM_GAME_KEY, _TOUCHDOWN_MEASURES
    )
    return (
        touchdown_totals.withColumn("touchdowns", sum(map(F.col, _TOUCHDOWN_MEASURES)))
        .join(schedule.get_team_results(games), list(TEAM_GAME_KEY))
        .filter(F.col("touchdowns") * _TOUCHDOWN_POINTS > F.col("points_for"))
        .select(*TEAM_GAME_KEY, "touchdowns", F.col("points_for").alias("points"))
    )


def find_school_aliases(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Find school names in the stat lines that are missing from the schedule, and suggest a match.

    The suggestion is the scheduled name that differs only in case and surrounding spaces, or null
    if there is none. If several match, the one with the most games is used.
    """
    scheduled_schools = (
        games.select(
            "game_id", F.explode(F.array("home_team", "away_team")).alias("school")
        )
        .groupBy("school")
        .agg(F.count_distinct("game_id").alias("games"))
    )
    canonical_names = scheduled_schools.groupBy(
        normalize_text("school").alias("spelling")
    ).agg(F.min(F.struct(-F.col("games"), "school"))["school"].alias("scheduled_as"))
    return (
        lines.groupBy("school")
        .agg(F.count("*").alias("line_count"))
        .join(scheduled_schools, "school", "left_anti")
        .join(canonical_names, normalize_text("school") == F.col("spelling"), "left")
        .select("school", "scheduled_as", "line_count")
    )


def diff_stat_lines(
    stored_lines: DataFrame, landed_lines: DataFrame, landed_games: DataFrame
) -> DataFrame:
    """Return the clean stat lines of refetched games whose stored and landed row counts differ.

    ``landed_games`` lists every fetched game, including those that returned no lines.
    """
    existing_lines = materialize(
        stored_lines.join(landed_games, list(GAME_KEY), "left_semi")
    )
    existing_games = materialize(existing_lines.select(*GAME_KEY).distinct())
    replacement_lines = landed_lines.join(existing_games, list(GAME_KEY), "left_semi")
    count_cols = ("stored_copies", "landed_copies")
    combined_lines = (
        existing_lines.selectExpr(*STAT_LINES.names, "1L", "0L")
        .union(replacement_lines.selectExpr(*STAT_LINES.names, "0L", "1L"))
        .toDF(*STAT_LINES.names, *count_cols)
        .filter(is_clean())
    )
    return packed.sum_by_group(
        combined_lines,
        count_cols,
        lambda lines: lines.filter(pc.not_equal(*(lines[name] for name in count_cols))),
    )


def _expected_stat_types() -> Column:
    stat_types = F.array(
        *(F.lit(list(get_stat_types(category))) for category in CATEGORIES)
    )
    return F.map_from_arrays(F.lit(list(CATEGORIES)), stat_types)[F.col("category")]
