"""Player season totals, with team totals over the games in which the player appeared.

A ``team_`` column is not a full-season team total. It covers only the team-games in which the
player has a line in the category, so shares based on it do not penalize missed games.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.catalog import (
    CATEGORIES,
    GAME_COUNT_COLUMNS,
    MEASURES,
    PLAYER_GAME_KEY,
    PLAYER_SEASON_KEY,
    SCHOOL_SEASON_KEY,
    TEAM_GAME_KEY,
    get_measure_names,
)
from pressbox.functions.ratios import ieee_ratio
from pressbox.operators import identity
from pressbox.operators.lines import (
    fractions_as,
    is_clean,
    records,
    is_appearance,
    build_sum_expressions,
    aggregate_measures,
    with_measure_slots,
)
from pressbox.operators.skew import salted_join, join_lookup
from pressbox.operators.teams import with_team_totals
from pressbox.schemas import PLAYER_SEASONS
from pressbox.session import materialize, use_small_tasks

# Team measures to sum over a player's games in each category. Receiving includes pass attempts
# as a proxy for routes run.
TEAM_CONTEXT: Mapping[str, Sequence[str]] = {
    "passing": ("completions",),
    "rushing": get_measure_names("rushing"),
    "receiving": ("attempts", *get_measure_names("receiving")),
    "defensive": get_measure_names("defensive"),
}
# Maps each team measure to the category whose games it is summed over.
_TEAM_MEASURE_CATEGORIES = {
    name: category for category, names in TEAM_CONTEXT.items() for name in names
}
# Bit flag for each category in a player-game's ``roles`` bitmask.
_CATEGORY_BITS = {
    category: 1 << index for index, category in enumerate(GAME_COUNT_COLUMNS)
}

# The weights of the college passing efficiency formula, per attempt.
EFFICIENCY_WEIGHTS = {
    "pass_yds": 8.4,
    "pass_tds": 330,
    "completions": 100,
    "pass_ints": -200,
}


def compute_season_totals(
    lines: DataFrame,
    categories: Sequence[str],
    keys: Sequence[str] = PLAYER_SEASON_KEY,
    team_context: Mapping[str, Sequence[str]] = TEAM_CONTEXT,
) -> DataFrame:
    """Compute game counts and exact player and team totals for players in the given categories."""
    player_measures = get_measure_names(*categories)
    team_measures = {
        name: category
        for category in categories
        for name in team_context.get(category, ())
    }
    player_games = aggregate_measures(
        lines.filter(is_appearance(*categories)),
        PLAYER_GAME_KEY,
        player_measures,
        *(
            F.expr(f"bool_or(category = '{category}') AS in_{category}")
            for category in categories
        ),
    )
    if team_measures:
        player_games = with_team_totals(player_games, lines, list(team_measures))
    return _aggregate(
        player_games,
        keys,
        *_game_count_expressions(categories),
        *_sum_expressions(player_measures),
        *_team_sum_expressions(team_measures),
    )


def player_category(lines: DataFrame, *categories: str) -> DataFrame:
    """Return season totals for the given categories, preserving fractional values."""
    return fractions_as(compute_season_totals(lines, categories), "double")


def compute_player_totals(lines: DataFrame, *categories: str) -> DataFrame:
    """Compute player season totals for the categories in one aggregation, without team totals."""
    appearances = lines.filter(is_appearance(*categories))
    return fractions_as(
        aggregate_measures(
            appearances, PLAYER_SEASON_KEY, get_measure_names(*categories)
        ),
        "double",
    )


@dataclass(frozen=True)
class MasterTable:
    """The master table ``rows`` and the ``bad_values`` found during aggregation."""

    rows: DataFrame
    bad_values: DataFrame


def player_seasons(lines: DataFrame, **options: Any) -> DataFrame:
    """Return only the rows from ``build_master_table``."""
    return build_master_table(lines, **options).rows


def build_master_table(
    lines: DataFrame,
    *,
    one_identity: bool = False,
    keep_fractions: bool = False,
    columns: Container[str] = frozenset(PLAYER_SEASONS.names),
) -> MasterTable:
    """Build all player-season totals, with one row for each name and school used.

    A player listed under two names or schools gets the full totals in both rows, unless
    ``one_identity`` keeps only the primary one. Season sums are truncated to integers, so 2.5
    sacks become 2, unless ``keep_fractions`` is set. Only the given ``columns`` are aggregated; a
    later ``select`` cannot prune that work because the sums are materialized eagerly.
    """
    measures = [name for name in MEASURES if name in columns]
    team_measures = {
        name: category
        for name, category in _TEAM_MEASURE_CATEGORIES.items()
        if f"team_{name}" in columns
    }
    identity_totals, team_totals, bad_values = _aggregate_lines(
        lines, identity.IDENTITY_COLUMNS, measures, list(team_measures)
    )
    player_totals = _aggregate(
        identity_totals.filter("appears"),
        PLAYER_SEASON_KEY,
        *_sum_expressions(measures),
    )
    # An empty school is read back from CSV as null, but must still join as one team.
    games, team_totals = (
        rows.fillna({"school": ""})
        for rows in (_build_appearance_masks(lines), team_totals)
    )
    season_context = _aggregate_season_context(
        salted_join(games, team_totals, SCHOOL_SEASON_KEY, "game_id"), team_measures
    )
    totals = player_totals.join(
        season_context, list(PLAYER_SEASON_KEY), "left"
    ).selectExpr(
        *PLAYER_SEASON_KEY,
        f"coalesce(greatest({', '.join(GAME_COUNT_COLUMNS.values())}), 0) AS games",
        *_output_expressions(measures, "", keep_fractions),
        *_output_expressions(team_measures, "team_", keep_fractions),
    )
    if one_identity:
        rows = identity.primary_identities(lines).join(totals, list(PLAYER_SEASON_KEY))
    else:
        rows = join_lookup(
            identity_totals.select(*identity.IDENTITY_COLUMNS),
            totals,
            PLAYER_SEASON_KEY,
            "inner",
        )
    output_cols = [name for name in PLAYER_SEASONS.names if name in columns]
    return MasterTable(rows.select(*output_cols), bad_values)


def games_played(lines: DataFrame) -> DataFrame:
    """Return each player's game counts per category, their maximum, and games with any line."""
    flags = [
        F.bool_or(is_appearance(category)).alias(f"in_{category}")
        for category in GAME_COUNT_COLUMNS
    ]
    return (
        aggregate_measures(lines, PLAYER_GAME_KEY, (), *flags)
        .transform(
            _aggregate,
            PLAYER_SEASON_KEY,
            *_game_count_expressions(CATEGORIES),
            "count(*) AS games_any",
        )
        .withColumn("games", F.greatest(*GAME_COUNT_COLUMNS.values()))
        .select(*PLAYER_SEASON_KEY, *GAME_COUNT_COLUMNS.values(), "games", "games_any")
    )


def compute_receiving_yards(
    lines: DataFrame, keys: Sequence[str] = PLAYER_SEASON_KEY
) -> DataFrame:
    """Compute each receiver's games and yards, and the team's receiving yards in those games."""
    totals = compute_season_totals(
        lines, ["receiving"], keys, {"receiving": ["rec_yds"]}
    )
    return totals.select(*keys, "rec_games", "rec_yds", "team_rec_yds")


def receiving_shares(lines: DataFrame) -> DataFrame:
    """Compute each receiver's share of school yards, in games played and over the full season."""
    receivers = materialize(
        compute_receiving_yards(lines, (*SCHOOL_SEASON_KEY, "player_id"))
    )
    school_totals = receivers.groupBy(*SCHOOL_SEASON_KEY).agg(
        F.sum("rec_yds").alias("school_rec_yds")
    )
    shares = {
        "ms_rec_yds": ieee_ratio("rec_yds", "team_rec_yds"),
        "season_share": ieee_ratio("rec_yds", "school_rec_yds"),
    }
    return join_lookup(receivers, school_totals, SCHOOL_SEASON_KEY).withColumns(shares)


def compute_target_concentration(lines: DataFrame) -> DataFrame:
    """Compute receiving yard concentration per school-season, among players with positive yards.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of their squared shares. Its inverse is the
    number of receivers with equal shares that would give the same concentration.
    """
    receiving_lines = lines.filter(is_appearance("receiving"))
    receivers = materialize(
        aggregate_measures(
            receiving_lines, (*SCHOOL_SEASON_KEY, "player_id"), ["rec_yds"]
        )
    )
    yards_rank = F.row_number().over(
        Window.partitionBy(*SCHOOL_SEASON_KEY).orderBy(F.desc("rec_yds"))
    )
    top_receivers = (
        receivers.filter("rec_yds > 0")
        .withColumn("place", yards_rank)
        .filter("place <= 3")
        .groupBy(*SCHOOL_SEASON_KEY)
        .agg(F.max("rec_yds").alias("top"), F.sum("rec_yds").alias("top3"))
    )
    positive_yards = F.when(F.col("rec_yds") > 0, F.col("rec_yds").cast("double"))
    return (
        receivers.groupBy(*SCHOOL_SEASON_KEY)
        .agg(
            F.count("*").alias("receivers"),
            F.sum("rec_yds").alias("rec_yds"),
            F.sum(positive_yards).alias("gained"),
            F.sum(positive_yards * positive_yards).alias("squares"),
        )
        .join(top_receivers, list(SCHOOL_SEASON_KEY), "left")
        .selectExpr(
            *SCHOOL_SEASON_KEY,
            "receivers",
            "rec_yds",
            "top / gained AS top_share",
            "top3 / gained AS top3_share",
            "squares / (gained * gained) AS hhi",
            "gained * gained / squares AS effective_receivers",
        )
    )


def compute_defense_shares(lines: DataFrame) -> DataFrame:
    """Compute each defender's share of the team's defensive plays in the games they appeared in."""
    share_measures = {
        "tackle_share": "def_tot",
        "sack_share": "def_sacks",
        "tfl_share": "def_tfl",
        "pd_share": "def_pd",
    }
    return player_category(lines, "defensive").select(
        *PLAYER_SEASON_KEY,
        "def_games",
        *(
            F.try_divide(measure, f"team_{measure}").alias(name)
            for name, measure in share_measures.items()
        ),
    )


def passing_rates() -> dict[str, Column]:
    """Build completion rate, yards per attempt and efficiency expressions from passing totals."""
    weighted_sum = sum(
        weight * F.col(name) for name, weight in EFFICIENCY_WEIGHTS.items()
    )
    return {
        "completion_rate": F.try_divide("completions", "attempts"),
        "yds_per_attempt": F.try_divide("pass_yds", "attempts"),
        "efficiency": F.try_divide(weighted_sum, "attempts"),
    }


def passer_ratings(lines: DataFrame) -> DataFrame:
    """Compute each passer's season totals and the rates derived from them."""
    return (
        compute_player_totals(lines, "passing")
        .filter("attempts > 0")
        .withColumns(passing_rates())
    )


def _aggregate_lines(
    lines: DataFrame,
    identity_cols: Sequence[str],
    player_measures: Sequence[str],
    team_measures: Sequence[str],
) -> tuple[DataFrame, ...]:
    """Parse values in a single scan, and return identity totals, team-game totals and bad values.

    Each line feeds up to two grains of the same aggregation, so it is combined map-side. A bad
    value is excluded from the team totals and counted by its raw text instead.
    """
    measures = list(dict.fromkeys([*player_measures, *team_measures]))
    bad_value_key = ("season", "category", "stat_type", "stat_value")
    grains = (identity_cols, TEAM_GAME_KEY, bad_value_key)
    grain_ids_by_key = {
        key: ", ".join(
            str(grain_id) for grain_id, grain in enumerate(grains) if key in grain
        )
        for key in dict.fromkeys(sum(grains, ()))
    }
    is_bad_value = F.expr("amount IS NULL AND exact_amount IS NULL") & records(
        *MEASURES
    )
    is_team_measure = records(*team_measures) if team_measures else F.lit(False)
    line_grains = (
        F.when(is_bad_value, F.lit([0, 2]))
        .when(is_team_measure, F.lit([0, 1]))
        .otherwise(F.lit([0]))
    )
    exploded = (
        with_measure_slots(lines, measures)
        .withColumn("appears", is_appearance(*CATEGORIES))
        .withColumn("grain", F.explode_outer(line_grains))
        .selectExpr(
            f"* EXCEPT ({', '.join(grain_ids_by_key)})",
            "if(grain = 2, game_id, NULL) AS bad_game_id",
            *(
                f"if(grain IN ({grain_ids}), {key}, NULL) AS {key}"
                for key, grain_ids in grain_ids_by_key.items()
            ),
        )
    )
    sum_exprs = (
        f"{sql} AS {name}" for name, sql in build_sum_expressions(measures).items()
    )
    bad_value_exprs = (
        "count_if(grain = 2) AS line_count, min(bad_game_id) AS first_game_id"
    )
    summary = _aggregate(
        exploded,
        ["grain", *grain_ids_by_key],
        *sum_exprs,
        "bool_or(appears) AS appears",
        bad_value_exprs,
    )
    with use_small_tasks(lines.sparkSession):
        summary = materialize(summary, "grain")
    team_total_exprs = (f"{name} AS team_{name}" for name in team_measures)
    problem_expr = "if(stat_value IS NULL, 'missing', 'malformed') AS problem"
    return (
        summary.filter("grain = 0"),
        summary.filter("grain = 1").selectExpr(*TEAM_GAME_KEY, *team_total_exprs),
        summary.filter("grain = 2").selectExpr(
            *bad_value_key, problem_expr, "line_count", "first_game_id"
        ),
    )


def _build_appearance_masks(lines: DataFrame) -> DataFrame:
    """Encode each player-game's categories as one bitmask, to keep this large table narrow."""
    cases = " ".join(
        f"WHEN '{category}' THEN {bit}" for category, bit in _CATEGORY_BITS.items()
    )
    appearances = lines.filter(is_clean() & is_appearance(*GAME_COUNT_COLUMNS))
    return _aggregate(
        appearances, PLAYER_GAME_KEY, f"bit_or(CASE category {cases} END) AS roles"
    )


def _aggregate_season_context(
    games: DataFrame, team_measures: Mapping[str, str]
) -> DataFrame:
    """Count each player-season's games per category, and sum the team totals over those games.

    A player's games for one school mostly share a salt (``slice``), so they are pre-aggregated in
    the join's partitions. Further map-side aggregation would not reduce the result, so it is
    shuffled as is.
    """
    team_exprs = (
        f"if(roles & {_CATEGORY_BITS[category]} != 0, team_{name}, NULL) AS team_{name}"
        for name, category in team_measures.items()
    )
    game_count_exprs = (
        f"if(roles & {bit} != 0, 1, NULL) AS {GAME_COUNT_COLUMNS[category]}"
        for category, bit in _CATEGORY_BITS.items()
    )
    salted_keys = (*PLAYER_SEASON_KEY, "school", "slice")
    game_values = games.selectExpr(*salted_keys, *game_count_exprs, *team_exprs)
    sum_cols = game_values.drop(*salted_keys).columns
    partial_sums = _aggregate(
        game_values, salted_keys, *_sum_expressions(sum_cols)
    ).select(*PLAYER_SEASON_KEY, *sum_cols)
    # Fill nulls after the shuffle: most totals are null, and a null is smaller than a decimal zero.
    repartitioned = partial_sums.repartition(*PLAYER_SEASON_KEY).fillna(0, sum_cols)
    return _aggregate(repartitioned, PLAYER_SEASON_KEY, *_sum_expressions(sum_cols))


def _aggregate(rows: DataFrame, keys: Sequence[str], *totals: str) -> DataFrame:
    """Aggregate by ``keys``, passing all ``totals`` as one SQL expression to speed up planning."""
    totals_struct = F.expr(f"struct({', '.join(totals)}) AS totals")
    return rows.groupBy(*keys).agg(totals_struct).selectExpr(*keys, "totals.*")


def _sum_expressions(measures: Iterable[str]) -> list[str]:
    return [f"sum({name}) AS {name}" for name in measures]


def _team_sum_expressions(team_measures: Mapping[str, str]) -> list[str]:
    return [
        f"coalesce(sum(team_{name}) FILTER (WHERE in_{category}), 0) AS team_{name}"
        for name, category in team_measures.items()
    ]


def _game_count_expressions(categories: Sequence[str]) -> list[str]:
    counted_categories = [
        category for category in categories if category in GAME_COUNT_COLUMNS
    ]
    return [
        f"count_if(in_{category}) AS {GAME_COUNT_COLUMNS[category]}"
        for category in counted_categories
    ]


def _output_expressions(
    measures: Iterable[str], prefix: str, keep_fractions: bool
) -> Iterator[str]:
    for name in measures:
        sql_type = (
            "DOUBLE" if keep_fractions and MEASURES[name].fractional else "BIGINT"
        )
        yield f"CAST(coalesce({prefix}{name}, 0) AS {sql_type}) AS {prefix}{name}"
