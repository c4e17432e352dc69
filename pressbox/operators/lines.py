"""Clean, parse and aggregate stat lines. Every table derived from stat lines uses this module.

The same rules apply throughout: placeholders are dropped, strings are matched exactly, duplicate
lines are summed, and missing, null or malformed values count as zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import (
    MEASURES,
    MISSING_VALUE_MARKER,
    OPEN_CATEGORIES,
    PLAYER_GAME_KEY,
    TEAM_ENTRY_NAMES,
    Measure,
    get_measure_names,
)
from pressbox.functions.values import (
    DECIMAL_TYPE,
    DECIMAL_SUM_TYPE,
    IS_PAIR_SQL,
    IS_WELL_FORMED_SQL,
)


def is_clean() -> Column:
    """Return a predicate that excludes team entries and missing-value markers but keeps nulls."""
    is_team_entry = f"player_name IN ({_to_sql_literals(TEAM_ENTRY_NAMES)})"
    return F.expr(
        f"({is_team_entry}) IS NOT TRUE AND stat_value IS DISTINCT FROM '{MISSING_VALUE_MARKER}'"
    )


def records(*measures: str) -> Column:
    """Return a predicate matching lines for any of the measures. Supports Parquet pushdown."""
    return F.expr(" OR ".join(_build_category_predicates(measures)))


def is_appearance(*categories: str) -> Column:
    """Return a predicate matching lines that count as an appearance in any of the categories."""
    closed_categories = [
        category for category in categories if category not in OPEN_CATEGORIES
    ]
    open_predicates = [
        f"category = '{category}'"
        for category in categories
        if category not in closed_categories
    ]
    return F.expr(
        " OR ".join(
            open_predicates
            + _build_category_predicates(get_measure_names(*closed_categories))
        )
    )


def map_by_statistic(mapping: Mapping[tuple[str, str], int | str]) -> Column:
    """Map a line's ``(category, stat_type)`` to a number or SQL expression; null if unmapped."""
    branches: dict[str, str] = {}
    for (category, stat_type), value in mapping.items():
        branches[category] = (
            f"{branches.get(category, '')} WHEN '{stat_type}' THEN {value}"
        )
    cases = (
        f"WHEN '{name}' THEN CASE stat_type {clauses} END"
        for name, clauses in branches.items()
    )
    return F.expr(f"CASE category {' '.join(cases)} END" if mapping else "NULL")


def with_amounts(lines: DataFrame) -> DataFrame:
    """Parse each well-formed value into ``amount``, or ``exact_amount`` if it is fractional.

    The second number of a pair goes into ``second_amount``. Everything else is null. High-precision
    decimals are slow to parse and sum, so they are used only for the few values that need them.
    """
    first_part, second_part = (
        f"substring_index(number, '/', {side})" for side in (1, -1)
    )
    has_fraction = "contains(number, '.')"
    integer_sql = f"CASE WHEN {IS_PAIR_SQL} THEN {first_part} WHEN NOT {has_fraction} THEN number END"
    return lines.selectExpr(
        "*", f"if({IS_WELL_FORMED_SQL}, stat_value, NULL) AS number"
    ).selectExpr(
        "* EXCEPT (number)",
        f"CAST({integer_sql} AS BIGINT) AS amount",
        f"CAST(if({IS_PAIR_SQL}, {second_part}, NULL) AS BIGINT) AS second_amount",
        f"CAST(if({has_fraction}, number, NULL) AS {DECIMAL_TYPE}) AS exact_amount",
    )


def aggregate_measures(
    lines: DataFrame, keys: Sequence[str], measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate the clean lines by ``keys`` into one column per measure, plus any ``extra_aggs``.

    All measures share one aggregation with a map-side combine. Fractional measures are summed as
    exact decimals.
    """
    measure_aggs = [
        F.expr(f"{sql} AS {name}")
        for name, sql in build_sum_expressions(measures).items()
    ]
    return (
        with_measure_slots(lines, measures)
        .groupBy(*keys)
        .agg(*measure_aggs, *extra_aggs)
    )


def with_measure_slots(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the clean lines with parsed amounts and a ``slot`` index for each measure's statistic.

    String matching happens once per line, so each measure only needs an integer comparison.
    """
    return with_amounts(lines.filter(is_clean())).withColumn(
        "slot", map_by_statistic(_assign_slots(measures))
    )


def build_sum_expressions(measures: Sequence[str]) -> dict[str, str]:
    """Build SQL to sum each measure over ``with_measure_slots`` rows; 0 if no lines match."""
    slots = _assign_slots(measures)
    return {
        name: _build_sum_sql(MEASURES[name], slots[MEASURES[name].statistic])
        for name in measures
    }


def sum_yards_by(
    lines: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures into ``yards`` by ``keys``, omitting groups with no matching clean line."""
    yards = F.zeroifnull(F.sum("amount")).alias("yards")
    return aggregate_measures(lines.filter(records(*measures)), keys, (), yards)


def fractions_as(totals: DataFrame, data_type: str) -> DataFrame:
    """Cast decimal columns for output: ``double`` keeps fractions, ``bigint`` truncates them."""
    decimal_columns = [
        name for name, dtype in totals.dtypes if dtype.startswith("decimal")
    ]
    return totals.withColumns(
        {name: F.expr(f"CAST(`{name}` AS {data_type})") for name in decimal_columns}
    )


def parse_stat_lines(lines: DataFrame) -> DataFrame:
    """Explode clean, catalogued lines to one row per ``measure`` with ``amount`` and ``status``."""
    measures_by_statistic: dict[tuple[str, str], list[str]] = {}
    for name, measure in MEASURES.items():
        measures_by_statistic.setdefault(measure.statistic, []).append(name)
    measures = map_by_statistic(
        {
            statistic: f"array({_to_sql_literals(names)})"
            for statistic, names in measures_by_statistic.items()
        }
    )
    status = F.when(F.expr(IS_WELL_FORMED_SQL), "ok").when(
        F.isnull("stat_value"), "missing"
    )
    # Adding zero normalizes the negative zero parsed from "-0".
    amount_sql = (
        "CAST(substring_index(stat_value, '/', if(side = 0, 1, -1)) AS DOUBLE) + 0"
    )
    return (
        lines.filter(is_clean() & records(*MEASURES))
        .withColumn("status", status.otherwise("malformed"))
        .select("*", F.posexplode(measures).alias("side", "measure"))
        .withColumn("amount", F.expr(f"if(status = 'ok', {amount_sql}, 0)"))
        .select(*PLAYER_GAME_KEY, "player_name", "measure", "amount", "status")
    )


def _assign_slots(measures: Sequence[str]) -> dict[tuple[str, str], int]:
    return {MEASURES[name].statistic: slot for slot, name in enumerate(measures)}


def _build_sum_sql(measure: Measure, slot: int) -> str:
    def build_slot_sum(column: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE slot = {slot}), 0)"

    if not measure.fractional:
        return build_slot_sum("second_amount" if measure.side == 2 else "amount")
    return " + ".join(
        f"CAST({build_slot_sum(column)} AS {DECIMAL_SUM_TYPE})"
        for column in ("amount", "exact_amount")
    )


def _build_category_predicates(measures: Sequence[str]) -> list[str]:
    """Build one SQL predicate per category, matching the lines for the given measures."""
    stat_types: dict[str, set[str]] = {}
    for name in measures:
        stat_types.setdefault(MEASURES[name].category, set()).add(
            MEASURES[name].stat_type
        )
    return [
        f"(category = '{category}' AND stat_type IN ({_to_sql_literals(sorted(types))}))"
        for category, types in stat_types.items()
    ]


def _to_sql_literals(values: Sequence[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)
