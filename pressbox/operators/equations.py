"""Solve one sparse, symmetric linear system per season with the conjugate gradient method.

The initial guess is a block Jacobi step: unknowns are assigned to blocks of bounded size, keeping
neighbors together, and each block is solved with all other unknowns held fixed. Distributed
iterations then reduce the residual for all seasons at once. They scale each equation by its
diagonal weight (Jacobi preconditioning) so that high-degree unknowns do not slow convergence.

The matrix is partitioned and sorted once. Each iteration shuffles only the matrix-vector products,
which end up partitioned for the next iteration, and collects only a few aggregates per season.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pressbox.functions import kernels
from pressbox.operators.skew import MAX_GROUP_ROWS, join_lookup
from pressbox.schemas import DOUBLE, schema
from pressbox.session import (
    cached,
    create_iterative_session,
    loop_state,
    materialize,
    bind_to_session,
)

# Approximate number of matrix entries for the unknowns in one block.
BLOCK_ENTRIES = 500_000
# Clusters larger than this fraction of a block have their unknowns assigned individually.
_MAX_CLUSTER_FRACTION = 1 / 8

_BLOCK_KEY = ("block", "season")
_STATIC_COLUMNS = ("season", "parts", "weight", "target")
_STATE_COLUMNS = (*_STATIC_COLUMNS, "value", "direction", "pull", "guess")


def solve_per_season(terms: DataFrame, tolerance: float) -> DataFrame:
    """Return the ``value`` of each unknown, keyed by ``season`` and ``row``.

    Each term adds ``weight`` times the unknown ``column`` to the left-hand side of equation
    ``row``, and ``target`` to its right-hand side. The system must be positive semi-definite and
    consistent; if the solution is not unique, any one may be returned. Each equation is satisfied
    to within ``tolerance`` times its diagonal weight.
    """
    coefficients = materialize(
        terms.groupBy("season", "row", "column").agg(
            *(F.sum(name).cast("double").alias(name) for name in ("weight", "target"))
        )
    )
    start = materialize(_initialize_state(coefficients))
    season_stats = (
        start.groupBy("season").agg(F.sum("entries"), F.max("parts")).collect()
    )
    entry_counts = {season: entry_count for season, entry_count, _ in season_stats}
    join_keys = (
        ["column", "part"]
        if any(parts > 1 for *_, parts in season_stats)
        else ["column"]
    )
    start = _assign_blocks(start, entry_counts)

    spark = create_iterative_session(terms.sparkSession, sum(entry_counts.values()))
    state = bind_to_session(
        spark, start.drop("row").withColumnRenamed("number", "column")
    )
    entries = bind_to_session(
        spark, materialize(_index_matrix_entries(coefficients, start))
    )
    block_entries = entries.where("is_inner").select(
        *_BLOCK_KEY, "row", "column", "weight"
    )
    state = _with_first_guess(state, block_entries, tolerance)
    full_matrix = entries.selectExpr(
        "`row`", "weight AS factor", *(f"`{key}`" for key in join_keys)
    )
    with (
        cached(
            full_matrix.repartition(*join_keys).sortWithinPartitions(*join_keys)
        ) as matrix,
        loop_state(spark) as persist_state,
    ):
        for iteration in count():
            state = persist_state(_with_matrix_product(state, matrix, join_keys))
            pending = [
                stats
                for stats in _compute_step_sizes(state)
                if not stats.worst <= tolerance
            ]
            if not pending:
                break
            # One iteration per unknown suffices in exact arithmetic; allow extra for rounding.
            if any(
                _is_stalled(stats) or iteration > 20 * stats.unknowns + 100
                for stats in pending
            ):
                raise ArithmeticError("The equations have no solution")
            state = _advance(state, pending)
            if iteration == 0:
                # Restart: the initial guess uses another preconditioner and would break conjugacy.
                state = state.withColumns(
                    dict.fromkeys(("direction", "pull"), F.lit(0.0))
                )
        solution = materialize(
            state.selectExpr("`row` AS number", "own.value + own.guess AS value")
        )
    key_lookup = start.select("season", "row", "number")
    return key_lookup.join(
        bind_to_session(terms.sparkSession, solution), "number"
    ).drop("number")


def _initialize_state(matrix: DataFrame) -> DataFrame:
    """Assign each unknown an id (``number``) and initial state. The result must be materialized.

    ``circle`` is a cluster id: the minimum hash of an unknown's neighbors, which schools in a
    conference tend to share. Oversized clusters, such as around a high-degree node, are split up.
    """
    unknowns = matrix.groupBy("season", "row").agg(
        F.expr("count(*) AS entries"),
        F.expr("sum(target) AS target"),
        F.expr("sum(weight) FILTER (WHERE `row` = `column`) AS weight"),
        F.expr("min(xxhash64(`column`)) AS circle"),
    )
    cluster_sizes = unknowns.groupBy("season", "circle").agg(
        F.sum("entries").alias("crowd")
    )
    oversized_clusters = cluster_sizes.where(
        F.col("crowd") > _MAX_CLUSTER_FRACTION * BLOCK_ENTRIES
    )
    return join_lookup(unknowns, oversized_clusters, ("season", "circle")).selectExpr(
        "* EXCEPT (circle, crowd)",
        "if(crowd IS NULL, circle, xxhash64(circle, `row`)) AS circle",
        f"ceil(entries / {MAX_GROUP_ROWS}) AS parts",
        *(f"0D AS {name}" for name in ("value", "direction", "pull")),
        "target AS residual",
        "true AS pending",
        "monotonically_increasing_id() AS number",
    )


def _assign_blocks(start: DataFrame, entry_counts: Mapping[int, int]) -> DataFrame:
    """Hash each season's clusters into blocks, deriving the block count from ``entry_counts``."""
    block_counts = {
        season: math.ceil(size / BLOCK_ENTRIES) for season, size in entry_counts.items()
    }
    block_sql = f"pmod(hash(circle), CAST({_season_lookup_sql(block_counts, 1)} AS INT)) AS block"
    return start.selectExpr("* EXCEPT (circle)", block_sql)


def _index_matrix_entries(matrix: DataFrame, start: DataFrame) -> DataFrame:
    """Index entries by numeric id, adding a ``part`` salt for columns too large for one task."""
    row_index = start.selectExpr(
        "season", "`row`", "number AS row_number", "block AS row_block"
    )
    column_index = start.selectExpr(
        "season", "`row` AS `column`", "number", "parts", "block"
    )
    return (
        matrix.join(row_index, ["season", "row"])
        .join(column_index, ["season", "column"])
        .selectExpr(
            *_BLOCK_KEY,
            "block = row_block AS is_inner",
            "row_number AS `row`",
            "number AS `column`",
            "weight",
            "pmod(hash(row_number), parts) AS part",
        )
    )


def _with_first_guess(
    state: DataFrame, blocks: DataFrame, tolerance: float
) -> DataFrame:
    """Add ``guess``, the correction to each value that solves its block's equations."""

    def solve_block(unknowns, entries):
        return unknowns.assign(guess=kernels.solve_block(unknowns, entries, tolerance))

    cogrouped = state.groupBy(*_BLOCK_KEY).cogroup(blocks.groupBy(*_BLOCK_KEY))
    return cogrouped.applyInPandas(solve_block, schema(state.schema, guess=DOUBLE))


def _with_matrix_product(
    state: DataFrame, matrix: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Build an ``own`` struct per row with its state and ``effect``, the matrix times ``guess``.

    Each unknown's state is read from its diagonal entry to avoid a second join. Converged seasons
    use only their diagonal entries. ``residual`` is recomputed from the values because a retried
    task may produce a slightly different guess.
    """
    aggregations = {
        name: f"max({name}) FILTER (WHERE `row` = `column`)" for name in _STATE_COLUMNS
    }
    aggregations["effect"] = "sum(factor * guess)"
    aggregations["residual"] = (
        f"if(max(pending), {aggregations['target']} - sum(factor * value), 0)"
    )
    fields = ", ".join(f"{sql} AS {name}" for name, sql in aggregations.items())
    if "part" in join_keys:
        state = state.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
    return (
        matrix.join(state, join_keys)
        .where("pending OR `row` = `column`")
        .groupBy("row")
        .agg(F.expr(f"struct({fields}) AS own"))
    )


def _compute_step_sizes(state: DataFrame) -> list[Row]:
    """Collect each season's step size ``step`` (alpha) and direction coefficient ``carry`` (beta).

    ``worst`` is the largest scaled residual that would remain if the guess were applied as is.
    """
    dot_product = "sum(guess * pull)"
    beta = f"nvl(-try_divide({dot_product}, sum(direction * pull)), 0)"
    alpha = f"try_divide(sum(guess * residual), sum(guess * effect) + {beta} * {dot_product})"
    step_stats = F.expr(
        "struct(season, count(*) AS unknowns, max(abs(residual - effect) / weight) AS worst,"
        f" {alpha} AS step, {beta} AS carry) AS sizes"
    )
    return [
        row.sizes
        for row in state.select("own.*").groupBy("season").agg(step_stats).collect()
    ]


def _is_stalled(stats: Row) -> bool:
    return stats.step is None or not math.isfinite(stats.step)


def _advance(state: DataFrame, pending: Sequence[Row]) -> DataFrame:
    """Run one iteration for pending seasons. Converged seasons apply their guess and zero it.

    ``pull`` is the product of the matrix and the search direction.
    """
    alpha = _season_lookup_sql({stats.season: stats.step for stats in pending}, 1)
    beta = _season_lookup_sql({stats.season: stats.carry for stats in pending}, 0)
    is_pending = f"season IN ({', '.join(str(stats.season) for stats in pending)})"
    direction = "(guess + carry * direction)"
    direction_product = "(effect + carry * pull)"
    return (
        state.select("row", "own.*")
        .selectExpr(
            "*", f"{alpha} AS step", f"{beta} AS carry", f"{is_pending} AS pending"
        )
        .selectExpr(
            "`row` AS `column`",
            *_STATIC_COLUMNS,
            "pending",
            f"value + step * {direction} AS value",
            f"if(pending, (residual - step * {direction_product}) / weight, 0) AS guess",
            f"{direction} AS direction",
            f"{direction_product} AS pull",
        )
    )


def _season_lookup_sql(values_by_season: Mapping[int, float], default: float) -> str:
    """Build SQL that looks up the value for a row's season, falling back to ``default``."""
    pairs = ", ".join(
        f"{season}, {float(value)!r}D" for season, value in values_by_season.items()
    )
    return f"nvl(CAST(map({pairs}) AS MAP<INT, DOUBLE>)[season], {default})"
