"""Tests for iterative jobs and skew-handling code paths, triggered by lowering size thresholds."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pressbox.operators import elo, equations, game_logs, ratings
from pressbox.operators.components import connected_components
from pressbox.operators.equations import solve_per_season
from pressbox.operators.neighbors import nearest_neighbors
from pressbox.queries import sql
from pressbox.sources.tables import read_table
from tests import criteria
from tests.builders import (
    make_df,
    make_game,
    index_by_key,
    make_stat_line,
    write_tables,
)
from tests.comparing import assert_matches_sql, create_duckdb_connection


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    matchups = ["AB", "BC", "CA", "AB", "XY"]
    games = [
        make_game(
            n,
            *pair,
            7 * n,
            14,
            week=n % 2,
            season_type="regular" if n else "postseason",
        )
        for n, pair in enumerate(matchups)
    ]
    games.append(make_game(9, "A", "B", season=2018))
    lines = [
        make_stat_line(
            **key,
            school=game[f"{side}_team"],
            stat_value=str(game[f"{side}_points"] * 9),
        )
        for game in games
        for key in [
            dict(season=game["season"], game_id=game["game_id"], category="rushing")
        ]
        for side in ("home", "away")
    ]
    return write_tables(
        tmp_path_factory.mktemp("league"), games=games, stat_lines=lines
    )


@pytest.mark.parametrize(
    ("operator", "table", "criterion"),
    [
        (ratings.simple_ratings, "games", criteria.simple_rating),
        (ratings.adjusted_yards, "stat_lines", criteria.opponent_adjusted_yards),
        (elo.weekly_ratings, "games", criteria.weekly_elo),
    ],
)
def test_ratings_handle_mixed_season_sizes(
    spark, league, monkeypatch, operator, table, criterion
):
    monkeypatch.setattr(equations, "MAX_GROUP_ROWS", 2)
    monkeypatch.setattr(equations, "BLOCK_ENTRIES", 1)
    monkeypatch.setattr(elo, "MAX_GROUP_ROWS", 0)
    result = operator(read_table(spark, league, table))
    criterion(result.toPandas(), create_duckdb_connection(league))


def test_elo_excludes_games_with_null_week(spark):
    games = [
        make_game(1, "A", "B"),
        *(make_game(n, "A", "B", season=n, week=None) for n in (2018, 2019)),
    ]
    ratings_df = elo.weekly_ratings(make_df(spark, "games", games))
    assert sorted(row.rating_after for row in ratings_df.collect()) == [1490, 1510]


def test_ratings_converge_on_long_chain_with_hub(spark, tmp_path):
    rng = random.Random(1)
    pairs = [(f"S{n}", f"S{n + 1}") for n in range(300)] + [
        ("Hub", f"T{n}") for n in range(300)
    ]
    games = [
        make_game(n, *pair, rng.randrange(60))
        for n, pair in enumerate([*pairs, ("Hub", "S0")])
    ]
    data_dir = write_tables(tmp_path, games=games)
    result = ratings.simple_ratings(read_table(spark, data_dir, "games"))
    criteria.simple_rating(result.toPandas(), create_duckdb_connection(data_dir))


@pytest.mark.parametrize(
    ("longest_column", "block_entries"), [(2, 4), (100, 12), (100, 100)]
)
def test_solver_matches_dense_solver_regardless_of_partitioning(
    spark, monkeypatch, longest_column, block_entries
):
    monkeypatch.setattr(equations, "MAX_GROUP_ROWS", longest_column)
    monkeypatch.setattr(equations, "BLOCK_ENTRIES", block_entries)
    rng = np.random.default_rng(1)
    terms = []
    expected = {}
    for season, size in {2018: 1, 2019: 2, 2020: 6}.items():
        factor, targets = rng.normal(size=(size, size)), rng.normal(size=size)
        matrix = factor @ factor.T + np.eye(size)
        terms += [
            (
                season,
                str(row),
                str(column),
                float(weight),
                float(targets[row] * (row == column)),
            )
            for (row, column), weight in np.ndenumerate(matrix)
        ]
        for row, value in enumerate(np.linalg.solve(matrix, targets)):
            expected[season, str(row)] = value
    schema = "season int, row string, column string, weight double, target double"
    solution = solve_per_season(spark.createDataFrame(terms, schema), 1e-10).collect()
    assert {
        (entry.season, entry.row): entry.value for entry in solution
    } == pytest.approx(expected)


def test_block_size_is_bounded_for_season_with_hub(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    schools = [f"S{n}" for n in range(360)]
    pairs = [
        pair for n in range(0, 360, 6) for pair in combinations(schools[n : n + 6], 2)
    ]
    pairs += [rng.sample(schools[6:], 2) for _ in range(100)]
    pairs += [
        ("Hub", school) for school in [*schools[6:], *(f"T{n}" for n in range(600))]
    ]
    games = [make_game(n, *pair, rng.randrange(60)) for n, pair in enumerate(pairs)]
    data_dir = write_tables(tmp_path, games=games)
    original_first_guess = equations._with_first_guess
    block_sizes = []

    def first_guess_spy(state, blocks, tolerance):
        block_sizes.extend(
            size for _, size in blocks.groupBy("block").count().collect()
        )
        return original_first_guess(state, blocks, tolerance)

    monkeypatch.setattr(equations, "BLOCK_ENTRIES", 800)
    monkeypatch.setattr(equations, "_with_first_guess", first_guess_spy)
    result = ratings.simple_ratings(read_table(spark, data_dir, "games"))
    criteria.simple_rating(result.toPandas(), create_duckdb_connection(data_dir))
    assert len(block_sizes) > 4 and max(block_sizes) <= 800


def test_solver_converges_after_perturbed_iteration(spark, monkeypatch):
    original_advance = equations._advance
    perturbations = [0.001]

    def advance_with_perturbation(state, pending):
        perturbation = perturbations.pop() if perturbations else 0.0
        return original_advance(state, pending).withColumn(
            "value", F.col("value") + perturbation
        )

    monkeypatch.setattr(equations, "BLOCK_ENTRIES", 1)
    monkeypatch.setattr(equations, "_advance", advance_with_perturbation)
    matrix = 1 + 200 * np.eye(3)
    terms = [
        (1, str(r), str(c), float(weight), r)
        for (r, c), weight in np.ndenumerate(matrix)
    ]
    schema = "season int, row string, column string, weight double, target int"
    solution = (
        solve_per_season(spark.createDataFrame(terms, schema), 1e-8)
        .orderBy("row")
        .collect()
    )
    expected = np.linalg.solve(matrix, [0, 3, 6])
    assert not perturbations and [entry.value for entry in solution] == pytest.approx(
        expected, abs=2e-8
    )


def test_solver_raises_on_inconsistent_system(spark):
    terms = [
        (1, row, column, 1 if row == column else -1, 1)
        for row in "ab"
        for column in "ab"
    ]
    schema = "season int, row string, column string, weight int, target int"
    system = spark.createDataFrame(terms, schema)
    with pytest.raises(Exception, match="no solution"):
        solve_per_season(system, 1e-6).collect()


@pytest.mark.parametrize(
    ("operator", "name"),
    [
        (game_logs.game_log, "player_game_log"),
        (game_logs.streaks, "hundred_yard_streaks"),
    ],
)
def test_game_logs_exceeding_max_group_rows_match_sql(
    spark, awkward_data, operator, name
):
    tables = (
        read_table(spark, awkward_data, table) for table in ("stat_lines", "games")
    )
    result = operator(*tables, max_group_rows=4)
    assert_matches_sql(result.toArrow(), sql.load_definitions()[name], awkward_data)


@pytest.mark.parametrize("chunk_rows", [7, 10_000])
def test_connected_components_on_shuffled_chain_star_and_separate_graph(
    spark, chunk_rows
):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [(1, src, dst) for src, dst in zip(chain, chain[1:])]
    edges += [(1, 999, leaf) for leaf in range(500, 550)] * 2 + [(1, 7, 7), (2, 5, 999)]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(edges, "graph int, one bigint, other bigint")
    components_df = connected_components(
        edges_df, "one", "other", ["graph"], chunk_rows
    )
    actual = index_by_key(components_df, "graph", "node")
    assert {
        key: (row["component"], row["component_size"]) for key, row in actual.items()
    } == {
        **{(1, node): (0, 200) for node in chain},
        **{(1, node): (500, 51) for node in [*range(500, 550), 999]},
        **{(2, node): (5, 2) for node in (5, 999)},
    }


def _generate_point_cloud(shape: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    if shape == "few":
        return rng.normal(size=(4, 3))
    gaussian = rng.normal(size=(500, 3))
    grid = rng.integers(0, 5, size=(400, 3))
    return np.vstack([gaussian, grid, np.ones((500, 3)), [[90, 0, 0], [-70, 50, 0]]])


@pytest.mark.parametrize("shape", ["few", "ties, copies and outliers"])
def test_neighbors_are_exact_across_many_cells(spark, shape):
    points = _generate_point_cloud(shape)
    points_df = spark.createDataFrame(
        enumerate(points.tolist()), "id bigint, point array<double>"
    )
    neighbors_df = nearest_neighbors(points_df, 3, cell_points=16)
    criteria.assert_exact_neighbors(neighbors_df.toPandas(), pd.DataFrame(points), 3)
