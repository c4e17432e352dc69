"""Acceptance criteria for queries whose expected results cannot be expressed in plain SQL.

Each check takes a query's result and a DuckDB connection over its input tables, and computes the
expected result or a quality threshold by brute force.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from duckdb import DuckDBPyConnection as Database

from pressbox.queries.sql import expand_references


def _run_sql(database: Database, sql: str) -> pd.DataFrame:
    return database.sql(expand_references(sql)).to_arrow_table().to_pandas()


def _assert_frames_equal(
    result: pd.DataFrame, expected: pd.DataFrame, *keys: str
) -> None:
    sorted_result, sorted_expected = (
        df[list(expected.columns)].sort_values(list(keys), ignore_index=True)
        for df in (result, expected)
    )
    pd.testing.assert_frame_equal(
        sorted_result, sorted_expected, check_dtype=False, rtol=1e-10, atol=1e-7
    )


def simple_rating(result: pd.DataFrame, database: Database) -> None:
    """Check that ratings match the zero-mean solution of a dense least-squares solve."""
    season_frames = []
    for season, games in _run_sql(database, "FROM $results").groupby("season"):
        adjacency = pd.crosstab(games.school, games.opponent)
        margins = (games.scored - games.conceded).groupby(games.school)
        laplacian = np.diag(adjacency.sum(axis=1)) - adjacency.to_numpy()
        rating = np.linalg.lstsq(laplacian, margins.sum(), rcond=1e-10)[0]
        schools = margins.agg(games="size", mean_margin="mean").reset_index()
        season_frames.append(schools.assign(season=season, true_rating=rating))
    expected = pd.concat(season_frames)
    _assert_frames_equal(
        result, expected.drop(columns="true_rating"), "season", "school"
    )
    joined = result.merge(expected, on=["season", "school"])
    np.testing.assert_allclose(joined.rating, joined.true_rating, atol=0.004)


def opponent_adjusted_yards(result: pd.DataFrame, database: Database) -> None:
    """Check that offense and defense effects match a dense ridge regression."""
    observations = _run_sql(
        database,
        """WITH paired AS (
          FROM $game_yards QUALIFY count(*) OVER (PARTITION BY season, game_id) = 2)
        SELECT own.*, other.school AS opponent
        FROM paired AS own JOIN paired AS other USING (season, game_id)
        WHERE own.school <> other.school""",
    )
    expected = []
    for season, games in observations.groupby("season"):
        design = (
            np.hstack([pd.get_dummies(games.school), pd.get_dummies(games.opponent)])
            * 1.0
        )
        mean = games.yards.mean()
        ridge = design.T @ design + np.eye(design.shape[1])
        offense, defense = np.linalg.solve(
            ridge, design.T @ (games.yards - mean)
        ).reshape(2, -1)
        schools = (
            games.groupby("school")
            .size()
            .reset_index(name="games")
            .assign(season=season)
        )
        expected.append(
            schools.assign(adj_offense=mean + offense, adj_defense=mean + defense)
        )
    _assert_frames_equal(result, pd.concat(expected), "season", "school")


def weekly_elo(result: pd.DataFrame, database: Database) -> None:
    """Check that Elo ratings match a sequential replay of the games."""
    games = _run_sql(
        database, "SELECT *, season_type = 'postseason' AS postseason FROM $results"
    )
    rating = defaultdict(lambda: 1500.0)
    expected = []
    for (season, postseason, week), week_games in games.groupby(
        ["season", "postseason", "week"]
    ):
        residuals = defaultdict(list)
        for row in week_games.itertuples():
            outcome = (
                1
                if row.scored > row.conceded
                else 0.5 if row.scored == row.conceded else 0
            )
            rating_diff = rating[season, row.opponent] - rating[season, row.school]
            residuals[row.school].append(outcome - 1 / (1 + 10 ** (rating_diff / 400)))
        for school, values in residuals.items():
            before = rating[season, school]
            after = rating[season, school] = before + 20 * sum(values) / len(values)
            expected.append(
                (season, postseason, week, school, len(values), before, after)
            )
    _assert_frames_equal(
        result, pd.DataFrame(expected, columns=result.columns), *result.columns[:4]
    )


def approx_distinct_players(result: pd.DataFrame, database: Database) -> None:
    """Check that line counts are exact and player counts are within 5 percent or two players."""
    exact = _run_sql(
        database,
        """SELECT category, season, count(*) AS line_count, count(DISTINCT player_id) AS truth
        FROM $clean_lines GROUP BY category, ROLLUP (season)""",
    )
    _assert_frames_equal(result, exact.drop(columns="truth"), "category", "season")
    joined = result.merge(exact, on=["category", "season"])
    assert (
        (joined.players - joined.truth).abs() <= np.maximum(2, 0.05 * joined.truth)
    ).all()


def approx_yardage_quantiles(result: pd.DataFrame, database: Database) -> None:
    """Check that each quantile estimate is an observed value within the rank error tolerance."""
    groups = (
        _run_sql(database, "FROM $performances").groupby(["season", "category"]).yards
    )
    assert len(result) == len(groups)
    for row in result.itertuples():
        yards = np.sort(groups.get_group((row.season, row.category)))
        assert row.performances == len(yards)
        for percentile in (25, 50, 90, 99):
            ranks = np.flatnonzero(yards == getattr(row, f"p{percentile}")) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(yards)).min()
                <= 0.002 * len(yards) + 1
            )


def similar_receivers(result: pd.DataFrame, database: Database) -> None:
    """Check that neighbor distances match an exact nearest-neighbor search at every rank."""
    receivers = _run_sql(
        database,
        """SELECT player_id, sum(COLUMNS('^(rec.*)'))::DOUBLE AS "sum_\\1", max(COLUMNS('^rec'))
        FROM $season_records GROUP BY player_id HAVING max(receptions) > 30""",
    ).set_index("player_id")
    assert_exact_neighbors(
        result, receivers / receivers.std(ddof=0).replace(0, np.inf), 5
    )


def assert_exact_neighbors(result: pd.DataFrame, points: pd.DataFrame, k: int) -> None:
    """Check ``(id, neighbor_rank, neighbor_id, distance)`` rows against all pairwise distances."""
    k = min(k, len(points) - 1)
    assert len(result) == k * len(points)
    for point_id, neighbors in result.sort_values("neighbor_rank").groupby(
        result.columns[0]
    ):
        all_distances = np.linalg.norm(
            points.to_numpy() - points.loc[point_id].to_numpy(), axis=1
        )
        distances = pd.Series(all_distances, points.index).drop(point_id)
        assert list(neighbors.neighbor_rank) == list(range(1, k + 1))
        assert neighbors.neighbor_id.is_unique
        np.testing.assert_allclose(
            neighbors.distance, distances[neighbors.neighbor_id], atol=1e-9
        )
        np.testing.assert_allclose(
            neighbors.distance, np.sort(distances)[:k], atol=1e-9
        )


def next_season_yards(result: pd.DataFrame, database: Database) -> None:
    """Check that error on held-out seasons is at most 5 percent above a linear baseline."""
    examples = _run_sql(
        database,
        """SELECT now.player_id, now.season, now.rec_yds, later.rec_yds AS actual_yds
        FROM $season_records AS now LEFT JOIN $season_records AS later
          ON later.player_id = now.player_id AND later.season = now.season + 1
        WHERE now.receptions > 0""",
    )
    train = examples[examples.season <= 2015].dropna()
    test = examples[examples.season > 2015]
    _assert_frames_equal(result, test.drop(columns="rec_yds"), "player_id", "season")
    assert np.isfinite(result.predicted_yds).all()
    held_out = result.merge(test).dropna()
    if min(len(train), len(held_out)) >= 100:
        linear_model = np.poly1d(np.polyfit(train.rec_yds, train.actual_yds, 1))
        baseline_error = np.linalg.norm(
            held_out.actual_yds - linear_model(held_out.rec_yds)
        )
        assert (
            np.linalg.norm(held_out.actual_yds - held_out.predicted_yds)
            <= 1.05 * baseline_error
        )


def position_classifier(result: pd.DataFrame, database: Database) -> None:
    """Check that accuracy on held-out seasons beats the majority-class baseline by at least 0.2."""
    examples = _run_sql(
        database,
        """WITH labels AS (
          SELECT season, player_id, min(player_position) AS roster_position FROM $listings
          WHERE player_position IN ('QB', 'RB', 'WR', 'TE', 'DL', 'LB', 'DB')
          GROUP BY ALL HAVING count(DISTINCT player_position) = 1)
        SELECT DISTINCT season, player_id, roster_position
        FROM $measured_lines LEFT JOIN labels USING (season, player_id)
        WHERE measure IS NOT NULL""",
    )
    train = examples[examples.season <= 2017].dropna()
    _assert_frames_equal(
        result, examples[examples.season > 2017], "season", "player_id"
    )
    assert result.predicted_position.isin(
        ["QB", "RB", "WR", "TE", "DL", "LB", "DB"]
    ).all()
    held_out = result.dropna()
    if min(len(train), len(held_out)) >= 200:
        baseline = (held_out.roster_position == train.roster_position.mode()[0]).mean()
        assert (
            held_out.roster_position == held_out.predicted_position
        ).mean() >= baseline + 0.2


def player_archetypes(result: pd.DataFrame, database: Database) -> None:
    """Check for five compact clusters, with nearly all players assigned to the nearest centroid."""
    players = _run_sql(
        database,
        """SELECT player_id,
          sum(carries + receptions + punt_returns + kick_returns)::BIGINT AS touches,
          sum(carries) / touches AS carry_mix, sum(receptions) / touches AS reception_mix,
          sum(punt_returns) / touches AS punt_mix, sum(kick_returns) / touches AS kick_mix
        FROM $season_records GROUP BY player_id HAVING touches > 30""",
    )
    _assert_frames_equal(result, players, "player_id")
    points = result.filter(like="_mix")
    centroids = points.groupby(result.archetype).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = np.square(points.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.archetype]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.15 * np.square(points - points.mean()).to_numpy().sum()
    )


def win_probability(result: pd.DataFrame, database: Database) -> None:
    """Check that log loss on held-out seasons is at most 0.01 above a logistic baseline."""
    examples = _run_sql(
        database,
        """WITH prior AS (
          SELECT season + 1 AS season, school, avg(DISTINCT rating) AS points
          FROM team_ratings WHERE isfinite(rating) GROUP BY ALL)
        SELECT DISTINCT game_id, games.season, home.points - away.points AS lead,
          nullif(home_points, away_points) > away_points AS home_won
        FROM games
        JOIN prior AS home ON (home.season, home.school) = (games.season, home_team)
        JOIN prior AS away ON (away.season, away.school) = (games.season, away_team)""",
    )
    train = examples[examples.season <= 2016].dropna()
    test = examples[examples.season > 2016]
    _assert_frames_equal(result, test.drop(columns="lead"), "game_id")
    assert result.home_win_prob.between(0, 1, inclusive="neither").all()
    held_out = result.merge(test[["game_id", "lead"]]).dropna()
    if min(len(train), len(held_out)) >= 200:
        design = np.vander(train.lead, 2)
        weights = np.zeros(2)
        for _ in range(25):
            probs = 1 / (1 + np.exp(-design @ weights))
            hessian = design.T @ (design * (probs * (1 - probs))[:, None])
            gradient = design.T @ (train.home_won.astype(float) - probs)
            weights += np.linalg.solve(hessian, gradient)
        baseline_probs = 1 / (1 + np.exp(-np.vander(held_out.lead, 2) @ weights))
        loss, baseline_loss = (
            -np.log(np.where(held_out.home_won.astype(bool), probs, 1 - probs)).mean()
            for probs in (held_out.home_win_prob, baseline_probs)
        )
        assert loss <= baseline_loss + 0.01
