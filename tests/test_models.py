"""Tests for the ML queries on held-out seasons and for name matching on synthetic names."""

from __future__ import annotations

from pathlib import Path

import pytest

from pressbox.models import archetypes, comparables, positions, projection, wins
from pressbox.operators.ages import match_player_names, prospect_board
from pressbox.queries import models
from tests import criteria
from tests.builders import (
    make_df,
    make_game,
    index_by_key,
    make_stat_line,
    records,
    make_skill_season,
)
from tests.comparing import create_duckdb_connection


@pytest.mark.parametrize(
    "name",
    [
        "next_season_yards",
        "position_classifier",
        "player_archetypes",
        "win_probability",
    ],
)
def test_model_meets_acceptance_criteria(spark, larger_data, name):
    result = getattr(models, name)(spark, larger_data)
    getattr(criteria, name)(
        result.toArrow().to_pandas(), create_duckdb_connection(larger_data)
    )


def test_projection_meets_acceptance_criteria_on_largest_dataset(spark, sample_data):
    data_dir = str(Path(sample_data).with_name("sf0.1"))
    result = models.next_season_yards(spark, data_dir)
    criteria.next_season_yards(
        result.toArrow().to_pandas(), create_duckdb_connection(data_dir)
    )


def test_predictions_are_null_without_training_data(spark):
    seasons = make_df(
        spark, "skill_seasons", [make_skill_season(1, 2019, receptions=3)]
    )
    lines = make_df(spark, "stat_lines", [make_stat_line()])
    rosters = make_df(spark, "rosters", [])
    games = make_df(spark, "games", [make_game(1, "North", "North")])
    ratings = make_df(
        spark, "team_ratings", [{"season": 2018, "school": "North", "rating": 1.0}]
    )
    assert projection.next_season_yards(seasons).first().predicted_yds is None
    assert (
        positions.predict_positions(lines, rosters).first().predicted_position is None
    )
    assert wins.predict_win_probabilities(games, ratings).first().home_win_prob is None


def test_single_training_example_produces_valid_predictions(spark):
    years = (2014, 2015, 2019)
    seasons = [make_skill_season(1, year, receptions=3, rec_yds=40) for year in years]
    games = make_df(
        spark,
        "games",
        [make_game(n, "North", "North", season=n + 1) for n in years[1:]],
    )
    ratings = [{"season": year, "school": "North", "rating": 1.0} for year in years]
    roster_row = {
        "player_id": 1,
        "season": 2014,
        "school": "North",
        "player_position": "qb ",
    }
    lines = make_df(
        spark, "stat_lines", [make_stat_line(season=2014), make_stat_line()]
    )

    yards_df = projection.next_season_yards(make_df(spark, "skill_seasons", seasons))
    win_probs_df = wins.predict_win_probabilities(
        games, make_df(spark, "team_ratings", ratings)
    )
    positions_df = positions.predict_positions(
        lines, make_df(spark, "rosters", [roster_row])
    )
    assert yards_df.first().predicted_yds == pytest.approx(40)
    assert 0.5 < win_probs_df.first().home_win_prob < 1
    assert positions_df.first().predicted_position == "QB"


def test_features_do_not_leak_future_seasons(spark):
    career = [
        make_skill_season(1, 2016 + n, receptions=9, rec_yds=100 * n + 50)
        for n in range(3)
    ]
    full_features, truncated_features = (
        index_by_key(
            projection.build_examples(make_df(spark, "skill_seasons", rows)).drop(
                "actual_yds"
            ),
            "season",
        )
        for rows in (career, career[:2])
    )
    assert full_features[2017] == truncated_features[2017]


def test_five_distinct_usage_profiles_yield_five_clusters_despite_imbalance(spark):
    counts = [(1_000, 0)] * 300 + [(0, 1_000)] * 300 + [(900, 100), (999, 1), (998, 2)]
    rows = [
        make_skill_season(n, 2019, carries=carries, receptions=receptions)
        for n, (carries, receptions) in enumerate(counts)
    ]
    assignments = records(
        archetypes.cluster_archetypes(make_df(spark, "skill_seasons", rows))
    )
    assert {row["archetype"] for row in assignments} == {0, 1, 2, 3, 4}


def test_identical_careers_are_zero_distance_neighbors(spark):
    rows = [make_skill_season(n, 2019, receptions=40) for n in range(20)]
    neighbors = records(
        comparables.find_similar_receivers(make_df(spark, "skill_seasons", rows))
    )
    assert len({(row["player_id"], row["neighbor_id"]) for row in neighbors}) == 100
    assert all(
        row["distance"] == 0 and row["player_id"] != row["neighbor_id"]
        for row in neighbors
    )


def test_name_matching_handles_variants_typos_and_ambiguity(spark):
    known_names = [
        "Zoë O'Dell",
        'Kit "Jet" Marlow III',
        *["Sam Reyes"] * 2,
        "Sam Reyes Jr",
        "Al Li",
    ]
    known_names += ["Dan Ashby", "Don Ashby", "Ty Hill", "Bo Nix"]
    expected = {
        " zoë o'dell": (0, "exact", 0, 1, 1),
        "Zoe ODell'": (0, "normalized", 0, 1, 1),
        "Kit Marlow, Jr.": (1, "normalized", 0, 1, 1),
        "Kit Marlowe": (1, "misspelt", 1, 1, 0.9),
        "Kit Marow": (1, "misspelt", 1, 1, 0.89),
        "Kit Merlow": (1, "misspelt", 1, 1, 0.89),
        "Kit Malrow": (1, "misspelt", 2, 1, 0.78),
        "Ty Hil": (8, "misspelt", 1, 1, 0.83),
        "Bo Nixx": (9, "misspelt", 1, 1, 0.83),
        "Al Lu": (5, "misspelt", 1, 1, 0.75),
        "Bo Nix": (9, "exact", 0, 1, 1),
        "Sam Reyes": (None, "ambiguous", 0, 2, 0.5),
        "SAM REYES JR": (4, "exact", 0, 1, 1),
        "Sam Reyez": (None, "ambiguous", 1, 3, 0.29),
        "Den Ashby": (None, "ambiguous", 1, 2, 0.44),
        "Kat Merlow": (None, "unmatched", None, 0, 0),
        "?": (None, "unmatched", None, 0, 0),
    }
    rows = [
        make_skill_season(n, 2019, player_name=name, receptions=n)
        for n, name in enumerate(known_names)
    ]
    rows.append(make_skill_season(9, 2020, player_name="BO NIX"))
    ages = [{"player_name": name, "age": 22.0} for name in [*expected, *expected, None]]
    matches_df = match_player_names(
        make_df(spark, "player_ages", ages), make_df(spark, "skill_seasons", rows)
    )
    columns = ("player_id", "match_type", "edit_distance", "candidates")
    assert {
        name: (*(row[column] for column in columns), round(row["confidence"], 2))
        for name, row in index_by_key(matches_df, "listed_name").items()
    } == expected


def test_ages_are_adjusted_relative_to_age_season(spark):
    seasons = make_df(
        spark, "skill_seasons", [make_skill_season(1, 2018, receptions=40)]
    )
    ages = make_df(spark, "player_ages", [{"player_name": "P1", "age": 23.5}])
    assert prospect_board(seasons, ages, age_season=2020).first().age == 21.5
