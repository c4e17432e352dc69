"""End-to-end tests from stat lines to receiver profiles, using four hand-verifiable games."""

from __future__ import annotations

import math

import pytest

from pressbox.catalog import PLAYER_SEASON_KEY
from pressbox.operators import careers, marts, pivots, players, teams
from pressbox.operators.lines import is_clean
from pressbox.schemas import PLAYER_SEASONS
from pressbox.session import materialize
from tests.builders import (
    to_multiset,
    parse_box_lines,
    make_df,
    index_by_key,
    make_stat_line,
    records,
)

LINES = parse_box_lines("""
    2018,1,North,1,Quinn,passing,30/40 300 3 1
    2018,1,North,1,Quinn,rushing,5 -10 0
    2018,1,North,1,Quinn,fumbles,1
    2018,1,North,2,Wren,receiving,20 200 2
    2018,1,North,3,Remy,receiving,10 100 1
    2018,1,North,4,Sage,rushing,15 90 1
    2018,1,North,-1," Team",rushing,2 -4 0
    2018,1,North,5,Dale,defensive,8 5 1.5 2 1 0 0
    2018,1,North,6,Indy,interceptions,2
    2018,1,North,7,Kit,kickReturns,3 70 0
    2018,1,North,7,Kit,puntReturns,1 12 0
    2018,1,North,8,Pat,kicking,9
    2018,2,North,1,Quinn,passing,15/20 150 1 0 --
    2018,2,North,2,Wren,receiving,15 150 1
    2018,2,North,5,Dale,defensive,4 2 1 1.5 0 1 0
    2019,3,North,1,Quinn,passing,50/80 800 4 2
    2019,3,North,2,Wren,receiving,10 400 3
    2019,3,North,4,Sage,receiving,40 400 1
    2019,3,South,11,Zed,receiving,31 310 1
    2019,3,South,12,Ash,receiving,30 90 1
    2005,4,South,9,Olly,receiving,35 300 2
    2005,4,South,10,Val,passing,35/50 300 2 0
    """)


def make_updated_lines(filters: dict, **overrides) -> list[dict]:
    return [
        {**row, **overrides} if filters.items() <= row.items() else row for row in LINES
    ]


def values(row: dict, columns: str) -> tuple:
    return tuple(row[name] for name in columns.split())


@pytest.fixture(scope="module")
def master_of(spark):
    return lambda rows, **options: materialize(
        players.player_seasons(make_df(spark, "stat_lines", rows), **options)
    )


@pytest.fixture(scope="module")
def master(master_of):
    return master_of(LINES)


@pytest.fixture(scope="module")
def seasons(master):
    return index_by_key(master, "player_name", "season")


def test_placeholders_are_dropped(spark):
    assert (
        len(LINES),
        make_df(spark, "stat_lines", LINES).filter(is_clean()).count(),
    ) == (73, 69)


def test_team_totals_exclude_team_entries_and_separate_interception_types(spark):
    totals = index_by_key(
        teams.aggregate_team_games(make_df(spark, "stat_lines", LINES)),
        "game_id",
        "school",
    )
    assert len(totals) == 5
    assert values(totals[1, "North"], "team_carries team_rush_yds") == (20, 80)
    assert values(totals[1, "North"], "team_pass_ints team_def_int team_def_sacks") == (
        1,
        2,
        1.5,
    )


def test_team_columns_include_only_games_played(seasons):
    columns = "games receptions team_receptions team_attempts"
    assert values(seasons["Wren", 2018], columns) == (2, 35, 45, 60)
    assert values(seasons["Remy", 2018], columns) == (1, 10, 30, 40)


def test_team_pass_attempts_require_receiving_stats(seasons):
    assert values(seasons["Quinn", 2018], "completions attempts team_attempts") == (
        45,
        60,
        0,
    )


def test_fractions_are_truncated_after_season_aggregation(seasons, master_of):
    assert values(seasons["Dale", 2018], "def_sacks def_tfl team_def_sacks") == (
        2,
        3,
        2,
    )
    untruncated = index_by_key(
        master_of(LINES, keep_fractions=True), "player_name", "season"
    )
    assert values(untruncated["Dale", 2018], "def_sacks def_tfl") == (2.5, 3.5)


def test_fractional_stats_sum_without_rounding_error(master_of):
    fractional_stat = dict(category="defensive", stat_type="TFL", stat_value="0.1")
    (season,) = records(
        master_of(make_stat_line(game_id=n, **fractional_stat) for n in range(10))
    )
    assert values(season, "def_tfl team_def_tfl games") == (1, 1, 10)


def test_games_played_depends_on_stat_category(seasons):
    assert len(seasons) == 14
    assert values(seasons["Indy", 2018], "games def_int team_def_tot") == (1, 2, 0)
    assert values(seasons["Kit", 2018], "games punt_returns kick_returns") == (0, 1, 3)
    assert ("Pat", 2018) not in seasons


def test_season_peaks_and_career_totals_include_only_eligible_players(master):
    skill_df = marts.skill_stats(master)
    assert set(
        index_by_key(careers.compute_season_peaks(skill_df), "player_name_max")
    ) == {"Wren", "Zed", "Olly"}
    player_ids = set(
        index_by_key(careers.compute_career_totals(skill_df), "player_id_career")
    )
    assert player_ids == {1, 2, 3, 4, 5, 6, 7, 11, 12}


def test_receiver_profiles(master):
    profiles = index_by_key(
        careers.build_receiver_profiles(marts.skill_stats(master)), "player_name_max"
    )
    assert set(profiles) == {"Wren", "Zed"}
    wren = profiles["Wren"]
    assert values(wren, "receptions_max rec_yds_max ms_rec_max") == (35, 400, 35 / 45)
    assert values(wren, "rec_yds_career ms_rec_career est_yprr_career") == (
        750,
        45 / 95,
        750 / 140,
    )
    assert values(profiles["Zed"], "ms_rec_yds_max est_yprr_max") == (0.775, math.inf)


def test_missing_or_duplicate_lines_do_not_change_game_count(master_of):
    game_filter = {"player_name": "Wren", "game_id": 2}
    incomplete_lines = make_updated_lines(
        {**game_filter, "stat_type": "YDS"}, stat_value="--"
    )
    rows = incomplete_lines + [
        row for row in incomplete_lines if game_filter.items() <= row.items()
    ]
    wren = index_by_key(master_of(rows), "player_name", "season")["Wren", 2018]
    assert values(wren, "games receptions rec_yds") == (2, 50, 200)


def test_second_school_double_counts_mart_totals_without_one_identity(master_of):
    transfer_lines = make_updated_lines(
        {"player_name": "Quinn", "game_id": 2}, school="South"
    )
    for one_identity, expected_yards in ((False, 900), (True, 450)):
        mart_df = marts.qb_stats(master_of(transfer_lines, one_identity=one_identity))
        assert (
            index_by_key(mart_df, *PLAYER_SEASON_KEY)[2018, 1]["pass_yds"]
            == expected_yards
        )


def test_name_variant_creates_separate_career(master_of):
    renamed_df = master_of(
        make_updated_lines(
            {"player_name": "Wren", "season": 2019}, player_name="Wren Jr"
        )
    )
    profiles_df = careers.build_receiver_profiles(marts.skill_stats(renamed_df)).filter(
        "player_id_max = 2"
    )
    assert sorted(row["receptions_career"] for row in records(profiles_df)) == [10, 35]


def test_player_with_null_name_counts_in_team_totals_but_is_excluded_from_marts(
    master_of,
):
    master_df = master_of(make_updated_lines({"player_name": "Remy"}, player_name=None))
    mart = index_by_key(marts.skill_stats(master_df), *PLAYER_SEASON_KEY)
    assert index_by_key(master_df, *PLAYER_SEASON_KEY)[2018, 3]["rec_yds"] == 100
    assert (2018, 3) not in mart
    assert mart[2018, 2]["team_rec_yds"] == 450


def test_missing_category_defaults_to_zero(master_of):
    master_df = master_of([row for row in LINES if row["category"] != "defensive"])
    assert master_df.columns == PLAYER_SEASONS.names
    assert {values(row, "def_tot team_def_tot") for row in records(master_df)} == {
        (0, 0)
    }


def test_result_is_independent_of_row_order_and_partitioning(spark, master):
    repartitioned_df = make_df(spark, "stat_lines", reversed(LINES)).repartition(7)
    assert to_multiset(players.player_seasons(repartitioned_df)) == to_multiset(master)


def test_pivot_creates_column_for_each_stat_type(spark):
    nonstandard_lines = [
        make_stat_line(category="passing", stat_type=stat_type, stat_value="3")
        for stat_type in ("yds", "a.`b")
    ]
    pivoted_df = pivots.by_team_game(
        make_df(spark, "stat_lines", LINES + nonstandard_lines), "passing"
    )
    labels = ["c", "att", "yds", "td", "int", "a_b", "yds_2"]
    assert pivoted_df.columns[3:] == [f"stat_{label}" for label in labels]
    totals = index_by_key(pivoted_df, "season", "game_id")
    assert values(totals[2018, 1], "stat_c stat_att stat_yds stat_yds_2") == (
        30,
        40,
        300,
        None,
    )
    assert values(totals[2019, 1], "stat_yds stat_yds_2 stat_a_b") == (None, 3, 3)


@pytest.mark.parametrize(
    "operator",
    [
        pivots.by_team_game,
        pivots.by_player_season,
        teams.team_category,
        players.player_category,
    ],
)
def test_unknown_category_is_rejected(spark, operator):
    with pytest.raises(ValueError, match="Unknown category 'Fumbles'"):
        operator(make_df(spark, "stat_lines", LINES), "Fumbles")


def test_pivot_supports_over_1000_stat_types(spark):
    rows = [
        make_stat_line(category="fumbles", stat_type=f"T{n}", stat_value=str(n))
        for n in range(1_001)
    ]
    pivoted_row = pivots.by_team_game(
        make_df(spark, "stat_lines", rows), "fumbles"
    ).first()
    assert [pivoted_row[f"stat_t{n}"] for n in range(1_001)] == list(range(1_001))
