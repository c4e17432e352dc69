"""Test queries on small synthetic inputs against hand-computed results.

Each case is named after its query and returns the input tables and all expected rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from math import inf, nan

import pytest

from pressbox.queries.index import get_all_queries
from tests.builders import (
    BASE_FETCH_TIME,
    parse_box_lines,
    make_game,
    make_stat_line,
    nest_stat_lines,
    make_response,
    make_skill_season,
    write_tables,
)
from tests.comparing import run_queries_concurrently

CASES: dict[str, Callable[[], tuple[dict, list[tuple]]]] = {}

# Two games for one team, both with player 1. The "Team" row and "--" values do not affect totals.
OFFENSE_LINES = parse_box_lines("""
    2019,1,N,1,A,passing,10/20 100 1 2
    2019,1,N,2,B,passing,1/1 30 1 0
    2019,1,N,1,A,rushing,3 -4 0
    2019,1,N,-1,Team,rushing,9 9 9
    2019,1,N,2,B,receiving,2 25 --
    2019,1,N,1,A,interceptions,1 40
    2019,2,N,1,A,interceptions,-- 12
    2019,1,N,1,A,puntReturns,2 15 0
    2019,2,N,1,A,puntReturns,1 60 1
    2019,2,N,2,B,kickReturns,3 7x 0
    2019,1,N,1,A,fumbles,2 1
    2019,2,N,2,B,fumbles,-- -- 1
    """)
DEFENSE_LINES = parse_box_lines("""
    2019,1,N,1,A,defensive,3 2 0.5 1 0 0 0
    2019,1,N,2,B,defensive,9 4 1.5 1 0 1 0
    2019,2,N,2,B,defensive,4 4 1.0 0 2 0 1
    2019,2,N,3,C,interceptions,2
    """)


def case(function: Callable) -> Callable:
    CASES[function.__name__] = function
    return function


def yards(amount: int, **fields) -> dict:
    return make_stat_line(stat_value=str(amount), **fields)


def listed(player_id: int, season: int = 2019, school: str = "North", **fields) -> dict:
    return dict(player_id=player_id, season=season, school=school, **fields)


def make_ratings(school: str, *ratings: float | None) -> list[dict]:
    return [dict(season=2019, school=school, rating=rating) for rating in ratings]


@case
def defense_stats():
    second_school_line = make_stat_line(
        game_id=9, school="S", player_name="A", category="kicking"
    )
    return {"stat_lines": [*DEFENSE_LINES, second_school_line]}, [
        (2019, 1, "A", 2, 0, 0, 0, 4, 0, 2, 6, 0, 0, 2, 4, 12, 0, 4, 24),
        (2019, 2, "B", 2, 2, 1, 2, 8, 1, 1, 13, 0, 2, 1, 3, 10, 1, 2, 16),
        (2019, 3, "C", 1, 0, 0, 0, 0, 0, 0, 0, 2, 0, 0, 0, 0, 0, 0, 0),
    ]


@case
def defense_share():
    return {"stat_lines": DEFENSE_LINES}, [
        (2019, 1, 1, 3 / 12, 0.5 / 2, 1 / 2, None),
        (2019, 2, 2, 13 / 16, 2.5 / 3, 1 / 2, 1),
    ]


@case
def defender_profile():
    next_season_lines = parse_box_lines("2020,3,N,1,A,defensive,8 0 0.5")
    return {"stat_lines": DEFENSE_LINES + next_season_lines}, [
        (1, 2019, 2020, 2, 11, 1, 1, 0, 0, 8, 0.5, 11 / 20, 1 / 2.5),
        (2, 2019, 2019, 2, 13, 1, 2.5, 2, 0, 13, 2.5, 13 / 16, 2.5 / 3),
        (3, 2019, 2019, 0, 0, 0, 0, 0, 2, 0, 0, None, None),
    ]


@case
def team_defense():
    return {"stat_lines": DEFENSE_LINES}, [
        (2019, 1, "N", 0, 1, 2, 6, 0, 2, 12, 0),
        (2019, 2, "N", 2, 0, 1, 4, 1, 0, 4, 2),
    ]


CASES.update(
    (name, lambda expected=expected: ({"stat_lines": OFFENSE_LINES}, expected))
    for name, expected in {
        "team_passing": [(2019, 1, "N", 11, 21, 130, 2, 2)],
        "team_rushing": [(2019, 1, "N", 3, -4, 0)],
        "team_receiving": [(2019, 1, "N", 2, 25, 0)],
        "team_interceptions": [(2019, 1, "N", 1), (2019, 2, "N", 0)],
        "player_interceptions": [(2019, 1, 2, 1)],
        "player_punt_returns": [(2019, 1, 3, 75, 1)],
        "player_kick_returns": [(2019, 2, 3, 0, 0)],
        "player_fumbles": [(2019, 1, 2), (2019, 2, 0)],
    }.items()
)


@case
def receiving_share():
    north_lines = [yards(30), yards(10, player_id=2), yards(60, player_id=2, game_id=2)]
    south_lines = [yards(n, school="South", player_id=10 + n) for n in (-5, 0, 5)]
    return {"stat_lines": north_lines + south_lines}, [
        (2019, "North", 1, 1, 30, 40, 100, 0.75, 0.3),
        (2019, "North", 2, 2, 70, 100, 100, 0.7, 0.7),
        (2019, "South", 5, 1, -5, 0, 0, -inf, -inf),
        (2019, "South", 10, 1, 0, 0, 0, nan, nan),
        (2019, "South", 15, 1, 5, 0, 0, inf, inf),
    ]


@case
def target_concentration():
    north_lines = [
        yards(yardage, player_id=n)
        for n, yardage in enumerate([40, 20, 20, 20, 0, -10])
    ]
    return {"stat_lines": [*north_lines, yards(-3, school="South")]}, [
        (2019, "North", 6, 90, 0.4, 0.8, 0.28, 1 / 0.28),
        (2019, "South", 1, -3, None, None, None, None),
    ]


@case
def passer_rating():
    box_text = "2019,1,N,1,A,passing,1/1 50 1 0\n2019,2,S,1,B,passing,4/9 50 0 1"
    return {
        "stat_lines": parse_box_lines(f"{box_text}\n2019,1,N,2,C,passing,0/0 7 0 0")
    }, [(2019, 1, 5, 10, 100, 1, 1, 0.5, 10, 147)]


@case
def passer_profile():
    box_text = """
        2017,1,N,1,A,passing,50/100 500 0 0
        2018,2,N,1,A,passing,50/100 500 0 0
        2019,3,N,1,A,passing,50/50 1000 10 1
    """
    return {"stat_lines": parse_box_lines(box_text)}, [
        (1, 2017, 2019, 150, 250, 2000, 10, 1, 0.6, 8, 139.6, 92, 2017)
    ]


@case
def season_leaders():
    yardages = [90, 80, 80, 70, 60, 50, 40, 30, 20, 10, 10, 5]
    ranks = [1, 2, 2, 4, 5, 6, 7, 8, 9, 10, 10]
    lines = [yards(yardage, player_id=n) for n, yardage in enumerate(yardages)]
    return {"stat_lines": [*lines, yards(0, category="rushing")]}, [
        (2019, "rec_yds", n, yardages[n], rank) for n, rank in enumerate(ranks)
    ]


@case
def school_record_book():
    lines = [
        yards(50),
        yards(49),
        yards(80, game_id=2, player_id=2),
        yards(80, game_id=2),
    ]
    lines += [yards(80, season=2018, game_id=7, player_id=3), yards(0, school="South")]
    return {"stat_lines": lines}, [
        ("North", "rec_yds", 1, 99, 2019, 1, 1),
        ("North", "rec_yds", 2, 80, 2018, 7, 3),
        ("North", "rec_yds", 3, 80, 2019, 2, 1),
    ]


@case
def player_game_log():
    next_week = BASE_FETCH_TIME + timedelta(days=7)
    start_dates = {1: None, 2: next_week, 3: next_week, 4: BASE_FETCH_TIME}
    games = [
        make_game(n, "North", "South", start_date=date)
        for n, date in start_dates.items()
    ]
    lines = [yards(10 * n, game_id=n) for n in range(1, 6)] + [
        yards(3, category="rushing")
    ]
    return {"games": games * 2, "stat_lines": lines}, [
        (2019, 1, 4, "regular", 1, BASE_FETCH_TIME, 1, 40, 40, 40),
        (2019, 1, 2, "regular", 1, next_week, 2, 20, 60, 30),
        (2019, 1, 3, "regular", 1, next_week, 3, 30, 90, 30),
        (2019, 1, 1, "regular", 1, None, 4, 13, 103, 21),
    ]


@case
def hundred_yard_streaks():
    yards_by_game = {1: 100, 3: 150, 4: 99, 5: 200, 6: 0, 7: 101, 8: 102, 9: 103}
    games = [
        make_game(n, "North", "South", season=2018 + (n > 1)) for n in range(1, 10)
    ]
    lines = [
        yards(yardage, game_id=n, season=2018 + (n > 1))
        for n, yardage in yards_by_game.items()
    ]
    return {"games": games, "stat_lines": lines}, [
        (1, 1, 3, 2018, 2, 250),
        (1, 7, 9, 2019, 3, 306),
    ]


@case
def roster_match():
    rosters = [
        listed(1, player_position=position)
        for position in (" wr", "te ", "?", "", None)
    ]
    rosters += [
        listed(2, school="South", player_position="QB"),
        listed(3, 2018),
        listed(5),
    ]
    lines = [make_stat_line(player_id=n) for n in (1, 2, 3, 5)] + [
        make_stat_line(player_id=4, school="NORTH")
    ]
    return {"stat_lines": lines, "rosters": rosters}, [
        (2019, "North", 1, "matched", "TE"),
        (2019, "North", 2, "other_school", None),
        (2019, "North", 3, "unlisted", None),
        (2019, "NORTH", 4, "no_roster", None),
        (2019, "North", 5, "matched", None),
    ]


@case
def position_group_shares():
    positions = [(1, "wr"), (1, "WR"), (2, "WR "), (3, "?")]
    lines = [yards(10 * n, player_id=n) for n in (1, 2, 3, 4)] + [
        yards(2, stat_type="REC")
    ]
    return {
        "rosters": [listed(n, player_position=position) for n, position in positions],
        "stat_lines": [*lines, yards(0, school="South")],
    }, [
        (2019, "North", "WR", 2, 2, 30, 0.3),
        (2019, "North", "UNKNOWN", 2, 0, 70, 0.7),
        (2019, "South", "UNKNOWN", 1, 0, 0, None),
    ]


@case
def returning_production():
    lines = [
        yards(30),
        yards(90, player_id=2),
        yards(0, category="rushing"),
        yards(5, school="S"),
    ]
    return {
        "stat_lines": lines,
        "rosters": [*[listed(1, 2020)] * 2, listed(2, 2020, "West")],
    }, [
        (2019, "North", "receiving", 120, 30, 0.25),
        (2019, "North", "rushing", 0, 0, None),
        (2019, "S", "receiving", 5, None, None),
    ]


@case
def team_season_summary():
    games = [
        *[make_game(1, "N", "S")] * 2,
        make_game(2, "S", "N", 7, 7),
        make_game(3, "N", "S", None),
    ]
    box_text = "2019,1,N,1,A,rushing,1 70\n2019,1,N,1,A,passing,1/1 30\n2019,1,S,2,B,rushing,1 40"
    lines = parse_box_lines(f"{box_text}\n2019,2,N,1,A,rushing,1 500")
    return {"games": [*games, make_game(4, "N", "N")], "stat_lines": lines}, [
        (2019, "N", 1, 0, 1, 28, 21, 1, 100, 40),
        (2019, "S", 0, 1, 1, 21, 28, 1, 40, 100),
    ]


@case
def conference_rollup():
    box_text = "2019,1,N,1,A,passing,2/3 20\n2019,1,N,1,A,rushing,1 5\n2019,1,S,2,B,rushing,0 9"
    games = [make_game(1, "N", "S", home_conference="Lakes")] * 2
    return {"games": games, "stat_lines": parse_box_lines(box_text)}, [
        ("school", 2019, "Lakes", "N", 1, 3, 20, 1, 5, 0.75),
        ("school", 2019, "Unknown", "S", 1, 0, 0, 0, 9, None),
        ("conference", 2019, "Lakes", None, 1, 3, 20, 1, 5, 0.75),
        ("conference", 2019, "Unknown", None, 1, 0, 0, 0, 9, None),
        ("season", 2019, None, None, 2, 3, 20, 1, 14, 0.75),
        ("all", None, None, None, 2, 3, 20, 1, 14, 0.75),
    ]


@case
def school_transfers():
    schools_by_season = {2016: ["B", "A"], 2019: ["A", "C", "C"], 2020: ["C"]}
    lines = [
        make_stat_line(season=season, game_id=n, school=school)
        for season in schools_by_season
        for n, school in enumerate(schools_by_season[season])
    ]
    return {"stat_lines": lines}, [(1, 2019, 2016, "A", "C", 20, 30)]


@case
def share_trend():
    player_season_yards = [
        (1, 2016, 10),
        (1, 2018, 20),
        (1, 2019, 50),
        (2, 2019, 20),
        (3, 2019, 20),
    ]
    rows = [
        make_skill_season(*key, receptions=1, rec_yds=yardage, team_rec_yds=100)
        for *key, yardage in player_season_yards
    ]
    rows += [
        make_skill_season(4, 2019, receptions=1),
        make_skill_season(5, 2019, team_rec_yds=9),
    ]
    return {"skill_seasons": rows}, [
        (2016, 1, 0.1, 1, None, None),
        (2018, 1, 0.2, 1, None, None),
        (2019, 1, 0.5, 1, 0.2, 0.3),
        (2019, 2, 0.2, 2 / 3, None, None),
        (2019, 3, 0.2, 2 / 3, None, None),
    ]


@case
def breakout_season():
    stats_by_season = {
        2013: (30, 900),
        2014: (31, 199),
        2017: (31, 200),
        2018: (60, 500),
    }
    return {
        "skill_seasons": [
            make_skill_season(
                1, season, receptions=receptions, rec_yds=yardage, team_rec_yds=1000
            )
            for season, (receptions, yardage) in stats_by_season.items()
        ]
    }, [(1, 2013, 2017, 3, 0.2, 2)]


@case
def rusher_profile():
    first_season_stats = dict(
        carries=10, rush_yds=50, team_carries=40, team_rush_yds=100, fumbles=1
    )
    rows = [
        make_skill_season(1, 2018, **first_season_stats),
        make_skill_season(1, 2018, school="South", **first_season_stats),
    ]
    rows += [
        make_skill_season(1, 2019, carries=20, rush_yds=40, rush_tds=2, team_carries=80)
    ]
    return {
        "skill_seasons": [
            *rows,
            make_skill_season(2, 2019, carries=1),
            make_skill_season(3, 2019),
        ]
    }, [
        (1, 30, 90, 2, 1, 3, 0.25, 0.9, 0.25, 2018),
        (2, 1, 0, 0, 0, 0, None, None, None, None),
    ]


@case
def receiver_profile_by_id():
    qualifying_stats = dict(
        receptions=31,
        rec_yds=300,
        team_receptions=62,
        team_rec_yds=900,
        team_attempts=100,
    )
    rows = [
        make_skill_season(1, 2005, **qualifying_stats),
        make_skill_season(2, 2005, **qualifying_stats),
    ]
    rows += [
        make_skill_season(1, 2006, player_name=name, rec_yds=60) for name in ("b", "Z")
    ]
    return {"skill_seasons": [*rows, make_skill_season(3, 2019, receptions=30)]}, [
        (1, "Z", 2, 31, 300, 0, 0.5, 1 / 3, None, 3, 31, 360, 0, 0.5, 0.4, None, 3.6)
    ]


@case
def prospect_board():
    qualifying_stats = dict(
        receptions=40, rec_yds=400, team_rec_yds=1000, rec_tds=1, team_rec_tds=5
    )
    names = ["Kit Vale Jr.", "Sam Reyes", "Sam Reyes", "Bo Nix"]
    rows = [
        make_skill_season(n, 2018, player_name=name, **qualifying_stats)
        for n, name in enumerate(names)
    ]
    rows += [
        make_skill_season(0, 2020, player_name=names[0], rec_yds=10, team_rec_yds=100)
    ]
    rows += [make_skill_season(9, 2020, player_name="Kit Vale")]
    ages = [
        dict(player_name=name, age=22.5)
        for name in ("kit vale", "Sam Reyes", "Bo Nixx")
    ]
    return {"skill_seasons": rows, "player_ages": ages}, [
        (0, "Kit Vale Jr.", 2020, 22.5, 0.3, 0.1, 2018, 20.5)
    ]


@case
def person_careers():
    identity_fields = dict(first_name="Kit", last_name="Vale", home_city="Ash")
    rosters = [listed(7, 2018, **identity_fields), listed(3, 2019, **identity_fields)]
    lines = [
        yards(10, player_id=7, season=2018),
        yards(20, player_id=3),
        yards(5, player_id=8),
    ]
    return {"rosters": rosters, "stat_lines": lines}, [
        (3, 2, 2018, 2019, 0, 0, 30),
        (8, 1, 2019, 2019, 0, 0, 5),
    ]


@case
def opponent_rating():
    games = [
        make_game(1, "North", "A"),
        make_game(2, "A", "North"),
        make_game(3, "B", "North"),
    ]
    receiving_lines = [make_stat_line(game_id=n) for n in range(1, 6)]
    return {
        "games": [*games, *games, make_game(4, "North", "C")],
        "team_ratings": make_ratings("A", 1, 1, 4, None, inf)
        + make_ratings("B", -4)
        + make_ratings("C", nan),
        "stat_lines": [*receiving_lines, make_stat_line(game_id=4, category="rushing")],
    }, [(2019, 1, "receiving", 5, 3, 0.333333), (2019, 1, "rushing", 1, 0, None)]


@case
def strength_of_schedule():
    games = [
        make_game(1, "N", "A"),
        make_game(2, "A", "N"),
        make_game(3, "N", "B", None),
        make_game(4, "N", "N"),
    ]
    return {
        "games": games * 2,
        "team_ratings": make_ratings("A", 1, 1, 4, nan) + make_ratings("B", -4),
    }, [
        (2019, "N", 2, 2, 2.5, 1, 1, -4, 0.333333),
        (2019, "A", 2, 0, None, 0, 0, None, None),
        (2019, "B", 0, 0, None, 1, 0, None, None),
    ]


@case
def rating_revisions():
    initial_ratings = [
        {"team": "A", "rating": 9},
        {"team": "B", "rating": 7},
        {"team": "C", "rating": 1},
    ]
    revised_ratings = [
        {"team": "A", "rating": 3},
        {"team": "B", "rating": 5},
        {"team": "C"},
    ]
    return {
        "team_ratings": make_ratings("A", 2) + make_ratings("B", 4, 6),
        "rating_payloads": [
            make_response(2, initial_ratings),
            make_response(1, revised_ratings, minute=1),
        ],
    }, [(2019, "A", 2, 3, 1), (2019, "C", None, 1, None)]


@case
def line_integrity_audit():
    lines = [
        make_stat_line(),
        make_stat_line(stat_value=None),
        *[make_stat_line(stat_type="REC")] * 2,
    ]
    lines += [
        make_stat_line(stat_type="TD", stat_value="--"),
        make_stat_line(category="fumbles", stat_type="FUM"),
    ]
    return {"stat_lines": lines}, [
        (2019, 1, "North", 1, "receiving", "YDS", "conflicting", 2, 2),
        (2019, 1, "North", 1, "receiving", "REC", "repeated", 2, 1),
        (2019, 1, "North", 1, "receiving", "TD", "missing", 0, 0),
    ]


@case
def boxscore_coverage():
    games = [make_game(n, "North", "South", None if n < 3 else 7) for n in range(1, 5)]
    lines = [
        make_stat_line(),
        make_stat_line(school="South", player_name="Team"),
        make_stat_line(game_id=5),
    ]
    lines += [make_stat_line(game_id=4), make_stat_line(game_id=4, school="South ")]
    return {"games": games * 2, "stat_lines": lines}, [
        (2019, 1, 2, "complete"),
        (2019, 2, 0, "unplayed"),
        (2019, 3, 0, "missing"),
        (2019, 4, 2, "partial"),
        (2019, 5, 1, "unscheduled"),
    ]


@case
def passing_receiving_reconciliation():
    box_text = """
        2019,1,N,1,A,passing,2/3 20 1
        2019,1,N,2,B,receiving,2 20 1
        2019,2,N,1,A,passing,2/3 20 1
        2019,2,N,2,B,receiving,2 21 1
        2019,3,N,1,A,passing,1/3 5 0
        2019,4,N,2,B,receiving,1 5 0
        2019,5,N,1,A,passing,0/3 0 0
    """
    return {"stat_lines": parse_box_lines(box_text)}, [
        (2019, 2, "N", 2, 2, 20, 21, 1, 1, "mismatch"),
        (2019, 3, "N", 1, 0, 5, 0, 0, 0, "no_receiving"),
        (2019, 4, "N", 0, 1, 0, 5, 0, 0, "no_passing"),
    ]


@case
def score_reconciliation():
    lines = [yards(2, stat_type="TD", school=school) for school in "NS"]
    return {"stat_lines": lines, "games": [make_game(1, "N", "S", 12, 11)]}, [
        (2019, 1, "S", 2, 11)
    ]


@case
def school_aliases():
    lines = [
        make_stat_line(school=school)
        for school in ("North", "NORTH ", "NORTH ", "West")
    ]
    games = [make_game(1, "North", "South"), make_game(2, "North", "NORTH")]
    return {"stat_lines": lines, "games": games}, [
        ("NORTH ", "North", 2),
        ("West", None, 1),
    ]


@case
def refresh_diff():
    stored_lines = [
        yards(7),
        yards(1, game_id=2),
        *[yards(3, game_id=3)] * 2,
        yards(4, game_id=4),
    ]
    incoming_boxscores = nest_stat_lines(
        [make_stat_line(stat_value="007"), yards(1, game_id=2), yards(9, game_id=9)]
    )
    shared_fields = ("North", 1, "Wren", "receiving", "YDS")
    return {
        "stat_lines": stored_lines,
        "boxscore_payloads": [
            make_response(1, [*incoming_boxscores, {"id": 3, "teams": []}])
        ],
    }, [
        (2019, 1, *shared_fields, "7", 1, 0),
        (2019, 1, *shared_fields, "007", 0, 1),
        (2019, 3, *shared_fields, "3", 2, 0),
    ]


@case
def refetch_plan():
    failed_responses = [make_response(2, "["), make_response(3, "", week=2)]
    return {
        "schedule_payloads": [
            make_response(1, [{"id": week, "week": week} for week in (1, 2, 3)])
        ],
        "boxscore_payloads": [
            make_response(1, nest_stat_lines([make_stat_line()])),
            *failed_responses,
        ],
        "stat_lines": [make_stat_line(), make_stat_line(school="South")],
        "roster_payloads": [make_response(1, [{"id": 1}])],
    }, [
        ("boxscore", 2019, "regular", 2, None, 1, BASE_FETCH_TIME),
        ("boxscore", 2019, "regular", 3, None, 0, None),
        ("roster", 2019, None, None, "South", 0, None),
    ]


@case
def team_returns():
    return {"stat_lines": OFFENSE_LINES}, [
        (2019, 1, "N", "puntReturns", 2, 15, 0),
        (2019, 2, "N", "puntReturns", 1, 60, 1),
        (2019, 2, "N", "kickReturns", 3, 0, 0),
    ]


@case
def market_share():
    team_totals = dict(
        team_receptions=20, team_rec_yds=200, team_rec_tds=2, team_attempts=40
    )
    seasons = [
        make_skill_season(1, 2018, receptions=5, rec_yds=80, rec_tds=1, **team_totals),
        make_skill_season(1, 2019, receptions=1, rec_yds=-3),
    ]
    return {"skill_seasons": seasons}, [
        (2018, 1, "P1", "North", 0.25, 0.4, 0.5, 2, 2019),
        (2019, 1, "P1", "North", inf, -inf, nan, -inf, 2019),
    ]


@case
def metric_stability():
    # Only reception and touchdown shares are defined, and the latter have zero variance. Player 5
    # is below the production threshold, and player 6 skips a season.
    receptions_by_player = {
        1: (40, 10),
        2: (50, 30),
        3: (50, 20),
        4: (60, 100),
        5: (30, 5),
        6: (90, None, 5),
    }
    seasons = [
        make_skill_season(
            player_id,
            2017 + offset,
            receptions=count,
            team_receptions=100,
            team_rec_tds=9,
        )
        for player_id, counts in receptions_by_player.items()
        for offset, count in enumerate(counts)
        if count
    ]
    seasons.append(seasons[0] | {"school": "South"})
    metrics = ("ms_rec", "ms_rec_td", "ms_rec_yds", "est_yprr")
    defined_metrics = {"ms_rec", "ms_rec_td"}
    expected = [
        (a, b, 4 * ({a, b} <= defined_metrics), None, None)
        for a in metrics
        for b in metrics
    ]
    expected[0] = (
        "ms_rec",
        "ms_rec",
        4,
        900 / (200 * 5000) ** 0.5,
        4.5 / (4.5 * 5) ** 0.5,
    )
    return {"skill_seasons": seasons}, expected


@case
def schedule_upsert():
    def make_game_payload(game_id: int, **fields) -> dict:
        return make_game(game_id, "N", "S", **fields) | {"id": game_id}

    responses = [
        make_response(
            1,
            [
                make_game_payload(1, attendance=5),
                make_game_payload(2),
                make_game_payload(4),
            ],
        ),
        make_response(
            2,
            [
                make_game_payload(2, home_points=3),
                make_game_payload(2, home_points=None),
            ],
            minute=1,
        ),
    ]
    shared_fields = (2019, "regular", 1, None, "N", "S")
    return {
        "games": [make_game(n, "N", "S") for n in (1, 2, 3, 3)],
        "schedule_payloads": responses,
    }, [
        (1, *shared_fields, 21, 14, "unchanged"),
        (2, *shared_fields, None, 14, "updated"),
        (3, *shared_fields, 21, 14, "unchanged"),
        (4, *shared_fields, 21, 14, "inserted"),
    ]


@case
def mart_csv_export():
    # The null-name receiver is only in the master table, but counts towards the team's 15 yards.
    return {"stat_lines": [yards(10), yards(5, player_id=2, player_name=None)]}, [
        ("player_season", 2019, 2, 2, 2, 47),
        ("skill_stats", 2019, 1, 1, 1, 26),
        ("qb_stats", 2019, 1, 1, 1, 1),
        ("defense_stats", 2019, 1, 1, 1, 1),
    ]


@case
def data_folder_export():
    payload = [
        {"team": "North", "rating": -1.5},
        {"team": "É", "rating": "n/a", "note": ""},
        {},
    ]
    return {
        "rating_payloads": [
            make_response(1, payload),
            make_response(2, [{"rating": "2"}]),
        ]
    }, [
        ("ratings", 2019, "team", 4, 2, 0, 6),
        ("ratings", 2019, "rating", 4, 3, 3.5, 3),
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, selected_names):
    def prepare_case_query(name: str) -> Callable:
        data_dir = write_tables(tmp_path_factory.mktemp(name), **CASES[name]()[0])
        return lambda session, _: get_all_queries()[name](session, data_dir)

    return run_queries_concurrently(
        spark, {name: prepare_case_query(name) for name in selected_names}, ""
    )


def normalize_rows(rows) -> list[list[str]]:
    return sorted(
        [
            f"{value:.9f}" if isinstance(value, int | float) else str(value)
            for value in row
        ]
        for row in rows
    )


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(name, results):
    actual = (row.values() for row in results[name].result().to_pylist())
    assert normalize_rows(actual) == normalize_rows(CASES[name]()[1])
