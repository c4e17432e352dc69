"""Generate a small dataset in which nearly every row is an edge case.

All data, including the corrupted responses, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from pressbox.operators.careers import SKILL_MEASURES
from tests.builders import (
    BASE_FETCH_TIME,
    STAT_TYPES,
    make_game,
    make_stat_line,
    nest_stat_lines,
    make_response,
    make_skill_season,
    write_tables,
)

SEASONS = [2003, 2005, 2012, 2013, 2018, 2019, 2019, 2020, 2020, 2021]
SEASON_TYPES = (
    ["regular"] * 5 + ["postseason"] * 2 + ["Regular", "spring/all-star, 50%", ""]
)
SCHOOLS = [
    *("North", "North", "South", "South", "NORTH", "North ", 'Río "A&M", East'),
    # The first two sort differently by code point than by UTF-16 code unit.
    *("\U0001f600", "\uffee", ""),
]
PLAYER_IDS = [*range(1, 10), -7, 2**63 - 1, -(2**63)]
NAMES = [
    *(
        "Wren",
        "Wren",
        "wren ",
        "Zoë O'Day, Jr",
        'Kit "Jet" Vale',
        '"',
        '""',
        "back\\slash\\",
    ),
    *(
        "two\nlines",
        "cr\r\nlf",
        "cr\ronly",
        "#1",
        " ",
        "",
        "null",
        None,
        "TEAM",
        " Team",
        "- Team",
    ),
]
EDGE_CASE_VALUES = [
    *(None, "", "--", "-- ", " 7", "4 ", "7\n", "\t7", "+3", "-0", "007"),
    *("999999999", "1000000000", "1e2", "NaN", "１２"),
    *("0.1", "0.7", "0.2", "-1.5", "2.", ".5", "0.3333333333", "0.9999999999"),
    *("18/27", " 18 / 27 ", "-1/+2", "18/", "/27", "3/5/1", "1.5/2"),
]
POSITIONS = ["WR", "wr ", " RB", "QB", "LB", "OL", "?", " ? ", "", None]
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"[]"',
        "[]",
        " [ ] ",
        "<html>502</html>",
        '{"error": "limit"}',
    ),
    *(
        '[{"id": 1',
        '[{"id": 1}] trailing',
        '[{"id": 1}][{"id": 2}]',
        "[{'id': 1}]",
        '[{"id": 1}]}',
    ),
    *(
        "[null]",
        "[3]",
        '[""]',
        '[[{"id": 1}]]',
        '[{"id": 1}, 2]',
        '[{"id": "raw\nbreak"}]',
    ),
]
EDGE_CASE_FIELD_VALUES = [None, "12", " 12 ", "TBD", "6-2", "", 12.5, 2**40, "1.5"]


def write(folder: Path, seed: int = 1) -> str:
    """Generate all ten tables and write them to ``folder``."""
    rng = random.Random(seed)
    games = [_generate_game(rng, game_id) for game_id in range(1, 61)]
    return write_tables(
        folder,
        games=games[5:] + rng.sample(games[5:], 10),
        stat_lines=[row for game in games[:45] for row in _lines(rng, game)],
        boxscore_payloads=_generate_responses(
            rng, games, lambda game: _generate_box_score(rng, game)
        ),
        schedule_payloads=_generate_responses(
            rng, games, lambda game: _generate_schedule(rng, game, games)
        ),
        rating_payloads=_generate_responses(
            rng, games[:20], lambda game: _generate_rating_entries(rng)
        ),
        roster_payloads=_generate_responses(
            rng, games[:20], lambda game: _generate_roster_entries(rng)
        ),
        team_ratings=[_generate_rating_row(rng) for _ in range(150)],
        rosters=[_generate_roster_row(rng) for _ in range(400)],
        skill_seasons=_generate_skill_seasons(rng),
        player_ages=_generate_ages(rng),
    )


def _generate_game(rng: random.Random, game_id: int) -> dict:
    return make_game(
        game_id,
        *rng.choices(SCHOOLS, k=2),
        *rng.choices([None, 0, 7, 7, 14, 21, 35, 70], k=2),
        season=rng.choice(SEASONS),
        season_type=rng.choice(SEASON_TYPES),
        week=rng.randrange(5),
        start_date=rng.choice(
            [None, BASE_FETCH_TIME, BASE_FETCH_TIME + timedelta(days=rng.randrange(9))]
        ),
        home_conference=rng.choice([None, "Lakes", "Unknown", ""]),
        away_conference=rng.choice([None, "Lakes", "Hills"]),
        neutral_site=rng.choice([None, True, False]),
    )


def _lines(rng: random.Random, game: dict) -> list[dict]:
    rows = []
    for _ in range(rng.randrange(30)):
        player_fields = {
            "school": rng.choice(
                [game["home_team"], game["away_team"]] * 9 + ["Third"]
            ),
            "player_id": rng.choice(PLAYER_IDS),
            "player_name": rng.choice(NAMES),
        }
        category = rng.choice([*STAT_TYPES, "receiving", "receiving", "rushing"])
        for stat_type in (*STAT_TYPES[category], "yds"):
            for _ in range(rng.choice([0, 0, 1, 1, 1, 1, 2, 3])):
                is_pair = stat_type == "C/ATT"
                valid_value = (
                    f"{rng.randrange(9)}/9" if is_pair else str(rng.randrange(-5, 130))
                )
                stat_fields = {
                    "category": rng.choice([category] * 20 + [category.title()]),
                    "stat_type": stat_type,
                    "stat_value": rng.choice(
                        [valid_value, valid_value, "1", rng.choice(EDGE_CASE_VALUES)]
                    ),
                }
                rows.append(
                    make_stat_line(
                        season=game["season"],
                        game_id=game["game_id"],
                        **player_fields,
                        **stat_fields,
                    )
                )
    return rows


def _generate_responses(rng: random.Random, games: list[dict], make_body) -> list[dict]:
    sampled_games = rng.choices(games, k=2 * len(games))
    bodies = [
        json.dumps(
            make_body(game),
            indent=rng.choice([None, 2]),
            ensure_ascii=rng.random() < 0.5,
        )
        for game in sampled_games
    ]
    sampled_games += rng.choices(games, k=len(MALFORMED_BODIES))
    return [
        make_response(
            payload_id,
            body,
            minute=rng.choice([0, 0, 29, 31, 60, 5_000]),
            school=game["home_team"],
            **{key: game[key] for key in ("season", "season_type", "week")},
        )
        for payload_id, (game, body) in enumerate(
            zip(sampled_games, bodies + MALFORMED_BODIES)
        )
    ]


def _generate_box_score(rng: random.Random, game: dict) -> list[dict]:
    entries = nest_stat_lines(_lines(rng, game)) * rng.choice([1, 1, 1, 2])
    if rng.random() < 0.4:
        entries.append(
            {"id": str(rng.randrange(1, 70)), "teams": [], "extra": {"a": [1]}}
        )
    if entries and rng.random() < 0.4:
        node = rng.choice(entries)
        while rng.random() < 0.7 and any(
            isinstance(v, list) and v for v in node.values()
        ):
            node = rng.choice(next(v for v in node.values() if isinstance(v, list)))
        field = rng.choice(list(node))
        if rng.random() < 0.3:
            del node[field]
        else:
            node[field] = rng.choice(
                [None, 5, 2.5, "text", "", True, [], [None], 2**63]
            )
    return entries


def _corrupt_entry(rng: random.Random, entry: dict, *fields: str) -> dict:
    for field in fields:
        if rng.random() < 0.15:
            entry[field] = rng.choice(EDGE_CASE_FIELD_VALUES)
    extra_fields = rng.choice(
        [{}, {}, {"venue": {"city": "Vale"}}, {"Venue": [1]}, {"a.b c": False}]
    )
    return {
        **{name: value for name, value in entry.items() if rng.random() < 0.97},
        **extra_fields,
    }


def _generate_schedule(
    rng: random.Random, target_game: dict, games: list[dict]
) -> list[dict]:
    entries = []
    for game in [
        target_game,
        *rng.choices([target_game, *games[:9]], k=rng.randrange(3)),
    ]:
        kickoff = game["start_date"] and game["start_date"].strftime(
            "%Y-%m-%dT%H:%M:%S.000Z"
        )
        edge_case_dates = [
            "TBD",
            "2020",
            "2019-09-01",
            "2019-09-01T18:30:00",
            "2019-09-01T18:30:00-05:00",
        ]
        entry = {
            **game,
            "id": game["game_id"],
            "start_date": rng.choice([kickoff] * 9 + edge_case_dates),
        }
        entries.append(
            _corrupt_entry(rng, entry, "id", "week", "home_points", "attendance")
        )
    return entries


def _generate_rating_entries(rng: random.Random) -> list[dict]:
    return [
        _corrupt_entry(
            rng, {"team": school, "rating": rng.randrange(-99, 99) / 10}, "rating"
        )
        for school in rng.sample(SCHOOLS, 4)
    ]


def _generate_roster_entries(rng: random.Random) -> list[dict]:
    entries = [
        {
            "id": rng.choice([player_id, str(player_id)]),
            "first_name": rng.choice(NAMES),
            "redshirt": True,
        }
        for player_id in rng.sample(PLAYER_IDS, 4)
    ]
    return [_corrupt_entry(rng, entry, "id", "year", "height") for entry in entries]


def _generate_rating_row(rng: random.Random) -> dict:
    rating = rng.choice(
        [None, math.nan, math.inf, 0.0, -0.0, 4.5, rng.randrange(-99, 99) / 10]
    )
    return {
        "season": rng.choice(SEASONS),
        "school": rng.choice(SCHOOLS),
        "rating": rating,
    }


def _generate_roster_row(rng: random.Random) -> dict:
    return {
        "player_id": rng.choice([rng.choice(PLAYER_IDS), rng.randrange(100, 200)]),
        "season": rng.choice(SEASONS),
        "school": rng.choice(SCHOOLS),
        "first_name": rng.choice(["Zoë", " ZOË", "zoë ", "Zoe", rng.choice(NAMES)]),
        "last_name": rng.choice(["Vale", "Vale", "vale", " ", None]),
        "home_city": rng.choice(["Ash, Upper", "ash, upper ", "", None]),
        "player_position": rng.choice(POSITIONS),
        "jersey": rng.choice([None, 0, 88]),
    }


def _generate_skill_seasons(rng: random.Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(400):
        player_id = rng.choice([rng.choice(PLAYER_IDS), rng.randrange(100, 160)])
        player_name = rng.choice(
            ["Wren"] * 20 + [name for name in NAMES if name is not None]
        )
        key = (player_id, rng.choice(SEASONS), player_name, rng.choice(SCHOOLS))
        totals = {
            measure: rng.choice([0, -3, 5, 30, 31, 60, 155, 300])
            for measure in SKILL_MEASURES
        }
        rows_by_key[key] = make_skill_season(
            *key[:2], player_name=player_name, school=key[3], **totals
        )
    # Add a uniquely named player, since most others share a name and cannot be matched to an age.
    return [
        *rows_by_key.values(),
        make_skill_season(999, 2019, player_name="Léa Only III", receptions=31),
    ]


def _generate_ages(rng: random.Random) -> list[dict]:
    ages = [21.5, 22.0, None, math.nan]
    rows = [
        {"player_name": rng.choice(NAMES), "age": rng.choice(ages)} for _ in range(25)
    ]
    return [*rows, {"player_name": " lea only", "age": 20.5}]
