"""Explicit schemas for the input, stored and published tables, to avoid schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pressbox.catalog import get_measure_names, get_team_columns

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate schemas and append any extra columns given as ``name=type``."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def _count_schema(*names: str) -> StructType:
    return schema(**dict.fromkeys(names, LONG))


def _payloads(**request_keys: DataType) -> StructType:
    return schema(
        payload_id=LONG, season=INT, **request_keys, fetched_at=TIMESTAMP, body=TEXT
    )


# Landed responses: one row per response, with its request keys.
BOXSCORE_PAYLOADS = _payloads(season_type=TEXT, week=INT)
SCHEDULE_PAYLOADS = _payloads(season_type=TEXT)
RATING_PAYLOADS = _payloads()
ROSTER_PAYLOADS = _payloads(school=TEXT)

# Parsed feed tables.
STAT_LINES = schema(
    season=INT,
    game_id=LONG,
    school=TEXT,
    player_id=LONG,
    player_name=TEXT,
    category=TEXT,
    stat_type=TEXT,
    stat_value=TEXT,
)
GAME_DETAILS = schema(
    week=INT,
    start_date=TIMESTAMP,
    neutral_site=BOOLEAN,
    home_team=TEXT,
    home_conference=TEXT,
    home_points=INT,
    away_team=TEXT,
    away_conference=TEXT,
    away_points=INT,
    attendance=INT,
    notes=TEXT,
)
RATING_DETAILS = schema(school=TEXT, conference=TEXT, rating=DOUBLE)
PLAYER_DETAILS = schema(
    first_name=TEXT,
    last_name=TEXT,
    player_position=TEXT,
    class_year=INT,
    jersey=INT,
    height=INT,
    weight=INT,
    home_city=TEXT,
)
GAMES = schema(schema(game_id=LONG, season=INT, season_type=TEXT), GAME_DETAILS)
TEAM_RATINGS = schema(schema(season=INT), RATING_DETAILS)
ROSTERS = schema(schema(player_id=LONG, season=INT, school=TEXT), PLAYER_DETAILS)
PLAYER_AGES = schema(player_name=TEXT, age=DOUBLE)

# The four published player tables.
_PASSING_MEASURES = get_measure_names("passing")
_RUSHING_MEASURES = get_measure_names("rushing")
_RECEIVING_MEASURES = get_measure_names("receiving")
_RETURN_MEASURES = get_measure_names("puntReturns", "kickReturns")
_DEFENSE_MEASURES = (
    *get_measure_names("defensive", "interceptions"),
    *get_team_columns(*get_measure_names("defensive")),
)

PLAYER_SEASONS = schema(
    schema(player_id=LONG, season=INT, player_name=TEXT, school=TEXT),
    _count_schema(*_PASSING_MEASURES, "team_completions"),
    _count_schema(*_RUSHING_MEASURES, *get_team_columns(*_RUSHING_MEASURES), "fumbles"),
    _count_schema(
        *_RECEIVING_MEASURES, "team_attempts", *get_team_columns(*_RECEIVING_MEASURES)
    ),
    _count_schema(*_RETURN_MEASURES, *_DEFENSE_MEASURES, "games"),
)
SKILL_STATS = schema(
    schema(season=INT, player_id=LONG, player_name=TEXT, school=TEXT),
    _count_schema(
        "games", *_RUSHING_MEASURES, "fumbles", *get_team_columns(*_RUSHING_MEASURES)
    ),
    _count_schema(
        *_RECEIVING_MEASURES,
        *get_team_columns(*_RECEIVING_MEASURES),
        "team_attempts",
        *_RETURN_MEASURES,
    ),
)
QB_STATS = schema(
    schema(season=INT, player_id=LONG, player_name=TEXT),
    _count_schema(
        "games",
        *_PASSING_MEASURES,
        *_RUSHING_MEASURES,
        "fumbles",
        *get_team_columns(*_RUSHING_MEASURES),
    ),
)
DEFENSE_STATS = schema(
    schema(season=INT, player_id=LONG, player_name=TEXT),
    _count_schema("games", *_DEFENSE_MEASURES),
)

INPUT_SCHEMAS = {
    "boxscore_payloads": BOXSCORE_PAYLOADS,
    "schedule_payloads": SCHEDULE_PAYLOADS,
    "rating_payloads": RATING_PAYLOADS,
    "roster_payloads": ROSTER_PAYLOADS,
    "stat_lines": STAT_LINES,
    "games": GAMES,
    "team_ratings": TEAM_RATINGS,
    "rosters": ROSTERS,
    "skill_seasons": SKILL_STATS,
    "player_ages": PLAYER_AGES,
}
