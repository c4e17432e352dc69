"""Test data builders. All schools, people and responses are fictional."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pressbox.operators.careers import SKILL_MEASURES
from pressbox.schemas import INPUT_SCHEMAS

BASE_FETCH_TIME = datetime(2022, 2, 1, tzinfo=timezone.utc)

# Stat types per category, in the order that ``parse_box_lines`` expects their values.
STAT_TYPES = {
    "passing": ("C/ATT", "YDS", "TD", "INT", "QBR"),
    "rushing": ("CAR", "YDS", "TD", "LONG"),
    "receiving": ("REC", "YDS", "TD", "LONG"),
    "puntReturns": ("NO", "YDS", "TD"),
    "kickReturns": ("NO", "YDS", "TD"),
    "defensive": ("TOT", "SOLO", "SACKS", "TFL", "PD", "QB HUR", "TD", "FF"),
    "interceptions": ("INT", "YDS", "TD"),
    "fumbles": ("FUM", "LOST", "REC"),
    "kicking": ("PTS",),
}


def make_stat_line(**fields) -> dict:
    """Build a stat line, defaulting unspecified fields to those of a typical receiver."""
    defaults = dict(
        season=2019, game_id=1, school="North", player_id=1, player_name="Wren"
    )
    return {
        **defaults,
        "category": "receiving",
        "stat_type": "YDS",
        "stat_value": "10",
        **fields,
    }


def parse_box_lines(text: str) -> list[dict]:
    """Parse ``season,game,school,id,name,category,values`` rows into one stat line per value."""
    rows = csv.reader(row.lstrip() for row in text.strip().splitlines())
    return [
        make_stat_line(
            season=int(season),
            game_id=int(game_id),
            school=school,
            player_id=int(player_id),
            player_name=name,
            category=category,
            stat_type=stat_type,
            stat_value=value,
        )
        for season, game_id, school, player_id, name, category, values in rows
        for stat_type, value in zip(STAT_TYPES[category], values.split())
    ]


def make_game(
    game_id: int, home: str, away: str, home_points=21, away_points=14, **fields
) -> dict:
    """Build a row of the game schedule."""
    teams = dict(
        home_team=home, away_team=away, home_points=home_points, away_points=away_points
    )
    return (
        dict(game_id=game_id, season=2019, season_type="regular", week=1)
        | teams
        | fields
    )


def make_skill_season(player_id: int, season: int, **fields) -> dict:
    """Build a row of season totals, defaulting unspecified measures to zero."""
    player = dict(
        season=season, player_id=player_id, player_name=f"P{player_id}", school="North"
    )
    return {**player, **dict.fromkeys(SKILL_MEASURES, 0), **fields}


def make_response(payload_id: int, body, minute: int = 0, **request) -> dict:
    """Build a raw response row, serializing the body to JSON unless it is a string or None."""
    return {
        **dict(
            payload_id=payload_id,
            season=2019,
            season_type="regular",
            week=1,
            school="North",
        ),
        "fetched_at": BASE_FETCH_TIME + timedelta(minutes=minute),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **request,
    }


def nest_stat_lines(lines: Iterable[Mapping]) -> list[dict]:
    """Build the nested game documents that flatten to the given stat lines."""
    tree: dict = {}
    for row in lines:
        node = tree
        for key in ("game_id", "school", "category"):
            node = node.setdefault(row[key], {})
        athlete = dict(
            id=str(row["player_id"]), name=row["player_name"], stat=row["stat_value"]
        )
        node.setdefault(row["stat_type"], []).append(athlete)

    def build(node, keys: Sequence[tuple[str, str]]) -> list[dict]:
        if not keys:
            return node
        (name_key, children_key), *rest = keys
        return [
            {name_key: name, children_key: build(child, rest)}
            for name, child in node.items()
        ]

    levels = [
        ("id", "teams"),
        ("school", "categories"),
        ("name", "types"),
        ("name", "athletes"),
    ]
    return build(tree, levels)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input schema. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dictionary indexed by ``keys``, asserting that the key is unique."""
    rows = records(df)
    by_key = {
        tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]: row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not unique"
    return by_key


def to_multiset(data: DataFrame | Iterable[Mapping]) -> list[str]:
    """Normalize rows for order-independent comparison, preserving duplicates."""
    rows = records(data) if isinstance(data, DataFrame) else data
    return sorted(repr(sorted(row.items())) for row in rows)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map data files under ``folder`` to their modification times, to detect what a job wrote."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def get_file_season(path: Path) -> int:
    """Return the season partition value from a file's path."""
    (folder,) = (name for name in path.parts if name.startswith("season="))
    return int(folder.removeprefix("season="))
