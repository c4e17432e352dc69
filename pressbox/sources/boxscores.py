"""Parse the box-score feed's nested game documents and flatten them into stat lines.

A response is an array of games, nested as game > teams > categories > types > athletes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from pressbox.catalog import GAME_KEY
from pressbox.schemas import STAT_LINES, TEXT, schema
from pressbox.sources import payloads


def _teams_type(label_type: DataType) -> ArrayType:
    athlete = schema(id=TEXT, name=TEXT, stat=TEXT)
    stat_type = schema(name=label_type, athletes=ArrayType(athlete))
    category = schema(name=label_type, types=ArrayType(stat_type))
    return ArrayType(schema(school=label_type, categories=ArrayType(category)))


def _has_id(item: Column) -> Column:
    return item["id"].try_cast("bigint").isNotNull()


def _build_level_validator(
    label_field: str, children_field: str, is_valid_child: Callable
) -> Callable[[Column], Column]:
    """Build a predicate that a nesting level has a string label and only valid children."""
    return lambda item: (F.schema_of_variant(item[label_field]) == "STRING") & F.forall(
        item[children_field], is_valid_child
    )


def _is_complete(game: Column) -> Column:
    is_valid_stat_type = _build_level_validator("name", "athletes", _has_id)
    is_valid_category = _build_level_validator("name", "types", is_valid_stat_type)
    is_valid_team = _build_level_validator("school", "categories", is_valid_category)
    return _has_id(game) & F.forall(game["teams"], is_valid_team)


def _has_athlete(game: Column) -> Column:
    stat_types = F.flatten(F.flatten(game["teams"]["categories"])["types"])
    return F.exists(stat_types, lambda stat_type: F.size(stat_type["athletes"]) > 0)


# Labels are parsed as variants, because a string field would accept a number or an object too.
ENTRY_RULES = payloads.EntryRules(
    schema(id=TEXT, teams=_teams_type(VariantType())),
    _is_complete,
    _has_athlete,
    exact_numbers=True,
)


def screen(boxscore_payloads: DataFrame) -> DataFrame:
    """Parse and validate each response, rejecting it entirely if any game is incomplete."""
    return payloads.screen(boxscore_payloads, ENTRY_RULES)


def documents(validated_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per game: ``game_no``, ``game_id`` and ``teams``."""
    return entries_to_documents(payloads.explode_entries(validated_df))


def entries_to_documents(entries: DataFrame) -> DataFrame:
    """Convert rows with an ``entry`` column to the format returned by ``documents``."""
    return (
        entries.withColumnRenamed("entry_no", "game_no")
        .withColumn("game_id", F.col("entry.id").cast("bigint"))
        .withColumn("teams", F.col("entry.teams").cast(_teams_type(TEXT)))
        .drop("entry")
    )


def latest(games: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep each game's rows from its latest response, even if it is empty or duplicated there.

    Spark also applies the rank limit before the shuffle, so each task shuffles only one version
    of a game, however often it was fetched.
    """
    game_window = Window.partitionBy(*GAME_KEY, *extra_keys)
    recency_window = game_window.orderBy(F.desc("fetched_at"), F.desc("payload_id"))
    return (
        games.withColumn("age", F.rank().over(recency_window))
        .filter("age = 1")
        .drop("age")
    )


def flatten(
    games: DataFrame, *passthrough_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Flatten games to one raw stat line per athlete entry, with ``passthrough_cols`` first.

    With ``keep_empty``, an empty array at any level produces a row with a null ``player_id``.
    """
    base_cols = (*passthrough_cols, *GAME_KEY)
    inline = F.inline_outer if keep_empty else F.inline
    return (
        games.select(*base_cols, inline("teams"))
        .select(*base_cols, "school", inline("categories").alias("category", "types"))
        .select(
            *base_cols,
            "school",
            "category",
            inline("types").alias("stat_type", "athletes"),
        )
        .select("*", inline("athletes").alias("player_id", "player_name", "stat_value"))
        .withColumn("player_id", F.col("player_id").cast("bigint"))
        .select(*passthrough_cols, *STAT_LINES.names)
    )


def extract_lines_with_lineage(validated_df: DataFrame) -> DataFrame:
    """Return all stat lines from valid responses, with their payload ID, season type and week."""
    return flatten(documents(validated_df), "payload_id", "season_type", "week")
