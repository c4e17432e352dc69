"""Flat feeds, where each entry maps to one row: schedules, ratings and rosters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from pressbox import schemas
from pressbox.catalog import ALL_SEASONS, LAST_POSTSEASON_WEEK, SEASON_TYPES
from pressbox.functions.values import format_value, try_parse_value
from pressbox.schemas import BOOLEAN, INT, LONG, TEXT, TIMESTAMP, schema
from pressbox.sources import payloads

WEEK_KEYS = ("season", "season_type", "week")

# All fields of an entry, as strings.
FIELD_MAP_TYPE = MapType(TEXT, TEXT)


@dataclass(frozen=True)
class Feed:
    """The mapping from a feed to rows, with columns taken from the request and from each entry.

    ``sent_as`` maps column names to source field names where they differ. Rows are persisted in the
    store's ``table``. Downstream readers expect non-null ``required`` columns and one row per
    ``unique`` key.
    """

    name: str
    table: str
    request_columns: StructType
    entry_columns: StructType
    sent_as: Mapping[str, str]
    required: Sequence[str]
    unique: str | None = None
    subfolders: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        return schema(self.request_columns, self.entry_columns)

    @property
    def origin(self) -> list[str]:
        """The lineage columns that identify the source of a stored entry."""
        return [*self.request_columns.names, "fetched_at", "entry_no"]

    @property
    def stored_schema(self) -> StructType:
        """The storage schema: declared columns, lineage columns and all raw ``fields``."""
        return schema(
            self.schema, fetched_at=TIMESTAMP, entry_no=INT, fields=FIELD_MAP_TYPE
        )

    def screen(self, responses: DataFrame) -> DataFrame:
        """Parse and validate responses. Fields stay strings, so none can invalidate an entry."""
        return payloads.screen(
            responses, payloads.EntryRules(FIELD_MAP_TYPE, exact_numbers=True)
        )

    def rows(self, validated_df: DataFrame) -> DataFrame:
        """Return one storage row per entry of the valid responses. Unparseable values are null."""
        return self.as_rows(payloads.explode_entries(validated_df))

    def as_rows(self, entries: DataFrame, *passthrough: str) -> DataFrame:
        """Convert each ``entry`` to a storage row, followed by the ``passthrough`` columns."""
        fields = F.map_from_entries(payloads.get_entry_fields(F.col("entry")))
        typed_columns = [
            try_parse_value(
                F.col("fields")[self.field_of(column.name)], column.dataType
            ).alias(column.name)
            for column in self.entry_columns
        ]
        return entries.withColumn("fields", fields).select(
            *self.origin, *typed_columns, "fields", *passthrough
        )

    def read(self, responses: DataFrame) -> DataFrame:
        """Parse responses directly into rows, for callers that do not need rejected responses."""
        return self.rows(self.screen(responses))

    def only(self, *columns: str) -> Feed:
        """Return a copy of the feed with only the given entry columns, to reduce planning time."""
        return replace(
            self, entry_columns=StructType([self.entry_columns[n] for n in columns])
        )

    def latest(self, df: DataFrame) -> DataFrame:
        """Deduplicate on ``unique``, keeping each key's last entry in its latest response."""
        order = [F.desc(name) for name in ("fetched_at", "payload_id", "entry_no")]
        rank = F.row_number().over(Window.partitionBy(self.unique).orderBy(*order))
        return (
            df.dropna(subset=self.unique)
            .withColumn("age", rank)
            .filter("age = 1")
            .drop("age")
        )

    def current(self, stored_df: DataFrame) -> DataFrame:
        """Drop rows with nulls in ``required`` columns, then deduplicate on ``unique`` if set."""
        complete_df = stored_df.dropna(subset=list(self.required))
        return self.latest(complete_df) if self.unique else complete_df

    def with_fields(self, stored_df: DataFrame) -> DataFrame:
        """Backfill ``fields`` from the entry columns for rows from a table, not a response."""
        field_names = [self.field_of(name) for name in self.entry_columns.names]
        values = [
            format_value(F.col(column.name), column.dataType)
            for column in self.entry_columns
        ]
        declared_fields = F.map_from_arrays(F.lit(field_names), F.array(*values))
        return stored_df.withColumn("fields", F.coalesce("fields", declared_fields))

    def field_of(self, column: str) -> str:
        """Return the source field name for a column."""
        return self.sent_as.get(column, column)


SCHEDULES = Feed(
    name="schedule",
    table="games",
    request_columns=schema(payload_id=LONG, season=INT, season_type=TEXT),
    entry_columns=schema(schema(game_id=LONG), schemas.GAME_DETAILS),
    sent_as={"game_id": "id"},
    required=("game_id", "week", "home_team", "away_team"),
    unique="game_id",
    subfolders=("season_type",),
)
RATINGS = Feed(
    name="rating",
    table="team_ratings",
    request_columns=schema(payload_id=LONG, season=INT),
    entry_columns=schemas.RATING_DETAILS,
    sent_as={"school": "team"},
    required=("school",),
)
ROSTERS = Feed(
    name="roster",
    table="rosters",
    request_columns=schema(payload_id=LONG, season=INT, school=TEXT),
    entry_columns=schema(
        schema(player_id=LONG), schemas.PLAYER_DETAILS, redshirt=BOOLEAN
    ),
    sent_as={"player_id": "id", "player_position": "position", "class_year": "year"},
    required=("player_id", "school"),
)
FLAT_FEEDS = (SCHEDULES, RATINGS, ROSTERS)


def filter_in_scope(
    responses: DataFrame, seasons: Sequence[int] = ALL_SEASONS
) -> DataFrame:
    """Filter responses to the given seasons and, if the column exists, a known season type."""
    return responses.filter(is_in_scope(responses, seasons))


def is_in_scope(responses: DataFrame, seasons: Sequence[int]) -> Column:
    """Return the predicate applied by ``filter_in_scope``."""
    predicate = F.col("season").isin(list(seasons))
    if "season_type" in responses.columns:
        predicate &= F.col("season_type").isin(*SEASON_TYPES)
    return predicate


def get_scheduled_weeks(games: DataFrame) -> DataFrame:
    """Return the weeks whose box scores are in scope, with the number of ``games`` in each.

    Includes all regular-season weeks and the first two postseason weeks.
    """
    week = F.col("week")
    is_included = (F.col("season_type") != "postseason") | (
        week <= LAST_POSTSEASON_WEEK
    )
    return (
        games.filter(week.isNotNull() & is_included)
        .groupBy(*WEEK_KEYS)
        .agg(F.count_distinct("game_id").alias("games"))
    )
