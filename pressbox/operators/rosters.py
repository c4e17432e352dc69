"""Roster and box score matching: positions, returning production, spells and id resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.catalog import PLAYER_SEASON_KEY, SCHOOL_SEASON_KEY, YARDAGE_MEASURES
from pressbox.functions.text import normalize_text, position
from pressbox.operators.components import connected_components
from pressbox.operators.lines import (
    is_clean,
    is_appearance,
    aggregate_measures,
    sum_yards_by,
)
from pressbox.operators.skew import join_lookup

ROSTER_KEY = (*SCHOOL_SEASON_KEY, "player_id")


def positions(rosters: DataFrame) -> DataFrame:
    """Return the alphabetically first known position, if any, per player, season and school."""
    return rosters.groupBy(*ROSTER_KEY).agg(F.min(position()).alias("player_position"))


def match_players(lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """Match box score players to rosters, returning each one's position and match ``status``."""
    status = (
        F.when(F.col("on_squad"), "matched")
        .when(F.col("listed"), "other_school")
        .when(F.col("has_roster"), "unlisted")
        .otherwise("no_roster")
    )
    return (
        lines.filter(is_clean())
        .select(*ROSTER_KEY)
        .distinct()
        .join(
            positions(rosters).withColumn("on_squad", F.lit(True)),
            list(ROSTER_KEY),
            "left",
        )
        .transform(_flag_roster_matches, rosters, PLAYER_SEASON_KEY, "listed")
        .transform(_flag_roster_matches, rosters, SCHOOL_SEASON_KEY, "has_roster")
        .select(*ROSTER_KEY, status.alias("status"), "player_position")
    )


def position_group_shares(lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """Compute receiving totals and yardage share by position for each school-season."""
    receiving_lines = lines.filter(is_appearance("receiving"))
    school_yds = F.sum("rec_yds").over(Window.partitionBy(*SCHOOL_SEASON_KEY))
    return (
        aggregate_measures(receiving_lines, ROSTER_KEY, ("receptions", "rec_yds"))
        .join(positions(rosters), list(ROSTER_KEY), "left")
        .fillna({"player_position": "UNKNOWN"})
        .groupBy(*SCHOOL_SEASON_KEY, "player_position")
        .agg(
            F.count("*").alias("players"),
            F.sum("receptions").alias("receptions"),
            F.sum("rec_yds").alias("rec_yds"),
        )
        .withColumn("yds_share", F.try_divide("rec_yds", school_yds))
    )


def compute_returning_production(lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """Compute returning players' share of each school's yards; null without next season's roster."""
    next_rosters = rosters.withColumn("season", F.col("season") - 1)
    returning_yds = F.sum(F.when(F.col("is_back"), F.col("yards")).otherwise(0))
    return (
        sum_yards_by(lines, (*ROSTER_KEY, "category"), YARDAGE_MEASURES)
        .transform(_flag_roster_matches, next_rosters, ROSTER_KEY, "is_back")
        .groupBy(*SCHOOL_SEASON_KEY, "category")
        .agg(F.sum("yards").alias("yards"), returning_yds.alias("returning_yds"))
        .transform(_flag_roster_matches, next_rosters, SCHOOL_SEASON_KEY, "has_roster")
        .withColumn(
            "returning_yds", F.when(F.col("has_roster"), F.col("returning_yds"))
        )
        .withColumn("returning_share", F.try_divide("returning_yds", "yards"))
        .drop("has_roster")
    )


def build_roster_spells(rosters: DataFrame) -> DataFrame:
    """Collapse each player's consecutive seasons with the same school and position into spells."""
    roster_entry = F.struct(
        "school", position().isNull(), position().alias("player_position")
    )
    # Gaps and islands: season minus row number is constant over an entry's consecutive seasons.
    row_number = F.row_number().over(
        Window.partitionBy("player_id").orderBy("listing", "season")
    )
    last_season = F.max("season").over(Window.partitionBy("player_id"))
    return (
        rosters.groupBy(*PLAYER_SEASON_KEY)
        .agg(F.min(roster_entry).alias("listing"))
        .withColumns(
            {
                "run": F.col("season") - row_number,
                "is_last": F.col("season") == last_season,
            }
        )
        .groupBy("player_id", "listing.school", "listing.player_position", "run")
        .agg(
            F.min("season").alias("from_season"),
            F.max("season").alias("to_season"),
            F.bool_or("is_last").alias("is_latest"),
        )
        .select(
            "player_id",
            "from_season",
            "to_season",
            "school",
            "player_position",
            "is_latest",
        )
    )


def extend_spells(history: DataFrame, new_rosters: DataFrame) -> DataFrame:
    """Merge new roster rows from any season into the existing spell history."""
    columns = ("player_id", "season", "school", "player_position")
    exploded_history = history.withColumn(
        "season", F.explode(F.sequence("from_season", "to_season"))
    )
    return build_roster_spells(
        exploded_history.select(*columns).union(new_rosters.select(*columns))
    )


def people(rosters: DataFrame) -> DataFrame:
    """Resolve player ids that belong to the same person, using the smallest as ``person_id``.

    Ids are linked if they have the same school, names and home city in consecutive seasons. Each
    id links only to the smallest matching id in the previous and next seasons. This gives the same
    connected components as all pairs would, with at most two edges per row even for common names.
    """
    match_cols = {
        name: normalize_text(name) for name in ("first_name", "last_name", "home_city")
    }
    join_keys = [*SCHOOL_SEASON_KEY, *match_cols]
    candidates = rosters.withColumns(match_cols).filter(
        F.least(*map(F.length, match_cols)) > 0
    )
    candidates = candidates.dropna(subset=list(match_cols)).select(
        *join_keys, "player_id"
    )
    anchors = (
        candidates.groupBy(*join_keys)
        .agg(F.min("player_id").alias("anchor_id"))
        .withColumn(
            "season", F.explode(F.array(F.col("season") - 1, F.col("season") + 1))
        )
    )
    edges = candidates.join(anchors, join_keys).filter("player_id != anchor_id")
    components = connected_components(edges, "player_id", "anchor_id")
    return (
        rosters.select("player_id")
        .distinct()
        .join(components.withColumnRenamed("node", "player_id"), "player_id", "left")
        .select(
            "player_id",
            F.coalesce("component", "player_id").alias("person_id"),
            F.coalesce("component_size", F.lit(1)).alias("id_count"),
        )
    )


def _flag_roster_matches(
    rows: DataFrame, rosters: DataFrame, keys: tuple[str, ...], flag: str
) -> DataFrame:
    """Add ``flag``, true where a roster row has the same keys and null elsewhere."""
    return join_lookup(
        rows, rosters.select(*keys).distinct().withColumn(flag, F.lit(True)), keys
    )
