"""Queries on rosters, including joins to the box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.catalog import ALL_SEASONS
from pressbox.operators import rosters
from pressbox.plans.incremental import RosterHistory
from pressbox.session import create_scratch_folder
from pressbox.sources.tables import read_table


def roster_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match box-score players to their roster positions and identify unmatched players."""
    return rosters.match_players(*_read_lines_and_rosters(spark, data_dir))


def position_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position group's share of receiving production per school and season."""
    return rosters.position_group_shares(*_read_lines_and_rosters(spark, data_dir))


def returning_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each school's yardage gained by players on its next season's roster."""
    return rosters.compute_returning_production(
        *_read_lines_and_rosters(spark, data_dir)
    )


def player_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the IDs assigned to the same person across seasons to a single ``person_id``."""
    return rosters.people(read_table(spark, data_dir, "rosters"))


def roster_history(
    spark: SparkSession, data_dir: str, new_from: int = ALL_SEASONS[-1]
) -> DataFrame:
    """Store each player's school and position history, then merge in the latest seasons."""
    rosters_df = read_table(spark, data_dir, "rosters")
    history = RosterHistory(spark, create_scratch_folder(spark, "history"))
    history.add(rosters_df.filter(F.col("season") < new_from), f"before {new_from}")
    history.add(rosters_df.filter(F.col("season") >= new_from), f"from {new_from}")
    return history.read()


def _read_lines_and_rosters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stat_lines"), read_table(
        spark, data_dir, "rosters"
    )
