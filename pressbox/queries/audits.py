"""Data quality reports on the stored stat lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.operators import audits
from pressbox.sources.tables import read_table


def stat_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stat values that would fail a strict run or silently count as zero."""
    return audits.bad_values(read_table(spark, data_dir, "stat_lines"))


def line_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statistics that are missing or duplicated within a player-game."""
    return audits.find_invalid_entries(read_table(spark, data_dir, "stat_lines"))


def passing_receiving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team-games whose passing totals do not match their receiving totals."""
    return audits.find_passing_mismatches(read_table(spark, data_dir, "stat_lines"))


def boxscore_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stat lines with the schedule to find missing, single-team or unscheduled games."""
    return audits.compute_boxscore_coverage(
        read_table(spark, data_dir, "games"), read_table(spark, data_dir, "stat_lines")
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team-games whose stat lines have more touchdowns than the final score allows."""
    return audits.find_impossible_scores(
        read_table(spark, data_dir, "stat_lines"), read_table(spark, data_dir, "games")
    )


def school_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stat line school names that are not in any schedule, with their most likely match."""
    return audits.find_school_aliases(
        read_table(spark, data_dir, "stat_lines"), read_table(spark, data_dir, "games")
    )
