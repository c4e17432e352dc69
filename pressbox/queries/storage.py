"""Queries for store maintenance: scans, season refreshes and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.catalog import ALL_SEASONS, SCHOOL_SEASON_KEY
from pressbox.operators.lines import is_clean
from pressbox.plans import ingest
from pressbox.plans.corrections import FIXTURE_COLUMNS, Corrections, upsert_schedules
from pressbox.plans.incremental import ReceivingSeasons
from pressbox.schemas import STAT_LINES
from pressbox.session import run_concurrently, create_scratch_folder
from pressbox.sources import feeds
from pressbox.sources.csv_files import read_csv, write_csv
from pressbox.sources.season_table import rebalance_by_season
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table


def all_seasons_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stat lines as CSV partitioned by season, then read all partitions back."""
    folder = f"{create_scratch_folder(spark, 'csv')}/stat_lines"
    write_csv(
        read_table(spark, data_dir, "stat_lines"), folder, "season", compressed=True
    )
    return read_csv(spark, folder, STAT_LINES, "season", empty_as_null=True)


def one_season_scan(
    spark: SparkSession, data_dir: str, season: int = 2019
) -> DataFrame:
    """Count each school's games and lines in one stored season, and flag if its roster landed."""
    roster_payloads = feeds.filter_in_scope(
        read_table(spark, data_dir, "roster_payloads"), [season]
    )
    roster_status = (
        feeds.ROSTERS.screen(roster_payloads)
        .groupBy(*SCHOOL_SEASON_KEY)
        .agg(F.bool_or(F.isnull("reason")).alias("roster_landed"))
    )
    return (
        _create_store_with_lines(spark, data_dir)
        .lines.read(season)
        .filter(is_clean())
        .groupBy(*SCHOOL_SEASON_KEY)
        .agg(
            F.count_distinct("game_id").alias("games"), F.count("*").alias("line_count")
        )
        .join(roster_status, list(SCHOOL_SEASON_KEY), "left")
        .fillna({"roster_landed": False})
    )


def season_refresh_sink(
    spark: SparkSession, data_dir: str, season: int = ALL_SEASONS[-1]
) -> DataFrame:
    """Re-ingest one season, overwriting its partition, and return all stored stat lines."""
    store = _create_store_with_lines(spark, data_dir)
    ingest.ingest_lines(
        read_table(spark, data_dir, "boxscore_payloads"),
        read_table(spark, data_dir, "schedule_payloads"),
        store,
        [season],
    )
    return store.lines.read()


def game_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected games into the store and return all stored stat lines."""
    store, corrections = run_concurrently(
        spark,
        lambda: _create_store_with_lines(spark, data_dir),
        lambda: _load_corrections(spark, data_dir),
    )
    corrections.merge_into(store.lines)
    return store.lines.read()


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stat lines that the landed box scores would change in already stored games."""
    return _load_corrections(spark, data_dir).preview(
        read_table(spark, data_dir, "stat_lines")
    )


def receiving_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored receiving season totals from the landed games and return the change feed."""
    lines = read_table(spark, data_dir, "stat_lines")
    seasons = ReceivingSeasons(spark, create_scratch_folder(spark, "receiving"))
    _, corrections = run_concurrently(
        spark,
        lambda: seasons.rebuild(lines, "stored lines"),
        lambda: _load_corrections(spark, data_dir),
    )
    return seasons.correct(lines, corrections, "landed box scores")


def schedule_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed schedules and scores, and return each stored game with its change type."""
    games = FeedStore.temporary(spark).games
    games.replace(rebalance_by_season(read_table(spark, data_dir, "games").distinct()))
    changes = upsert_schedules(read_table(spark, data_dir, "schedule_payloads"), games)
    return (
        games.read()
        .select("game_id", *FIXTURE_COLUMNS)
        .join(changes, "game_id", "left")
        .fillna({"change_type": "unchanged"})
    )


def _create_store_with_lines(spark: SparkSession, data_dir: str) -> FeedStore:
    store = FeedStore.temporary(spark)
    store.lines.replace(read_table(spark, data_dir, "stat_lines"))
    return store


def _load_corrections(spark: SparkSession, data_dir: str) -> Corrections:
    return Corrections.from_payloads(read_table(spark, data_dir, "boxscore_payloads"))
