"""Queries for the four published player tables and the end-to-end runs that produce them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pressbox.catalog import ALL_SEASONS
from pressbox.plans import data_folder, publish, season_run
from pressbox.plans.ledger import IngestLedger
from pressbox.session import run_concurrently, create_scratch_folder
from pressbox.sources import response_files
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table


def player_season(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish the master table of season totals, with the team's totals over each player's games.

    Malformed values are reported alongside the table; with ``strict`` they fail the job.
    """
    folder = create_scratch_folder(spark, "published")
    lines = read_table(spark, data_dir, "stat_lines")
    publish.validate_and_publish(lines, folder, ["player_season"], strict=strict)
    return publish.read_published(spark, folder, "player_season")


def skill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each player's rushing, receiving, fumbles and returns, with team denominators."""
    return _publish_and_read_mart(spark, data_dir, "skill_stats")


def qb_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each player's passing, rushing and fumbles per season, without the school column."""
    return _publish_and_read_mart(spark, data_dir, "qb_stats")


def defense_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish player and team defensive totals per player-season, without the school column."""
    return _publish_and_read_mart(spark, data_dir, "defense_stats")


def mart_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four tables in one run and return control totals for the files."""
    folder = create_scratch_folder(spark, "published")
    publish.publish_tables(read_table(spark, data_dir, "stat_lines"), folder)
    return publish.control_totals(spark, folder)


def full_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for all seasons against an empty store and return the master table."""
    folder = create_scratch_folder(spark, "run")
    season_run.run(data_dir, FeedStore(spark, f"{folder}/store"), f"{folder}/published")
    return publish.read_published(spark, f"{folder}/published", "player_season")


def season_refresh_run(
    spark: SparkSession, data_dir: str, season: int = ALL_SEASONS[-1]
) -> DataFrame:
    """Run the pipeline for one season against a populated store and return the skill mart."""
    folder = create_scratch_folder(spark, "run")
    store = FeedStore(spark, f"{folder}/store")
    season_run.load_store(data_dir, store)
    season_run.run(data_dir, store, f"{folder}/published", season)
    return publish.read_published(spark, f"{folder}/published", "skill_stats")


def response_files_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each response to a file, run the pipeline on them and return the ingest ledger."""
    folder = create_scratch_folder(spark, "run")

    def write_feed_responses(feed: str) -> None:
        payloads_df = read_table(spark, data_dir, f"{feed}_payloads")
        response_files.write_responses(payloads_df, feed, f"{folder}/landed")

    run_concurrently(
        spark,
        *(partial(write_feed_responses, feed) for feed in response_files.FEED_NAMES),
    )
    season_run.run(
        f"{folder}/landed", FeedStore(spark, f"{folder}/store"), f"{folder}/published"
    )
    return (
        IngestLedger(spark, f"{folder}/published/{season_run.LEDGER_TABLE}")
        .read()
        .drop("reason", "path")
    )


def data_folder_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every season, export the store as CSV and return control totals for the files."""
    store = FeedStore.temporary(spark)
    folder = create_scratch_folder(spark, "export")
    season_run.ingest_all_feeds(data_dir, store)
    data_folder.export_store(store, folder)
    return data_folder.compute_control_totals(spark, folder)


def _publish_and_read_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    folder = create_scratch_folder(spark, "published")
    publish.publish_tables(read_table(spark, data_dir, "stat_lines"), folder, [name])
    return publish.read_published(spark, folder, name)
