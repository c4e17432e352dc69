"""Queries that parse and ingest landed responses."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.plans import fetch_list, ingest
from pressbox.session import run_concurrently, create_scratch_folder
from pressbox.sources import boxscores, feeds, json_files, payloads, undeclared
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table

_FLAT_FEEDS = [feed.name for feed in feeds.FLAT_FEEDS]


def boxscore_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the box scores as JSON files and read them back as one nested document per game."""
    json_dir = create_scratch_folder(spark, "json")
    json_files.write_boxscore_files(
        read_table(spark, data_dir, "boxscore_payloads"), json_dir
    )
    games_df = boxscores.documents(json_files.validate_boxscore_files(spark, json_dir))
    return games_df.select(
        "payload_id", "game_no", *feeds.WEEK_KEYS, "game_id", "teams"
    )


def boxscore_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid box scores to one raw line per athlete entry, with week and payload lineage."""
    payloads_df = read_table(spark, data_dir, "boxscore_payloads")
    return boxscores.extract_lines_with_lineage(boxscores.screen(payloads_df))


def boxscore_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest clean stat lines for the scheduled weeks by season, using each game's latest fetch."""
    store = FeedStore.temporary(spark)
    ingest.ingest_lines(
        read_table(spark, data_dir, "boxscore_payloads"),
        read_table(spark, data_dir, "schedule_payloads"),
        store,
    )
    return store.lines.read()


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid box-score responses and list them for refetching."""
    store = FeedStore.temporary(spark)
    validated_df = boxscores.screen(read_table(spark, data_dir, "boxscore_payloads"))
    ingest.quarantine("boxscore", validated_df, store)
    return (
        store.quarantine("boxscore")
        .read()
        .select("payload_id", *feeds.WEEK_KEYS, "reason")
    )


def games_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed schedules as game rows, partitioned by season and season type."""
    store = FeedStore.temporary(spark)
    ingest.ingest_games(read_table(spark, data_dir, "schedule_payloads"), store)
    return store.games.read().select(*feeds.SCHEDULES.schema.names)


def ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed team ratings, partitioned by season."""
    store = FeedStore.temporary(spark)
    ingest.ingest_ratings(read_table(spark, data_dir, "rating_payloads"), store)
    return store.ratings.read().select(*feeds.RATINGS.schema.names)


def roster_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed rosters of the schools that have stat lines, partitioned by season."""
    store = FeedStore.temporary(spark)
    ingest.ingest_rosters(
        read_table(spark, data_dir, "roster_payloads"),
        read_table(spark, data_dir, "stat_lines"),
        store,
    )
    return store.rosters.read().select(*feeds.ROSTERS.schema.names)


def scheduled_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks that need box scores, with the number of landed responses for each."""
    games_df = feeds.SCHEDULES.read(
        feeds.filter_in_scope(read_table(spark, data_dir, "schedule_payloads"))
    )
    payload_counts_df = (
        read_table(spark, data_dir, "boxscore_payloads")
        .groupBy(*feeds.WEEK_KEYS)
        .count()
    )
    return (
        feeds.get_scheduled_weeks(games_df)
        .join(payload_counts_df, list(feeds.WEEK_KEYS), "left")
        .select(*feeds.WEEK_KEYS, "games", F.zeroifnull("count").alias("payloads"))
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required box-score and roster requests that have no valid response."""
    return fetch_list.find_pending_requests(
        schedules=read_table(spark, data_dir, "schedule_payloads"),
        box_scores=read_table(spark, data_dir, "boxscore_payloads"),
        lines=read_table(spark, data_dir, "stat_lines"),
        rosters=read_table(spark, data_dir, "roster_payloads"),
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and data types of the flat feeds by season, to detect schema drift."""
    payload_dfs = [
        read_table(spark, data_dir, f"{feed}_payloads").select(
            F.lit(feed).alias("feed"), "season", "body"
        )
        for feed in _FLAT_FEEDS
    ]
    validated_df = undeclared.screen(reduce(DataFrame.union, payload_dfs))
    return undeclared.profile_fields(
        payloads.explode_entries(validated_df), "feed", "season"
    )


def inferred_schema_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every field of the flat feeds using inferred schemas, and profile the stored tables.

    The result has one row per feed, season and field, with its column name, inferred type, row
    count and non-null count.
    """
    store = FeedStore.temporary(spark)

    def ingest_and_profile(feed: str) -> DataFrame:
        payloads_df = read_table(spark, data_dir, f"{feed}_payloads")
        table, columns = ingest.ingest_with_inferred_schema(feed, payloads_df, store)
        return undeclared.build_fill_report(table.read(), columns).select(
            F.lit(feed).alias("feed"), "*"
        )

    reports = run_concurrently(
        spark, *(partial(ingest_and_profile, feed) for feed in _FLAT_FEEDS)
    )
    return reduce(DataFrame.union, reports)
