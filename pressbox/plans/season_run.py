"""End-to-end pipeline: ingest landed responses into the store, then publish the output tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pressbox.catalog import ALL_SEASONS
from pressbox.plans import ingest, publish
from pressbox.plans.ledger import IngestLedger
from pressbox.session import run_concurrently
from pressbox.sources.response_files import (
    FEED_NAMES,
    has_response_files,
    read_responses,
)
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table

LEDGER_TABLE = "ledger"


def run(
    landing_dir: str,
    store: FeedStore,
    output_dir: str,
    season: int | None = None,
    strict: bool = False,
) -> None:
    """Ingest one season, or 2004 to 2020 if none is given, and publish from all stored seasons.

    ``landing_dir`` holds payload tables or response files. For files, a ledger in ``output_dir``
    records the ingest status of each file, limited to the directories of ``season`` if given.

    In strict mode, a malformed stored value fails the run before any player table is published.
    """
    spark = store.spark
    season_filter = () if season is None else (season,)
    if has_response_files(spark, landing_dir):
        payloads_by_feed = {
            feed: read_responses(spark, landing_dir, feed, *season_filter)
            for feed in FEED_NAMES
        }
        ledger = IngestLedger(spark, f"{output_dir}/{LEDGER_TABLE}")
    else:
        payloads_by_feed, ledger = _read_payload_tables(landing_dir, store), None
    seasons = season_filter or ALL_SEASONS
    lines = _ingest_games_and_ratings(payloads_by_feed, store, seasons, ledger)
    run_concurrently(
        spark,
        lambda: publish.validate_and_publish(lines, output_dir, strict=strict),
        lambda: ingest.ingest_rosters(
            payloads_by_feed["roster"], lines, store, seasons, ledger
        ),
    )


def ingest_all_feeds(
    landing_dir: str, store: FeedStore, seasons: Sequence[int] = ALL_SEASONS
) -> None:
    """Ingest all four feeds as ``run`` does, without publishing."""
    payloads_by_feed = _read_payload_tables(landing_dir, store)
    lines = _ingest_games_and_ratings(payloads_by_feed, store, seasons, None)
    ingest.ingest_rosters(payloads_by_feed["roster"], lines, store, seasons)


def load_store(data_dir: str, store: FeedStore) -> None:
    """Populate a store from existing tables of stat lines, games, team ratings and rosters."""
    spark = store.spark
    run_concurrently(
        spark,
        lambda: store.lines.replace(read_table(spark, data_dir, "stat_lines")),
        lambda: store.games.replace(read_table(spark, data_dir, "games")),
        lambda: store.ratings.replace(read_table(spark, data_dir, "team_ratings")),
        lambda: store.rosters.replace(read_table(spark, data_dir, "rosters")),
    )


def _read_payload_tables(landing_dir: str, store: FeedStore) -> dict[str, DataFrame]:
    return {
        feed: read_table(store.spark, landing_dir, f"{feed}_payloads")
        for feed in FEED_NAMES
    }


def _ingest_games_and_ratings(
    payloads_by_feed: Mapping[str, DataFrame],
    store: FeedStore,
    seasons: Sequence[int],
    ledger: IngestLedger | None,
) -> DataFrame:
    """Ingest box scores, schedules and ratings concurrently.

    Return the stored stat lines, which determine the rosters to ingest.
    """
    schedules = payloads_by_feed["schedule"]
    run_concurrently(
        store.spark,
        lambda: ingest.ingest_lines(
            payloads_by_feed["boxscore"], schedules, store, seasons, ledger
        ),
        lambda: ingest.ingest_games(schedules, store, seasons, ledger),
        lambda: ingest.ingest_ratings(
            payloads_by_feed["rating"], store, seasons, ledger
        ),
    )
    return store.lines.read()
