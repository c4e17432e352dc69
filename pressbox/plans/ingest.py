"""Ingest landed responses into the store.

Each job overwrites only the seasons for which it finds rows, so it is safe to rerun at any time.
Invalid responses go to the feed's quarantine table and never fail the job.

Each response body is parsed once and is not cached. A single write routes the data rows to one
staging directory and a receipt (audit record) for each response to another. The rows are then moved
into the table, and the receipts populate the quarantine table. When given a ``ledger``, a job also
validates the responses it does not need and records the status of every response.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import ALL_SEASONS
from pressbox.operators.lines import is_clean
from pressbox.plans.fetch_list import get_boxscore_requests, get_roster_requests
from pressbox.plans.ledger import IngestLedger
from pressbox.schemas import LONG, schema
from pressbox.session import cached, use_job_settings, materialize, run_concurrently
from pressbox.sources import boxscores, feeds, payloads, undeclared
from pressbox.sources.scans import scan_folder
from pressbox.sources.season_table import SeasonTable, rebalance_by_season
from pressbox.sources.store import FeedStore


def ingest_ratings(
    landed: DataFrame,
    store: FeedStore,
    seasons: Sequence[int] = ALL_SEASONS,
    ledger: IngestLedger | None = None,
) -> None:
    """Ingest every entry of the rating responses, partitioned by season."""
    _ingest_flat(
        feeds.RATINGS,
        _flag_requested_payloads(landed, seasons, None, ledger),
        store,
        ledger,
    )


def ingest_games(
    landed: DataFrame,
    store: FeedStore,
    seasons: Sequence[int] = ALL_SEASONS,
    ledger: IngestLedger | None = None,
) -> None:
    """Ingest every entry of the schedule responses, partitioned by season and season type."""
    _ingest_flat(
        feeds.SCHEDULES,
        _flag_requested_payloads(landed, seasons, None, ledger),
        store,
        ledger,
    )


def ingest_rosters(
    landed: DataFrame,
    lines: DataFrame,
    store: FeedStore,
    seasons: Sequence[int] = ALL_SEASONS,
    ledger: IngestLedger | None = None,
) -> None:
    """Ingest the rosters of the schools that have clean ``lines`` in the same season."""
    flagged_df = _flag_requested_payloads(
        landed, seasons, get_roster_requests(lines, seasons), ledger
    )
    _ingest_flat(feeds.ROSTERS, flagged_df, store, ledger)


def ingest_lines(
    landed: DataFrame,
    schedules: DataFrame,
    store: FeedStore,
    seasons: Sequence[int] = ALL_SEASONS,
    ledger: IngestLedger | None = None,
) -> list[int]:
    """Ingest clean stat lines for the scheduled weeks, using each game's latest valid response.

    Return the seasons that had a valid response for a scheduled week.
    """
    flagged_df = _flag_requested_payloads(
        landed, seasons, get_boxscore_requests(schedules, seasons), ledger
    )
    games_df = boxscores.entries_to_documents(
        payloads.explode_entries_with_receipts(boxscores.screen(flagged_df))
    )
    # The shuffle that deduplicates games to their latest fetch also distributes them for the write.
    latest_df = boxscores.latest(games_df, "receipt.payload_id")
    lines = boxscores.flatten(latest_df, "payload_id", "receipt", keep_empty=True)
    combined_df = lines.filter(
        F.isnotnull("receipt") | (F.isnotnull("player_id") & is_clean())
    )
    return _write_routed("boxscore", combined_df, store, store.lines, ledger)


def ingest_with_inferred_schema(
    feed: str, landed: DataFrame, store: FeedStore
) -> tuple[SeasonTable, list[undeclared.InferredColumn]]:
    """Ingest a flat feed, inferring a column for every field in its responses."""
    with cached(undeclared.screen(landed)) as validated_df:
        entries_df = payloads.explode_entries(validated_df)
        columns = undeclared.infer_columns(entries_df)
        table = store.save(
            f"as_delivered/{feed}",
            undeclared.expand_inferred_columns(entries_df, columns),
        )
        quarantine(feed, validated_df, store)
    return table, columns


def quarantine(feed: str, validated_df: DataFrame, store: FeedStore) -> None:
    """Append invalid responses to the quarantine table, skipping those already in it."""
    table = store.quarantine(feed)
    existing_ids_df = table.read().select("payload_id")
    rejected_df = payloads.get_rejected_responses(validated_df).join(
        existing_ids_df, "payload_id", "left_anti"
    )
    table.append(rebalance_by_season(rejected_df), "quarantine")


def _flag_requested_payloads(
    landed: DataFrame,
    seasons: Sequence[int],
    requests: DataFrame | None,
    ledger: IngestLedger | None,
) -> DataFrame:
    """Add a ``wanted`` flag to each response. Without a ledger, drop the rest before parsing."""
    is_wanted = feeds.is_in_scope(landed, seasons)
    if requests is not None:
        # Materialize the requests so Spark knows their actual size and can broadcast them if they
        # fit, which avoids shuffling the response bodies.
        lookup_df = materialize(requests).withColumn("requested", F.lit(True))
        landed = landed.join(lookup_df, requests.columns, "left")
        is_wanted = is_wanted & F.col("requested")
    flagged_df = landed.withColumn("wanted", is_wanted).drop("requested")
    return flagged_df if ledger else flagged_df.filter("wanted")


def _ingest_flat(
    feed: feeds.Feed,
    flagged_df: DataFrame,
    store: FeedStore,
    ledger: IngestLedger | None,
) -> None:
    combined_df = feed.as_rows(
        payloads.explode_entries_with_receipts(feed.screen(flagged_df)), "receipt"
    )
    _write_routed(
        feed.name, rebalance_by_season(combined_df), store, store.table_of(feed), ledger
    )


def _write_routed(
    feed: str,
    combined_df: DataFrame,
    store: FeedStore,
    table: SeasonTable,
    ledger: IngestLedger | None,
) -> list[int]:
    """Write data rows (null ``receipt``) to ``table``, and use receipts for quarantine and ledger.

    Return the seasons that had a valid, requested response.
    """
    spark = store.spark
    is_data_row = F.isnull("receipt")
    route = {"route": F.when(is_data_row, "rows").otherwise("receipts")}
    # Receipts are few, so leave their partition values null and write one receipt file per task.
    partition_cols = route | {
        name: F.when(is_data_row, F.col(name)) for name in table.partitions
    }
    with table.draft() as staging_dir, use_job_settings(spark):
        combined_df.withColumns(partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(f"{staging_dir}/all")
        rows_path, receipts_path = (
            f"{staging_dir}/all/route={name}" for name in ("rows", "receipts")
        )
        receipts_df = scan_folder(
            spark, receipts_path, combined_df.select("receipt").schema
        ).select("receipt.*")
        if ledger:
            ledger.record(
                feed,
                receipts_df,
                scan_folder(spark, rows_path, schema(payload_id=LONG)),
            )
        season_rows, *_ = run_concurrently(
            spark,
            receipts_df.filter("wanted AND reason IS NULL")
            .select("season")
            .distinct()
            .collect,
            lambda: table.replace_from(rows_path, "ingest"),
            lambda: quarantine(feed, receipts_df, store),
        )
    return sorted(row.season for row in season_rows)
