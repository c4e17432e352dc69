"""Upsert refetched box scores and schedules into the store, keyed by game."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import GAME_KEY
from pressbox.operators import audits
from pressbox.operators.lines import is_clean
from pressbox.session import materialize
from pressbox.sources import boxscores, feeds
from pressbox.sources.season_table import SeasonTable
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table

# Columns compared to detect a changed fixture or result. Attendance, notes, etc. are ignored.
FIXTURE_COLUMNS = (
    "season",
    "season_type",
    "week",
    "start_date",
    "home_team",
    "away_team",
    "home_points",
    "away_points",
)


@dataclass(frozen=True)
class Corrections:
    """The latest version of each landed game: keys in ``games``, clean stat lines in ``lines``.

    A game with an empty box score is still included in ``games``, so its stored lines are deleted.
    """

    games: DataFrame
    lines: DataFrame

    @classmethod
    def from_payloads(cls, payloads: DataFrame) -> Corrections:
        """Build corrections from box-score payloads of any season or week, parsing them once.

        The latest fetches are selected using only their keys, so no task sorts full documents.
        """
        parsed = boxscores.documents(boxscores.screen(payloads))
        document_id = F.monotonically_increasing_id().alias("document")
        fetched = materialize(
            parsed.select(*GAME_KEY, "fetched_at", "payload_id", "teams", document_id)
        )
        latest_keys = materialize(
            boxscores.latest(fetched).select(*GAME_KEY, "document")
        )
        latest_documents = fetched.join(
            latest_keys.select("document"), "document", "left_semi"
        )
        # The keys alone are usually small enough to broadcast, which avoids shuffling the stored
        # lines.
        game_keys = materialize(latest_keys.select(*GAME_KEY))
        return cls(game_keys, boxscores.flatten(latest_documents).filter(is_clean()))

    def preview(self, stored_lines: DataFrame) -> DataFrame:
        """Return the stat lines that a merge would change in games that are already stored."""
        return audits.diff_stat_lines(stored_lines, self.lines, self.games)

    def merge_into(self, table: SeasonTable) -> None:
        """Upsert whole games, rewriting only the files that contain them."""
        table.merge(self.games, self.lines, "correct games")


def apply_corrections(landing_dir: str, store: FeedStore) -> None:
    """Merge all landed box scores and schedules into the store. This operation is idempotent."""
    box_scores = read_table(store.spark, landing_dir, "boxscore_payloads")
    Corrections.from_payloads(box_scores).merge_into(store.lines)
    upsert_schedules(
        read_table(store.spark, landing_dir, "schedule_payloads"), store.games
    )


def upsert_schedules(payloads: DataFrame, table: SeasonTable) -> DataFrame:
    """Upsert each landed game's schedule row and return the ``change_type`` per game."""
    stored = table.read().select("game_id", F.struct(*FIXTURE_COLUMNS).alias("before"))
    is_unchanged = F.bool_or(F.col("before") == F.col("after"))
    change_type = F.when(is_unchanged, "unchanged").when(~is_unchanged, "updated")

    updates = materialize(feeds.SCHEDULES.latest(feeds.SCHEDULES.read(payloads)))
    changes = materialize(
        updates.select("game_id", F.struct(*FIXTURE_COLUMNS).alias("after"))
        .join(stored, "game_id", "left")
        .groupBy("game_id")
        .agg(change_type.otherwise("inserted").alias("change_type"))
    )
    table.merge(updates.select("game_id"), updates, "correct schedules")
    return changes
