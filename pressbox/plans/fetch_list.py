"""List the requests a run needs.

Ingestion reads only the responses to these requests, and a fetcher can process the pending ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import ALL_SEASONS, SCHOOL_SEASON_KEY
from pressbox.operators.lines import is_clean
from pressbox.sources import boxscores, feeds


def get_boxscore_requests(
    schedules: DataFrame, seasons: Sequence[int] = ALL_SEASONS
) -> DataFrame:
    """Return a box-score request key for each week in the landed schedules."""
    games = feeds.SCHEDULES.only("game_id", "week").read(
        feeds.filter_in_scope(schedules, seasons)
    )
    return feeds.get_scheduled_weeks(games).select(*feeds.WEEK_KEYS)


def get_roster_requests(
    lines: DataFrame, seasons: Sequence[int] = ALL_SEASONS
) -> DataFrame:
    """Return a roster request key for each school-season with a clean stat line."""
    return (
        feeds.filter_in_scope(lines, seasons)
        .filter(is_clean())
        .select(*SCHOOL_SEASON_KEY)
        .distinct()
    )


def find_pending_requests(
    *, schedules: DataFrame, box_scores: DataFrame, lines: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Return the required requests that have no valid response, with their failed attempt counts."""
    pending_weeks = _open(
        get_boxscore_requests(schedules),
        boxscores.screen(feeds.filter_in_scope(box_scores)),
    )
    pending_rosters = _open(
        get_roster_requests(lines), feeds.ROSTERS.screen(feeds.filter_in_scope(rosters))
    )
    return (
        pending_weeks.withColumn("feed", F.lit("boxscore"))
        .unionByName(
            pending_rosters.withColumn("feed", F.lit("roster")),
            allowMissingColumns=True,
        )
        .select("feed", *feeds.WEEK_KEYS, "school", "attempts", "last_attempt_at")
    )


def _open(requests: DataFrame, responses: DataFrame) -> DataFrame:
    attempt_stats = responses.groupBy(*requests.columns).agg(
        F.count("*").alias("attempts"),
        F.count("reason").alias("failures"),
        F.max("fetched_at").alias("last_attempt_at"),
    )
    return (
        requests.join(attempt_stats, requests.columns, "left")
        .fillna(0, ["attempts", "failures"])
        .filter("attempts = failures")
    )
