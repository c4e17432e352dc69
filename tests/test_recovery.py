"""Check that write jobs and iterative jobs return the same rows after losing shuffle output."""

from __future__ import annotations

from pressbox.queries.index import get_all_queries
from tests.losses import assert_recovers_from_shuffle_loss

JOBS = (
    "full_history_run",
    "game_correction_upsert",
    "player_id_clusters",
    "player_game_log",
)


def test_jobs_recover_from_shuffle_loss(spark, sample_data):
    assert_recovers_from_shuffle_loss(
        spark, {name: get_all_queries()[name] for name in JOBS}, sample_data
    )
