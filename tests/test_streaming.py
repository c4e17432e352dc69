"""Tests for streaming jobs: late data, restarts and replayed batches. All input is synthetic."""

from __future__ import annotations

import itertools

import pyarrow.parquet as pq
import pytest
from pressbox.schemas import schema
from pressbox.streaming.live_table import LiveTable
from tests.builders import records


def test_live_table_bounds_storage_and_recovers_from_failed_batches(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path), ["key"], compact_every=3)
    expected = {}
    for batch_id in range(10):
        updates = {batch_id: batch_id, -1: batch_id}
        batch_df = spark.createDataFrame(list(updates.items()), "key int, value int")
        if batch_id in (7, 8):
            with pytest.raises(Exception, match="lost"):
                failing_df = batch_df.repartition(2).filter(
                    "key >= 0 OR isnull(raise_error('lost'))"
                )
                table.upsert(failing_df, batch_id)
            assert dict(table.read().collect()) == expected
        table.upsert(batch_df, batch_id)
        expected.update(updates)
        assert dict(table.read().collect()) == expected
    assert len(list(tmp_path.iterdir())) == 4


def test_live_table_filters_before_deduplicating_versions(spark, tmp_path, capsys):
    table = LiveTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100), 0)
    table.read(
        lambda versions_df: versions_df.join(spark.range(3), "id", "left_semi")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Window") < plan.index("LeftSemi")
