"""Tests for shuffle, sort and write costs relative to input size. All input is synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pressbox.operators import audits, packed, players, skew
from pressbox.plans import publish, season_run
from pressbox.plans.corrections import Corrections
from pressbox.queries import storage
from pressbox.session import materialize
from pressbox.sources.store import FeedStore
from tests.builders import (
    to_multiset,
    make_df,
    make_stat_line,
    nest_stat_lines,
    make_response,
)
from tests.traffic import measure_shuffle_bytes, capture_sorted_writes

NUM_LINES = 60_000


@pytest.fixture(scope="module")
def lines(spark):
    """Return complete receiving stat lines for 2,000 players with ten games each."""
    return materialize(
        spark.range(NUM_LINES, numPartitions=2).selectExpr(
            "2019 AS season",
            "id div 120 AS game_id",
            "concat('School ', id div 1200) AS school",
            "id div 1200 * 40 + id div 3 % 40 AS player_id",
            "concat('Player ', player_id) AS player_name",
            "'receiving' AS category",
            "array('REC', 'YDS', 'TD')[int(id % 3)] AS stat_type",
            "string(pmod(hash(id), 20)) AS stat_value",
        )
    )


def test_sum_by_group_splits_skewed_game_and_matches_groupby_count(lines, monkeypatch):
    monkeypatch.setattr(packed, "TASK_ROWS", 10_000)
    skewed_df = lines.selectExpr(
        "nullif(season, 2019 + player_id % 9) AS season",
        "1L AS game_id",
        "player_id",
        "nullif(stat_value, '0') AS stat_value",
    )
    counts_df = packed.sum_by_group(
        skewed_df.selectExpr("*", "1L AS count"), ["count"], lambda groups: groups
    )
    result = counts_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert to_multiset(result.drop("task").to_pylist()) == to_multiset(
        skewed_df.groupBy(*skewed_df.columns).count()
    )
    assert max(result["task"].value_counts().field("counts").to_pylist()) < 10_000


def test_team_totals_are_repartitioned_before_partial_aggregation(lines, capsys):
    players.player_seasons(lines).explain()
    assert re.search(
        r"partial_sum\(team_.*\n.*\n.*REPARTITION_BY_COL", capsys.readouterr().out
    )


def test_player_games_are_aggregated_before_shuffle(lines, capsys, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    players.player_seasons(lines).explain()
    map_stage = (
        capsys.readouterr().out.partition("REPARTITION_BY_COL")[2].split("Exchange")[0]
    )
    assert "sum(team_" in map_stage and "Join" in map_stage


def test_salted_join_salts_only_skewed_keys_and_matches_left_join(spark):
    games_df = spark.range(300).selectExpr(
        "if(id < 200, 'Large', nullif(string(id div 10), '29')) AS school",
        "nullif(id, 7) AS game_id",
        "id AS yards",
    )
    left_df = games_df.union(games_df).drop("yards")
    right_df = games_df.filter("yards % 9 > 0")
    joined_df = skew.salted_join(left_df, right_df, ["school"], "game_id")
    assert to_multiset(joined_df.drop("slice")) == to_multiset(
        left_df.join(right_df, ["school", "game_id"], "left")
    )
    assert {row.school for row in joined_df.filter("slice > 0").collect()} == {"Large"}


def test_each_mart_aggregates_and_sorts_with_one_shuffle(lines, capsys):
    master_df = materialize(players.player_seasons(lines))
    written_tables = {}
    publish.write_tables(master_df, written_tables.__setitem__)
    for name in ("skill_stats", "qb_stats", "defense_stats"):
        output = publish.OUTPUTS[name]
        written_tables[name].explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        assert (
            written_tables[name].collect()
            == output.derive(master_df).orderBy(*output.order).collect()
        )


def test_master_table_aggregation_uses_small_input_splits(spark, lines, monkeypatch):
    config_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []

    def spy_materialize(df, *partitions):
        split_sizes.append(spark.conf.get(config_key))
        return materialize(df, *partitions)

    for module in (players, publish):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    publish.write_tables(players.player_seasons(lines), lambda *args: None)
    assert split_sizes == ["32m", "32m"]
    assert spark.conf.get(config_key, None) is None


def test_season_partitioned_write_avoids_sort(spark, awkward_data):
    assert (
        capture_sorted_writes(
            spark, lambda session: storage.one_season_scan(session, awkward_data)
        )
        == []
    )


def test_load_store_avoids_sort_on_write(spark, awkward_data):
    def load(session):
        season_run.load_store(awkward_data, FeedStore.temporary(session))

    assert capture_sorted_writes(spark, load) == []


def test_seasons_are_stored_as_compressed_csv(spark, awkward_data):
    input_files = storage.all_seasons_scan(spark, awkward_data).inputFiles()
    season_files = [file for file in input_files if "/stat_lines/season=" in file]
    assert season_files and all(file.endswith(".csv.gz") for file in season_files)


def test_season_refresh_avoids_sort_on_write(spark, awkward_data):
    assert (
        capture_sorted_writes(
            spark, lambda session: storage.season_refresh_sink(session, awkward_data)
        )
        == []
    )


def test_merge_finds_matching_files_without_full_shuffle(
    spark, lines, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = FeedStore(spark, str(tmp_path)).lines
    table.replace(
        lines.filter("game_id != 7").repartition(2).sortWithinPartitions(F.rand(1))
    )
    game_df = lines.filter("game_id = 7")
    keys_df = game_df.select("season", "game_id").distinct()
    assert (
        measure_shuffle_bytes(spark, lambda: table.merge(keys_df, game_df))
        < 2 * NUM_LINES
    )
    assert table.read().count() == NUM_LINES


def test_one_identity_skips_per_game_aggregation(spark, lines):
    master_df = players.player_seasons(lines, one_identity=True)
    aggregate_files = [file for file in master_df.inputFiles() if "grain=0" in file]
    assert spark.read.parquet(*aggregate_files).count() == master_df.count() == 2_000


def test_corrections_avoid_sorting_documents(spark, monkeypatch, capsys):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    responses = [
        make_response(n, nest_stat_lines([make_stat_line(stat_value=str(n))]), minute=n)
        for n in (1, 2)
    ]
    corrections = Corrections.from_payloads(
        make_df(spark, "boxscore_payloads", responses)
    )
    assert not re.search(r"\) Sort\nInput .*teams#", capsys.readouterr().out)
    assert to_multiset(corrections.lines) == to_multiset(
        [make_stat_line(stat_value="2")]
    )


def test_stat_line_diff_stays_within_shuffle_budget(spark, lines):
    games_df = materialize(lines.select("season", "game_id").distinct())
    diff_rows = []

    def collect_diff():
        diff_rows.extend(
            audits.diff_stat_lines(
                lines, lines.filter("game_id > 0"), games_df
            ).collect()
        )

    assert measure_shuffle_bytes(spark, collect_diff) < 8 * NUM_LINES
    assert [(row.game_id, *row[-2:]) for row in diff_rows] == [(0, 1, 0)] * 120


def test_compaction_stays_within_shuffle_budget(spark, lines, tmp_path):
    table = FeedStore(spark, str(tmp_path)).lines
    table.append(lines.repartition(3, "stat_type", "player_id"))
    table_bytes = sum(
        file.stat().st_size for file in Path(table.path).rglob("*.parquet")
    )
    assert (
        measure_shuffle_bytes(spark, lambda: table.compact(table_bytes // 3))
        < 8 * NUM_LINES
    )
    assert table.read().count() == table.read().intersect(lines).count() == NUM_LINES


def test_range_partitioning_preserves_nulls_timestamps_and_maps(spark):
    columns = (
        "nullif(id, 0) AS key",
        "timestamp_seconds(id) AS at",
        "map('a', string(id)) AS m",
    )
    df = spark.range(30, numPartitions=2).selectExpr(*columns)
    assert sorted(
        map(str, packed.repartition_by_range(df, "key", 3).collect())
    ) == sorted(map(str, df.collect()))


def test_entry_audit_stays_within_shuffle_budget(spark, lines, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    incomplete_df = lines.filter("game_id > 0 OR stat_type != 'TD'")
    invalid_rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: invalid_rows.extend(
            audits.find_invalid_entries(incomplete_df).collect()
        ),
    )
    assert shuffle_bytes < 8 * NUM_LINES
    assert [(row.game_id, row.stat_type, row.problem) for row in invalid_rows] == [
        (0, "TD", "missing")
    ] * 40
