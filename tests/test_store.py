"""Tests for store tables: versioning, merges, compaction, and failed or conflicting writes."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pressbox.cli import main
from pressbox.sources import filesystem, season_table, upkeep
from pressbox.sources.season_table import SeasonTable
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table
from tests.builders import (
    to_multiset,
    get_file_mtimes,
    make_df,
    make_game,
    index_by_key,
    make_stat_line,
    records,
    get_file_season,
)

INITIAL_LINES = [
    make_stat_line(season=season, game_id=season) for season in (2018, 2019, 2020)
]


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = FeedStore(spark, str(tmp_path / "a [new] store, 100% + more"))
    seeded_store.lines.replace(make_df(spark, "stat_lines", INITIAL_LINES))
    return seeded_store


def make_lines_df(spark, *game_keys: tuple[int, int], **fields):
    """Build a single-partition DataFrame with one stat line per (season, game_id) pair."""
    rows = [
        make_stat_line(season=season, game_id=game_id, **fields)
        for season, game_id in game_keys
    ]
    return make_df(spark, "stat_lines", rows).coalesce(1)


def correct(table: SeasonTable, updates_df) -> int:
    return table.merge(updates_df.select("season", "game_id"), updates_df)


def test_replace_leaves_other_seasons_untouched(spark, store, tmp_path):
    before = get_file_mtimes(tmp_path)
    store.lines.replace(make_lines_df(spark, (2019, 7)))
    assert set(index_by_key(store.lines.read(), "game_id")) == {2018, 7, 2020}
    assert {
        get_file_season(path)
        for path, _ in before.items() ^ get_file_mtimes(tmp_path).items()
    } == {2019}


def test_season_read_prunes_other_partitions(store, tmp_path):
    for path in get_file_mtimes(tmp_path):
        if get_file_season(path) != 2019:
            # Corrupt the file so the read fails unless its partition is pruned.
            path.write_bytes(b"not parquet")
    assert [row["game_id"] for row in records(store.lines.read(2019))] == [2019]


def test_versions_can_be_listed_read_and_restored(spark, store, tmp_path, capsys):
    snapshot_df = store.lines.read()
    store.lines.replace(make_lines_df(spark, (2020, 1), (2021, 2)))
    store.lines.append(make_lines_df(spark, (2018, 3)))
    store.lines.replace(make_lines_df(spark))
    before = get_file_mtimes(tmp_path)
    restore_args = ["restore", "--store", store.root, "--version"]
    assert main([*restore_args, "1", "--season", "2020", "2021"]) == 0
    assert get_file_mtimes(tmp_path) == before
    game_ids = [
        set(index_by_key(store.lines.read(version=n), "game_id")) for n in (2, 4, 5)
    ]
    assert game_ids == [
        {2018, 2019, 1, 2},
        {2018, 2019, 1, 2, 3},
        {2018, 2019, 2020, 3},
    ]
    assert to_multiset(snapshot_df) == to_multiset(INITIAL_LINES)

    assert main(["versions", "--store", store.root]) == 0
    versions = [row.split("\t")[2:] for row in capsys.readouterr().out.splitlines()]
    assert versions[2:4] == [["append", "season=2018"], ["replace"]]
    assert versions[4] == ["restore version 1", "season=2020", "season=2021"]
    assert main([*restore_args, "6"]) == 1


@pytest.mark.parametrize("change", ["first write", "replace", "merge", "compact"])
def test_commit_is_atomic_when_any_step_fails(spark, tmp_path, monkeypatch, change):
    table = FeedStore(spark, str(tmp_path)).lines
    original_publish = filesystem.publish
    for _ in range(0 if change == "first write" else 2):
        table.append(make_lines_df(spark, (2019, 1), (2020, 1)))
    before = to_multiset(table.read())
    num_versions = len(table.history())
    updates_df = make_lines_df(spark, (2019, 1), (2020, 1), stat_value="new")
    operations = {
        "merge": lambda: correct(table, updates_df),
        "compact": lambda: table.compact(2**20),
    }

    def failing_publish(*args):
        if next(step_counter) == failing_step:
            raise ConnectionError
        original_publish(*args)

    monkeypatch.setattr(filesystem, "publish", failing_publish)
    # Disable cleanup to simulate a killed process.
    monkeypatch.setattr(filesystem, "remove_own", lambda *_: None)
    for failing_step in count():
        step_counter = count()
        try:
            operations.get(change, lambda: table.replace(updates_df))()
            break
        except ConnectionError:
            assert to_multiset(read_table(spark, str(tmp_path), "stat_lines")) == before
    assert failing_step == 3 and len(table.history()) == num_versions + 1
    assert to_multiset(table.read()) == (
        before if change == "compact" else to_multiset(updates_df)
    )


def test_failed_write_leaves_no_orphan_files(spark, store, tmp_path):
    before = get_file_mtimes(tmp_path)
    updates_df = make_lines_df(spark, (2019, 2019)).repartition(1)
    failing_df = updates_df.withColumn(
        "school", F.expr("if(game_id < 0, school, raise_error('lost'))")
    )
    with pytest.raises(Exception, match="lost"):
        correct(store.lines, failing_df)
    assert (to_multiset(store.lines.read()), get_file_mtimes(tmp_path)) == (
        to_multiset(INITIAL_LINES),
        before,
    )


def test_merge_updates_inserts_and_deletes_idempotently(spark, store):
    keys_df = make_lines_df(spark, (2019, 2019), (2020, 2020), (2021, 1), (2022, 1))
    new_lines = [
        make_stat_line(season=2019, game_id=2019, stat_value="5"),
        make_stat_line(season=2021, game_id=1),
    ]
    for _ in range(2):
        store.lines.merge(
            keys_df.select("season", "game_id"), make_df(spark, "stat_lines", new_lines)
        )
        assert to_multiset(store.lines.read()) == to_multiset(
            [INITIAL_LINES[0], *new_lines]
        )


def test_single_game_upsert_rewrites_only_matching_file(spark, tmp_path):
    table = FeedStore(spark, str(tmp_path)).lines
    for game_ids in ([1, 5, 9], [4, 6], [20, 30]):
        table.append(
            make_lines_df(spark, (2018, 5), *((2019, game_id) for game_id in game_ids))
        )
    files_before = table.log.files()
    for file in files_before:
        if file.low == 20 or file.partition == "season=2018":
            # Corrupt the file: partition and min/max pruning must skip it without opening it.
            Path(table.path, file.path).write_bytes(b"not parquet")
    mtimes_before = get_file_mtimes(tmp_path)
    correct(table, make_lines_df(spark, (2019, 5), stat_value="new"))
    files_after = table.log.files()
    assert [(file.low, file.high) for file in files_before - files_after] == [(1, 9)]
    assert (
        len(get_file_mtimes(tmp_path).items() - mtimes_before.items())
        == len(files_after - files_before)
        <= 2
    )
    matched_df = table.matching(
        make_lines_df(spark, (2019, 1), (2019, 5)).select("season", "game_id")
    )
    assert to_multiset(matched_df) == to_multiset(
        [make_stat_line(game_id=1), make_stat_line(game_id=5, stat_value="new")]
    )
    assert (
        main(
            [
                "diff",
                "--store",
                str(tmp_path),
                "--since",
                "3",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    report_df = spark.read.csv(str(tmp_path / "changed_games"), header=True)
    assert report_df.collect() == [("2019", "5", "1", "1")]


@pytest.mark.parametrize("old_type", ["regular", "all-star, 50%/50%", ""])
def test_merge_moves_row_between_partitions(spark, tmp_path, old_type):
    games = FeedStore(spark, str(tmp_path)).games
    games.replace(
        make_df(spark, "games", [make_game(1, "North", "South", season_type=old_type)])
    )
    assert games.read().first().season_type == old_type
    updates_df = make_df(spark, "games", [make_game(1, "North", "South", season=2020)])
    games.merge(updates_df.select("game_id"), updates_df)
    assert [row["season"] for row in records(games.read())] == [2020]


def test_merge_rejects_null_partition_values(spark, tmp_path):
    null_partition_df = make_df(
        spark, "games", [make_game(1, "North", "South", season_type=None)]
    )
    with pytest.raises(ValueError, match="need season and season_type"):
        FeedStore(spark, str(tmp_path)).games.merge(
            null_partition_df.select("game_id"), null_partition_df
        )


def test_expire_retains_restored_files_and_only_lists_files_from_other_runs(
    spark, store, tmp_path, monkeypatch, capsys
):
    store.lines.replace(make_lines_df(spark, (2019, 7)))
    (rolled_back_file,) = store.lines.log.files(seasons=[2019])
    store.lines.restore(1)
    monkeypatch.setattr(season_table, "_own_files", {})
    before = get_file_mtimes(tmp_path)
    assert main(["expire", "--store", store.root, "--keep", "1"]) == 0
    assert capsys.readouterr().out == f"{store.lines.path}/{rolled_back_file.path}\n"
    assert (get_file_mtimes(tmp_path), to_multiset(store.lines.read())) == (
        before,
        to_multiset(INITIAL_LINES),
    )


def test_plain_parquet_directory_is_converted_in_place(spark, tmp_path):
    table = FeedStore(spark, str(tmp_path)).lines
    make_df(spark, "stat_lines", INITIAL_LINES).write.partitionBy("season").parquet(
        table.path
    )
    assert to_multiset(table.read()) == to_multiset(INITIAL_LINES)
    correct(table, make_lines_df(spark, (2020, 2020), stat_value="new"))
    expected = [*INITIAL_LINES[:2], INITIAL_LINES[2] | {"stat_value": "new"}]
    assert to_multiset(read_table(spark, str(tmp_path), "stat_lines")) == to_multiset(
        expected
    )
    table.restore(0)
    assert table.expire(keep=1) == [] and to_multiset(table.read()) == to_multiset(
        INITIAL_LINES
    )


def test_read_rejects_files_outside_season_partitions(spark, tmp_path):
    table = FeedStore(spark, str(tmp_path)).lines
    make_lines_df(spark, (2019, 1)).write.parquet(table.path)
    with pytest.raises(ValueError, match="outside its seasons"):
        table.read()


def test_rewind_rolls_back_season_in_all_changed_tables(spark, store, tmp_path, capsys):
    timestamp = store.lines.history()[0].committed_at.replace("+00:00", "Z")
    store.lines.replace(make_lines_df(spark, (2019, 1), (2020, 2)))
    store.games.replace(make_df(spark, "games", [make_game(2, "A", "B", season=2020)]))
    before = get_file_mtimes(tmp_path)
    for _ in range(2):
        assert (
            main(
                ["rewind", "--store", store.root, "--to", timestamp, "--season", "2020"]
            )
            == 0
        )
        assert (
            capsys.readouterr().out == f"{store.lines.path}\t1\n{store.games.path}\t0\n"
        )
    assert set(index_by_key(store.lines.read(), "game_id")) == {2018, 1, 2020}
    assert store.games.read().isEmpty() and get_file_mtimes(tmp_path) == before
    assert store.rewind(datetime.now(timezone.utc)) == {}

    store.games.expire(keep=1)
    history = store.lines.history()
    assert main(["rewind", "--store", store.root, "--to", timestamp]) == 1
    assert store.lines.history() == history


def test_verify_reports_orphan_files_without_deleting_them(
    spark, store, tmp_path, monkeypatch, capsys
):
    def raise_connection_error(*_):
        raise ConnectionError

    committed_files = get_file_mtimes(tmp_path)
    for failing_step in ("publish", "create_text"):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(filesystem, failing_step, raise_connection_error)
            patch.setattr(filesystem, "remove_own", lambda *_: None)
            store.lines.replace(make_lines_df(spark, (2019, 7)))
    before = get_file_mtimes(tmp_path)
    assert upkeep.verify(store.lines) == []
    assert main(["verify", "--store", store.root, "--hours", "0"]) == 0
    problems, orphan_dirs = zip(
        *(row.split("\t") for row in capsys.readouterr().out.splitlines())
    )
    assert set(problems) == {"abandoned"} and get_file_mtimes(tmp_path) == before
    # Both writes left a staging directory; the second had already moved files into the partition.
    assert [Path(directory).parent.name for directory in orphan_dirs] == [
        "_versions",
        "_versions",
        "season=2019",
    ]
    assert {
        path for directory in orphan_dirs for path in get_file_mtimes(Path(directory))
    } == before.keys() - committed_files


def test_verify_detects_corrupt_and_missing_files_in_retained_versions(spark, store):
    table = store.lines
    current_path, replaced_path, _ = (
        f"{table.path}/{file.path}" for file in sorted(table.log.files())
    )
    table.replace(make_lines_df(spark, (2019, 7)))
    # Simulate one corrupt file and one missing file.
    Path(current_path).write_bytes(b"cut short")
    Path(replaced_path).unlink()
    assert upkeep.verify(table, timedelta(0)) == [
        ("altered", current_path),
        ("missing", replaced_path),
    ]
    table.expire(keep=1)
    assert upkeep.verify(table, timedelta(0)) == [("altered", current_path)]
    assert main(["verify", "--store", store.root]) == 1
