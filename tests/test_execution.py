"""Tests for the physical plan and Spark session behavior that the jobs rely on at scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pressbox import session
from pressbox.catalog import MEASURES
from pressbox.operators import audits, players, teams
from pressbox.plans import ingest
from pressbox.queries.index import get_all_queries
from pressbox.sources import filesystem
from pressbox.sources.tables import read_table
from tests.builders import to_multiset

NESTED_BODY_SCHEMA_PREFIX = "StructField(body,ArrayType(ArrayType(StructType"


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("boxscore_flatten", 1, 0),
        ("typed_stat_lines", 1, 0),
        ("team_game", 1, 1),
        ("player_returns", 1, 1),
        ("season_peak", 1, 1),
        ("career", 1, 1),
        ("games_played", 1, 2),
        ("lines_with_team_context", 2, 3),
        ("player_receiving", 2, 5),
    ],
)
def test_scan_and_shuffle_counts(
    spark, sample_data, plan_of, setting, name, scans, shuffles
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(get_all_queries()[name](spark, sample_data))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_master_table_parses_values_once(
    spark, sample_data, plan_of, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []

    def materialize_spy(df, *partitions):
        plans.append(plan_of(df, "formatted"))
        return session.materialize(df, *partitions)

    monkeypatch.setattr(players, "materialize", materialize_spy)
    master = players.build_master_table(read_table(spark, sample_data, "stat_lines"))
    plans += [plan_of(df, "formatted") for df in (master.rows, master.bad_values)]
    assert [plan.count("stat_lines.parquet") for plan in plans] == [1, 1, 0]
    assert ["RLIKE" in plan for plan in plans] == [True, False, False]
    assert sorted(re.findall(r"PartitionFilters: .*grain#\d+ = (\d)", plans[1])) == [
        "0",
        "0",
        "1",
    ]


def test_master_table_bad_values_match_audit(spark, awkward_data):
    lines = read_table(spark, awkward_data, "stat_lines")
    actual_df = players.build_master_table(
        lines, columns=["season", "rec_yds"]
    ).bad_values
    assert to_multiset(actual_df) == to_multiset(audits.bad_values(lines)) != []


@pytest.mark.parametrize(
    "totals", [[], ["rec_yds"], ["team_attempts"], ["def_sacks", "games"]]
)
def test_master_table_aggregates_only_requested_columns(spark, awkward_data, totals):
    lines = read_table(spark, awkward_data, "stat_lines")
    columns = ["player_id", "season", *totals]
    pruned_df = players.player_seasons(lines, columns=columns)
    full_df = players.player_seasons(lines)
    assert sorted(pruned_df.select(columns).collect()) == sorted(
        full_df.select(columns).collect()
    )
    aggregate_files = [file for file in pruned_df.inputFiles() if "grain=" in file]
    aggregated_measures = MEASURES.keys() & spark.read.parquet(*aggregate_files).columns
    assert aggregated_measures == MEASURES.keys() & {
        name.removeprefix("team_") for name in totals
    }


def test_ingest_parses_and_shuffles_once(
    spark, sample_data, plan_of, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []
    monkeypatch.setattr(
        ingest,
        "_write_routed",
        lambda _, df, *args: plans.append(plan_of(df, "formatted")),
    )
    get_all_queries()["boxscore_ingest"](spark, sample_data)
    (plan,) = plans
    assert len(re.findall(r"\) Exchange\nInput .*teams#", plan)) == 1
    assert plan.count(NESTED_BODY_SCHEMA_PREFIX) == 1
    assert "InMemoryRelation" not in plan


def test_category_filter_is_pushed_down(spark, sample_data, plan_of):
    plan = plan_of(get_all_queries()["team_rushing"](spark, sample_data), "formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(category,rushing\)", plan)
    assert "player_id" not in re.search("ReadSchema: .*", plan)[0]


def test_body_is_parsed_with_nested_schema_once(spark, sample_data, plan_of):
    plan = plan_of(get_all_queries()["boxscore_flatten"](spark, sample_data))
    assert plan.count(NESTED_BODY_SCHEMA_PREFIX) == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample_data, plan_of):
    plan = plan_of(get_all_queries()["school_record_book"](spark, sample_data))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "operator", [teams.lines_with_team_context, players.player_seasons]
)
def test_skewed_team_game_is_split_across_tasks(
    spark, larger_data, plan_of, setting, operator
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "32")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    # AQE splits a skewed partition at map output boundaries, so the scan needs multiple tasks.
    setting("spark.sql.files.maxPartitionBytes", "128k")
    hot_key = {"season": 2019, "game_id": 1, "school": "North"}
    lines = read_table(spark, larger_data, "stat_lines").withColumns(
        {
            col: F.when(F.hash("player_id") > 0, hot_key[col]).otherwise(F.col(col))
            for col in hot_key
        }
    )
    result = operator(lines).agg(F.sum("team_rec_yds"), F.max("player_name"))
    result.collect()
    assert "skew=true" in plan_of(result)


def test_materialize_writes_to_shared_folder(spark):
    (file,) = session.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert session.get_shared_folder(spark).removeprefix("file:") in file


def test_short_lived_tables_deletes_only_its_own_tables_on_exit(spark):
    outer_df = session.materialize(spark.range(3))
    with session.short_lived_tables(spark) as materialize:
        (file,) = materialize(outer_df.coalesce(1)).inputFiles()
        assert filesystem.exists(spark, file)
    assert not filesystem.exists(spark, file)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_config_overrides_defaults(spark, setting):
    setting("spark.sql.files.openCostInBytes", "2m")
    with session.use_job_settings(spark):
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "2m"
    assert session.get_session().conf.get("spark.sql.files.openCostInBytes") == "2m"


def test_query_preserves_caller_session_config(spark, sample_data):
    caller_session = spark.newSession()
    conf_before = caller_session.conf.getAll
    assert get_all_queries()["skill_stats"](caller_session, sample_data).count()
    assert caller_session.conf.getAll == conf_before


def test_loop_state_cleans_up_old_checkpoints(spark):
    def count_tables() -> int:
        return len(filesystem.list_names(spark, session.get_shared_folder(spark)))

    initial_count = count_tables()
    state = spark.range(1)
    with session.loop_state(spark, cut_every=2) as persist_state:
        for step in range(1, 10):
            state = persist_state(state.selectExpr("id + 1 AS id"))
            assert state.first().id == step and count_tables() <= initial_count + 1
    assert count_tables() == initial_count
