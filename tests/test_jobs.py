"""Tests for the batch jobs and the CLI, using small synthetic API responses."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pressbox.cli import main
from pressbox.operators import players, rosters
from pressbox.plans import backfill, imports, ingest, publish
from pressbox.plans.corrections import Corrections
from pressbox.plans.incremental import CareerTotals, ReceivingSeasons, RosterHistory
from pressbox.queries.careers import receiver_ages
from pressbox.queries.teams import team_season_summary
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table
from tests.builders import (
    BASE_FETCH_TIME,
    to_multiset,
    parse_box_lines,
    get_file_mtimes,
    make_df,
    make_game,
    index_by_key,
    make_stat_line,
    nest_stat_lines,
    make_response,
    get_file_season,
    make_skill_season,
    write_tables,
)

SEASONS = (2005, 2018, 2019)


def make_box_score(season: int, yards: str = "400") -> list[dict]:
    return parse_box_lines(f"""
        {season},{season},North,2,Wren,receiving,40 {yards} 2
        {season},{season},North,1,Quinn,passing,40/50 400 2 0
        """)


def landing(folder: Path, yards: str = "400", **tables) -> str:
    def make_season_responses(make_body) -> list[dict]:
        return [
            make_response(season, make_body(season), season=season)
            for season in SEASONS
        ]

    out_of_scope_body = nest_stat_lines([make_stat_line(game_id=99)])
    return write_tables(
        folder,
        boxscore_payloads=[
            *make_season_responses(
                lambda season: nest_stat_lines(make_box_score(season, yards))
            ),
            make_response(1, "<html>502</html>"),
            make_response(2, out_of_scope_body, week=9),
            make_response(3, out_of_scope_body, season_type="postseason", week=3),
        ],
        schedule_payloads=[
            *make_season_responses(lambda season: [{"id": season, "week": "1"}]),
            make_response(1, [{"id": 99, "week": 3}], season_type="postseason"),
        ],
        rating_payloads=[
            make_response(1, [{"team": "North"}]),
            make_response(2, "[]", season=2018),
        ],
        roster_payloads=[
            make_response(1, [{"id": 2}]),
            make_response(2, [{"id": 3}], school="No Lines"),
        ],
        **tables,
    )


def read_csv_rows(folder: Path) -> list[dict]:
    files = sorted(folder.glob("part-*"))
    return [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(source: str, *options: str) -> int:
        path_args = [
            "--store",
            str(tmp_path / "store"),
            "--output",
            str(tmp_path / "out"),
        ]
        return main(["run", "--landing", source, *path_args, *options])

    return run_job


def test_full_run_season_refresh_and_profile_end_to_end(spark, run, tmp_path):
    store = FeedStore(spark, str(tmp_path / "store"))
    output_dir = tmp_path / "out"
    assert run(landing(tmp_path / "first")) == 0
    assert to_multiset(store.lines.read()) == to_multiset(
        row for season in SEASONS for row in make_box_score(season)
    )
    assert set(index_by_key(store.games.read(), "game_id")) == {*SEASONS, 99}
    assert set(index_by_key(store.rosters.read(), "player_id")) == {2}
    assert {
        get_file_season(path) for path in get_file_mtimes(Path(store.ratings.path))
    } == {2019}
    assert set(index_by_key(store.quarantine("boxscore").read(), "payload_id")) == {1}
    assert {path.name for path in output_dir.iterdir()} == {
        *publish.OUTPUTS,
        publish.VALUE_REPORT,
    }

    mtimes_before = get_file_mtimes(tmp_path / "store")
    assert run(landing(tmp_path / "second", yards="500"), "--season", "2019") == 0
    changed_files = mtimes_before.items() ^ get_file_mtimes(tmp_path / "store").items()
    assert {get_file_season(path) for path, _ in changed_files} == {2019}
    published = read_csv_rows(output_dir / "skill_stats")
    assert [(row["season"], row["player_id"], row["rec_yds"]) for row in published] == [
        *[("2005", "1", "0"), ("2005", "2", "400")],
        *[("2018", "1", "0"), ("2018", "2", "400")],
        *[("2019", "1", "0"), ("2019", "2", "500")],
    ]

    assert (
        main(
            [
                "profile",
                "--skill-stats",
                str(output_dir / "skill_stats"),
                "--output",
                str(output_dir),
            ]
        )
        == 0
    )
    (profile,) = read_csv_rows(output_dir / "receiver_profile")
    assert (profile["rec_yds_max"], profile["rec_yds_career"]) == ("500", "1300")


def test_store_is_queryable_after_run(spark, run, tmp_path):
    game = {
        "id": 1,
        "week": 1,
        "home_team": "North",
        "away_team": "South",
        "away_points": 14,
    }
    corrected_games = [game | {"home_points": 99}, game | {"home_points": 10}]
    invalid_games = [
        game | {"home_points": 50, field: None} for field in ("id", "week", "home_team")
    ]
    source = write_tables(
        tmp_path / "landing",
        schedule_payloads=[
            make_response(9, [game | {"home_points": 21}]),
            make_response(2, corrected_games + invalid_games, minute=5),
        ],
        rating_payloads=[make_response(1, [{"team": "North"}, {"rating": 3}])],
    )
    assert run(source) == 0
    store = FeedStore(spark, str(tmp_path / "store"))
    north = index_by_key(team_season_summary(spark, store.root), "school")["North"]
    assert (north["wins"], north["losses"], north["points_for"]) == (0, 1, 10)
    assert read_table(spark, store.root, "team_ratings").count() == 1
    assert (store.games.read().count(), store.ratings.read().count()) == (6, 2)


def test_quarantine_accumulates_across_runs_without_duplicates(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    for payload_ids in ([1], [2], [2, 3]):
        payloads_df = make_df(
            spark, "rating_payloads", [make_response(n, "<html>") for n in payload_ids]
        )
        ingest.ingest_ratings(payloads_df, store)
    assert set(index_by_key(store.quarantine("rating").read(), "payload_id")) == {
        1,
        2,
        3,
    }


def test_export_import_round_trip_preserves_all_fields(spark, run, tmp_path):
    game = {"id": 1, "week": 1, "home_team": "N", "away_team": "S", "attendance": "n/a"}
    source = write_tables(
        tmp_path / "data",
        schedule_payloads=[
            make_response(1, [game | {"venue": {"city": "Ash, Upper"}, "Venue": 1}])
        ],
        boxscore_payloads=[
            make_response(
                1,
                nest_stat_lines(
                    [make_stat_line(player_name=' "Kit"\nV ', stat_value="007")]
                ),
            )
        ],
        rating_payloads=[
            make_response(1, [{"team": "North", "rating": 1.5, "division": "East"}])
        ],
        roster_payloads=[make_response(1, [{"id": "1", "year": 2}])],
        games=[
            make_game(
                7,
                "N",
                "S",
                season=2010,
                season_type="a+b/c 5%",
                start_date=BASE_FETCH_TIME,
            )
        ],
    )
    store, store_copy, export_dir, season_dir = (
        str(tmp_path / name) for name in ("store", "copy", "a", "b")
    )
    assert main(["load", "--data", source, "--store", store]) == run(source) == 0
    for _ in range(2):
        assert main(["export", "--store", store, "--folder", export_dir]) == 0
        assert (
            main(["import-folder", "--folder", export_dir, "--store", store_copy]) == 0
        )
    for name in ("stat_lines", "games", "team_ratings", "rosters"):
        assert (
            to_multiset(read_table(spark, store_copy, name))
            == to_multiset(read_table(spark, store, name))
            != []
        )

    assert (
        main(
            [
                "export",
                "--store",
                store_copy,
                "--folder",
                season_dir,
                "--season",
                "2019",
            ]
        )
        == 0
    )
    assert len(list(Path(season_dir).glob("*/*.csv"))) == 4
    (game_row,) = read_csv_rows(Path(season_dir, "games/games_2019_regular.csv"))
    (rating_row,) = read_csv_rows(Path(season_dir, "ratings/ratings_2019.csv"))
    assert (game_row["venue"], game_row["Venue"]) == ('{"city":"Ash, Upper"}', "1")
    assert (game_row["attendance"], rating_row["division"]) == ("n/a", "East")


def test_import_folder_infers_table_and_partition_from_filenames(
    spark, tmp_path, capsys
):
    files = {
        "games_2018_postseason.csv": "home_points,id,week,home_team,away_team\n21.0,5,1,N,S\n",
        "roster_2018.csv": "id,school,height,year\n1,North,74.0,2\n",
        "roster_2019.csv": "year,height,school,id\n3,6-2,North,1\n",
        "qb_stats.csv": "not,a,dataset\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    store = str(tmp_path / "store")
    assert main(["import-folder", "--folder", str(tmp_path), "--store", store]) == 0
    games_df = read_table(spark, store, "games").select(
        "season", "season_type", "home_points"
    )
    rosters_df = read_table(spark, store, "rosters").select(
        "season", "class_year", "height"
    )
    assert games_df.collect() == [(2018, "postseason", 21)]
    assert sorted(rosters_df.collect()) == [(2018, 2, 74), (2019, 3, None)]
    assert (
        main(["import-folder", "--folder", str(tmp_path / "typo"), "--store", store])
        == 1
    )
    assert "There is no folder" in capsys.readouterr().err


def test_strict_run_reports_malformed_values_and_publishes_nothing(
    run, tmp_path, capsys
):
    assert run(landing(tmp_path / "landing", yards="12t"), "--strict") == 1
    assert "3 stat values are malformed" in capsys.readouterr().err
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        publish.VALUE_REPORT
    ]
    report = read_csv_rows(tmp_path / "out" / publish.VALUE_REPORT)
    assert {row["stat_value"] for row in report} == {"12t"}


def test_strict_run_allows_null_values(spark, tmp_path):
    lines = make_df(spark, "stat_lines", [make_stat_line(stat_value=None)])
    publish.validate_and_publish(lines, str(tmp_path), ["qb_stats"], strict=True)
    assert [
        row["problem"] for row in read_csv_rows(tmp_path / publish.VALUE_REPORT)
    ] == ["missing"]


def test_backfill_resumes_after_crash(spark, tmp_path, monkeypatch):
    store = FeedStore(spark, str(tmp_path / "store"))
    command = [
        "backfill",
        "--landing",
        landing(tmp_path / "landing"),
        "--store",
        store.root,
    ]
    command += ["--first", "2018", "--last", "2020"]
    original_ingest_lines = backfill.ingest_lines

    def crash_in_2019(boxscores, schedules, store, seasons):
        if 2019 in seasons:
            store.lines.replace(make_df(spark, "stat_lines", make_box_score(2019)[:3]))
            raise ConnectionError
        return original_ingest_lines(boxscores, schedules, store, seasons)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(backfill, "ingest_lines", crash_in_2019)
        main(command)
    mtimes_2018 = get_file_mtimes(Path(store.lines.path, "season=2018"))
    progress = index_by_key(backfill.Backfill(store).progress(), "season")
    assert [progress[season]["written_by_run"] for season in (2018, 2019)] == [1, None]

    assert main(command) == 0
    # There are no payloads for 2020, so that season remains pending.
    assert backfill.Backfill(store).finished() == {2018: 1, 2019: 2}
    assert to_multiset(store.lines.read()) == to_multiset(
        make_box_score(2018) + make_box_score(2019)
    )
    assert get_file_mtimes(Path(store.lines.path, "season=2018")) == mtimes_2018


def test_backfill_increments_run_number_when_no_season_completes(spark, tmp_path):
    source = landing(tmp_path / "landing")
    job = backfill.Backfill(FeedStore(spark, str(tmp_path)))
    payload_dfs = [
        read_table(spark, source, f"{feed}_payloads")
        for feed in ("boxscore", "schedule")
    ]
    job.run(*payload_dfs, [2012])
    job.run(*payload_dfs, [2012, 2018])
    assert job.finished() == {2018: 2}


def test_corrections_replace_whole_games_and_are_idempotent(spark, tmp_path):
    unaffected_line = make_stat_line(game_id=5, player_name=" Team")
    source = landing(
        tmp_path / "data",
        stat_lines=[make_stat_line(game_id=2019, player_id=8), unaffected_line],
    )
    store = FeedStore(spark, str(tmp_path / "store"))
    assert main(["load", "--data", source, "--store", store.root]) == 0
    corrected_lines = [
        make_stat_line(game_id=99),
        *(row for season in SEASONS for row in make_box_score(season)),
    ]
    for _ in range(2):
        assert main(["correct", "--landing", source, "--store", store.root]) == 0
        assert to_multiset(store.lines.read()) == to_multiset(
            [unaffected_line, *corrected_lines]
        )
        assert set(index_by_key(store.games.read(), "game_id")) == {*SEASONS, 99}


def test_corrected_receiving_seasons_match_full_rebuild(spark, awkward_data, tmp_path):
    lines = read_table(spark, awkward_data, "stat_lines")
    corrections = Corrections.from_payloads(
        read_table(spark, awkward_data, "boxscore_payloads")
    )
    seasons = ReceivingSeasons(spark, str(tmp_path / "receiving"))
    seasons.rebuild(lines, "start")
    changes = to_multiset(seasons.correct(lines, corrections, "fetch 1"))
    assert not seasons.rebuild(lines, "start")

    store = FeedStore(spark, str(tmp_path / "store"))
    store.lines.replace(lines)
    corrections.merge_into(store.lines)
    assert (
        to_multiset(seasons.correct(store.lines.read(), corrections, "fetch 1"))
        == changes
    )
    assert (
        to_multiset(seasons.correct(store.lines.read(), corrections, "fetch 2")) == []
    )
    assert to_multiset(seasons.read()) == to_multiset(
        players.compute_receiving_yards(store.lines.read())
    )


def test_career_totals_handle_split_seasons_and_duplicate_batches(
    spark, awkward_data, tmp_path
):
    seasons_df = read_table(spark, awkward_data, "skill_seasons")
    full_totals, incremental_totals = (
        CareerTotals(spark, str(tmp_path / name)) for name in "ab"
    )
    full_totals.add(seasons_df, "all")
    is_north = F.col("school") == "North"
    batches = [
        ("north", is_north),
        ("others", ~is_north),
        ("north", is_north),
        ("others", ~is_north),
    ]
    applied = [
        incremental_totals.add(seasons_df.filter(predicate), batch_id)
        for batch_id, predicate in batches
    ]
    assert applied == [True, True, False, False]
    assert to_multiset(incremental_totals.read()) == to_multiset(full_totals.read())


def test_career_batch_rewrites_only_affected_player_files(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    careers = CareerTotals(spark, str(tmp_path))
    careers.add(
        make_df(
            spark, "skill_seasons", (make_skill_season(n, 2019) for n in range(80))
        ),
        "old",
    )
    files_before = careers.table.log.files()
    careers.add(make_df(spark, "skill_seasons", [make_skill_season(79, 2020)]), "new")
    assert len(files_before) > 2 and [
        file.high for file in files_before - careers.table.log.files()
    ] == [79]
    assert dict(careers.read().groupBy("seasons").count().collect()) == {1: 79, 2: 1}


def test_incremental_roster_history_matches_full_rebuild(spark, awkward_data, tmp_path):
    rosters_df = read_table(spark, awkward_data, "rosters")
    history = RosterHistory(spark, str(tmp_path))
    for predicate in (
        "season > 2019",
        "season < 2019",
        "school > 'O'",
        "season = 2019",
    ):
        assert history.add(rosters_df.filter(predicate), predicate)
    assert to_multiset(history.read()) == to_multiset(
        rosters.build_roster_spells(rosters_df)
    )


def test_queries_can_be_listed_and_run(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "team_receiving" in capsys.readouterr().out
    data_dir = write_tables(tmp_path / "data", stat_lines=[make_stat_line()])
    output_dir = str(tmp_path / "rows")
    assert (
        main(["query", "team_receiving", "--data", data_dir, "--output", output_dir])
        == 0
    )
    assert spark.read.parquet(output_dir).first().team_rec_yds == 10


def test_csv_with_source_column_names_can_be_imported_and_queried(
    spark, tmp_path, capsys
):
    files = {
        "stat_lines": "id,name,stat,game.id,game.teams.school,game.teams.categories.name,"
        "game.teams.categories.types.name,season\n1,Wren,10,1,North,receiving,YDS,2019\n",
        "skill_seasons": "season,id,name,game.teams.school,games,statCAR,rush_yds,rush_tds,statFUM,"
        "team_statCAR,team_rush_yds,team_rush_tds,statREC,rec_yds,rec_tds,team_statREC,"
        "team_rec_yds,team_rec_tds,team_attempts,puntReturns,puntReturns_yds,puntReturns_tds,"
        "kickReturns,kickReturns_yds,kickReturns_tds\n"
        f"2019,1,Wren,North,{','.join(map(str, range(30, 51)))}\n",
        "player_ages": "\ufeffName,Age\r\nWren,21.5\r\nRemy,\r\n",
    }
    store = str(tmp_path / "store")
    for table, text in files.items():
        (tmp_path / table).write_bytes(text.encode())
        assert (
            main(["import", table, "--csv", str(tmp_path / table), "--store", store])
            == 0
        )
    assert to_multiset(read_table(spark, store, "stat_lines")) == to_multiset(
        [make_stat_line()]
    )
    assert read_table(spark, store, "skill_seasons").first()[4:] == tuple(range(30, 51))
    assert receiver_ages(spark, store).first().age == 21.5

    wrong_file = str(tmp_path / "player_ages")
    assert main(["import", "stat_lines", "--csv", wrong_file, "--store", store]) == 1
    assert "lacks the columns season, game_id" in capsys.readouterr().err


def test_malformed_or_empty_ages_csv_preserves_existing_table(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path / "store"))
    file = tmp_path / "ages.csv"

    def import_ages(rows: str) -> None:
        file.write_text(f"Name,Age\n{rows}")
        imports.import_csv("player_ages", str(file), store)

    import_ages("Wren,21.5\n")
    import_ages("")
    with pytest.raises(Exception, match="malformed"):
        import_ages("Remy,n/a\n")
    assert read_table(spark, store.root, "player_ages").collect() == [("Wren", 21.5)]
