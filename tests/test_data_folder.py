"""Test data folders with one subfolder per dataset. All rows are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from pressbox.cli import main
from pressbox.plans import data_folder, ingest
from pressbox.sources.store import FeedStore
from tests.builders import make_df, index_by_key, make_response

LINES_HEADER = (
    "id,name,stat,game.id,game.teams.school,game.teams.categories.name,"
    "game.teams.categories.types.name,season\n"
)


def make_season_stats_csv(season: int) -> str:
    return LINES_HEADER + "".join(
        f"{player},{value},{season},North,{statistic},{season}\n"
        for player, value, statistic in [
            ('10,"Wren, Jr."', 40, "receiving,REC"),
            ('10,"Wren, Jr."', 400, "receiving,YDS"),
            ('10,"Wren, Jr."', 2, "receiving,TD"),
            ("9,Quinn", "40/50", "passing,C/ATT"),
            ("9,Quinn", 1.5, "defensive,QB HUR"),
        ]
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def test_rebuilds_folder_in_place_with_headers_expected_downstream(spark, tmp_path):
    inputs = {
        **{
            f"season_stats/season_stats_{year}.csv": make_season_stats_csv(year)
            for year in (2019, 2018)
        },
        "games/games_2019_regular.csv": "id,week,home_team,away_team\n2019,1,North,South\n",
        "ratings/ratings_2019.csv": "year,team,rating\n2019,North,1.5\n",
        "roster/roster_2019.csv": "id,school\n9,North\n9,North\n",
    }
    stale_outputs = {
        "cum_stats/qb_stats.csv": "stale",
        "cum_stats/season_stats_2000.csv": "no input",
    }
    folder = write_files(tmp_path / "data", inputs | stale_outputs)
    store = FeedStore(spark, str(tmp_path))
    assert main(["rebuild", "--folder", folder, "--store", store.root, "--plain"]) == 0
    assert [table.read().count() for table in store.feed_tables().values()] == [
        10,
        1,
        1,
        2,
    ]
    assert {name: Path(folder, name).read_text() for name in inputs} == inputs

    def read_output_lines(name: str) -> list[str]:
        return Path(folder, "cum_stats", name).read_text().splitlines()

    assert read_output_lines("ind_stats.csv")[0].startswith(
        "id,season,name,game.teams.school,completions,"
    )
    assert read_output_lines("skill_pos_stats.csv")[0] == (
        "season,id,name,game.teams.school,games,statCAR,rush_yds,rush_tds,statFUM,team_statCAR,"
        "team_rush_yds,team_rush_tds,statREC,rec_yds,rec_tds,team_statREC,team_rec_yds,"
        "team_rec_tds,team_attempts,puntReturns,puntReturns_yds,puntReturns_tds,kickReturns,"
        "kickReturns_yds,kickReturns_tds"
    )
    assert ",pass_tds,statINT,statCAR," in read_output_lines("qb_stats.csv")[0]
    checked_columns = ("season", "name", "defQB HUR", "team_defQB HUR", "defINT")
    defenders = csv.DictReader(read_output_lines("def_stats.csv"))
    assert [[row[column] for column in checked_columns] for row in defenders] == [
        [season, name, hurries, hurries, "0"]
        for season in ("2018", "2019")
        for name, hurries in (("Quinn", "1"), ("Wren, Jr.", "0"))
    ]

    mart_path = f"{folder}/cum_stats/skill_pos_stats.csv"
    assert main(["profile", "--skill-stats", mart_path, "--output", str(tmp_path)]) == 0
    profile = spark.read.csv(str(tmp_path / "receiver_profile"), header=True).first()
    assert (profile.player_name_max, profile.rec_yds_career) == ("Wren, Jr.", "800")


@pytest.mark.parametrize(
    ("command", "names", "complaint"),
    [
        (
            "import-folder",
            ["cum_stats/qb_stats.csv", "old/ratings_2019.csv"],
            "holds no dataset",
        ),
        (
            "rebuild",
            ["ratings/ratings_2019.csv"],
            "holds no dataset named like season_stats/",
        ),
        (
            "import-folder",
            ["ratings_2019.csv", "ratings/ratings_2019.csv"],
            "keep only one",
        ),
        (
            "import-folder",
            ["ratings_2019.csv", "season_stats_2019.csv"],
            "lacks the columns",
        ),
    ],
)
def test_invalid_folder_fails_without_creating_store(
    spark, tmp_path, capsys, command, names, complaint
):
    folder = write_files(tmp_path / "data", dict.fromkeys(names, "team\nNorth\n"))
    assert main([command, "--folder", folder, "--store", str(tmp_path / "store")]) == 1
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "store").exists()


def test_export_round_trip_preserves_field_names_and_numeric_precision(spark, tmp_path):
    field_names = ["export", "request.id", "request.season", "two\nlines", 'a,"b"', ""]
    raw_fields = {
        "fine": "0.12345678901234567890123",
        "huge": "1e400",
        "inner": '{"x":[1.50,-0]}',
    }
    raw_fields |= {name: str(index) for index, name in enumerate(field_names)}
    escaped_keys = (
        name.replace('"', '\\"').replace("\n", "\\n") for name in raw_fields
    )
    body = (
        "[{"
        + ", ".join(
            f'"{key}": {text}' for key, text in zip(escaped_keys, raw_fields.values())
        )
        + "}]"
    )
    source_store, target_store = (
        FeedStore(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    ingest.ingest_ratings(
        make_df(spark, "rating_payloads", [make_response(1, body)]), source_store
    )

    folder = write_files(
        tmp_path / "data", {"ratings/ratings_2019.csv": "an earlier export"}
    )
    data_folder.export_store(source_store, folder)
    assert [path.name for path in Path(folder).rglob("*.csv")] == ["ratings_2019.csv"]
    assert set(
        index_by_key(data_folder.compute_control_totals(spark, folder), "field_name")
    ) == set(raw_fields)
    data_folder.import_folder(folder, target_store)
    assert target_store.ratings.read().first().fields == raw_fields
