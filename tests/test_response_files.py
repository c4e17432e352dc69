"""Tests for ingesting raw response files. All responses, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import json
from datetime import timedelta

from pressbox.cli import main
from pressbox.plans.ledger import IngestLedger
from pressbox.sources import file_trees
from pressbox.sources.response_files import write_responses, read_responses
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table
from tests.builders import (
    BASE_FETCH_TIME,
    to_multiset,
    make_df,
    index_by_key,
    make_stat_line,
    nest_stat_lines,
    make_response,
)

WEEK_PATH_PREFIX = "boxscore/season=2019/season_type=regular/week="


def make_box_score_json(*game_ids: int) -> str:
    return json.dumps(
        nest_stat_lines(make_stat_line(game_id=game_id) for game_id in game_ids),
        indent=2,
    )


# Maps each file path to (content, expected ledger status, expected row count).
FILES = {
    f"{WEEK_PATH_PREFIX}1/9_2022-02-01T100000Z.json": (
        make_box_score_json(1, 2, 3),
        "taken",
        2,
    ),
    f"{WEEK_PATH_PREFIX}1/2_2022-02-01T110000Z.json.gz": (
        make_box_score_json(1),
        "taken",
        1,
    ),
    f"{WEEK_PATH_PREFIX}1/saved by hand.json": (make_box_score_json(1), "taken", 0),
    f"{WEEK_PATH_PREFIX}1/3_2022-02-01T120000Z.json": (
        make_box_score_json(1)[:-9],
        "quarantined",
        0,
    ),
    f"{WEEK_PATH_PREFIX}1/4_2022-02-01T120000Z.json": ("", "quarantined", 0),
    f"{WEEK_PATH_PREFIX}9/5_2022-02-01T120000Z.json": (
        make_box_score_json(9),
        "skipped",
        0,
    ),
    f"{WEEK_PATH_PREFIX}9/6_2022-02-01T120000Z.json": (
        "<html>\r\n502",
        "quarantined",
        0,
    ),
    "boxscore/notes.txt": ("to do", "quarantined", 0),
    "schedule/season=2019/season_type=regular/a.json": (
        '[{"id": 1, "week": 1}, {}]',
        "taken",
        2,
    ),
    "schedule/season=2003/season_type=regular/a.json": (
        '[{"id": 7, "week": 1}]',
        "skipped",
        0,
    ),
    "roster/season=2019/school=North/a.json": ('[{"id": 1}]', "taken", 1),
    "roster/season=2019/school=No Lines/a.json": ('[{"id": 2}]', "skipped", 0),
}


def test_response_files_store_raw_bodies_and_round_trip(spark, tmp_path):
    schools = ["A&M + Tech", "50%/50% é🙂", " ", "", "a=b*[c]?", "%41", "..", "Ö" * 300]
    bodies = [None, "[]", "\ufeff[1]\r\n\n", "é\0"]
    rows = [
        make_response(
            n - 3,
            bodies[n % 4],
            school=school,
            fetched_at=BASE_FETCH_TIME + timedelta(microseconds=n),
        )
        for n, school in enumerate(schools)
    ]
    payloads_df = make_df(spark, "roster_payloads", rows)
    landing_dir = tmp_path / "season=1 school=no 5%"
    for _ in range(2):
        write_responses(payloads_df, "roster", str(landing_dir))
    contents = sorted(
        path.read_bytes() for path in landing_dir.rglob("*") if path.is_file()
    )
    assert contents == sorted((row["body"] or "").encode() for row in rows)
    assert to_multiset(
        read_table(spark, str(landing_dir), "roster_payloads")
    ) == to_multiset(payloads_df)


def test_run_records_every_file_in_ledger(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    store = FeedStore(spark, str(tmp_path / "store"))
    for name, (text, *_) in FILES.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            (gzip.compress if ".gz" in name else bytes)(text.encode())
        )
    command = [
        "run",
        "--landing",
        str(landing_dir),
        "--store",
        store.root,
        "--output",
        str(tmp_path),
    ]

    def read_ledger() -> dict[str, tuple]:
        rows = IngestLedger(spark, str(tmp_path / "ledger")).read().collect()
        return {
            row.path.partition("/landed/")[2]: (row.status, row.row_count)
            for row in rows
        }

    assert main(command) == 0
    assert read_ledger() == {name: case[1:] for name, case in FILES.items()}
    assert main([*command, "--season", "2019"]) == 0
    assert read_ledger() == {
        name: case[1:] for name, case in FILES.items() if "=2019" in name
    }
    assert to_multiset(store.lines.read()) == to_multiset(
        make_stat_line(game_id=game_id) for game_id in (1, 2, 3)
    )
    quarantined = index_by_key(store.quarantine("boxscore").read(), "path")
    assert {
        path.partition("/landed/")[2]: row["body"] or ""
        for path, row in quarantined.items()
    } == {
        name: text
        for name, (text, status, _) in FILES.items()
        if status == "quarantined"
    }


def test_executor_side_listing_and_reading_match_spark_reader(
    spark, tmp_path, monkeypatch
):
    names = [
        *FILES,
        f"{WEEK_PATH_PREFIX}1/é [5%] #1?.json",
        f"{WEEK_PATH_PREFIX}1/_draft",
        "boxscore/.hidden/1.json",
    ]
    for name in names:
        text = FILES.get(name, ["[]"])[0]
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            (gzip.compress if ".gz" in name else bytes)(text.encode())
        )
    executor_read_df = read_responses(spark, str(tmp_path), "boxscore")
    assert not any(file.endswith(".json") for file in executor_read_df.inputFiles())
    monkeypatch.setattr(file_trees, "_can_open", lambda root: False)
    assert to_multiset(executor_read_df) == to_multiset(
        read_responses(spark, str(tmp_path), "boxscore")
    )
