"""Tests for response validation and parsing. All bodies, even malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone

import pytest

from pressbox.plans.ingest import ingest_with_inferred_schema
from pressbox.schemas import STAT_LINES
from pressbox.sources import (
    boxscores,
    feeds,
    json_files,
    payloads,
    response_files,
    undeclared,
)
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table
from tests.builders import (
    to_multiset,
    make_df,
    index_by_key,
    make_stat_line,
    nest_stat_lines,
    records,
    make_response,
)

VALID_BODY = json.dumps(nest_stat_lines([make_stat_line()]))

VALIDATION_CASES = [
    (VALID_BODY, None),
    (
        json.dumps(nest_stat_lines([make_stat_line()]), indent=2).replace("\n", "\r\n"),
        None,
    ),
    (VALID_BODY.replace('"id": 1', '"id": "1", "extra": [{}]'), None),
    (VALID_BODY.replace('"name": "Wren", "stat": "10"', '"stat": {"odd": true}'), None),
    (VALID_BODY[:-1] + ', {"id": 2, "teams": []}]', None),
    (VALID_BODY.replace('"id": 1', '"id": 1, "grid": [[1], [2]], "note": "]]"'), None),
    (None, "unreadable"),
    ("", "unreadable"),
    ("null", "unreadable"),
    ("<html>502</html>", "unreadable"),
    (VALID_BODY[:-1], "unreadable"),
    (VALID_BODY[1:-1], "unreadable"),
    (VALID_BODY + " and more", "unreadable"),
    (VALID_BODY + VALID_BODY, "unreadable"),
    (VALID_BODY + "," + VALID_BODY, "unreadable"),
    (VALID_BODY + "}", "unreadable"),
    (VALID_BODY + "]}", "unreadable"),
    (VALID_BODY + ', "page": 2', "unreadable"),
    (VALID_BODY + '],"x":[1', "unreadable"),
    (VALID_BODY + ' ], "closed": true}', "unreadable"),
    ('null],"body":[' + VALID_BODY, "unreadable"),
    (VALID_BODY.replace('"10"', "010"), "unreadable"),
    *(
        (VALID_BODY.replace('"10"', text), "unreadable")
        for text in ("01.5", "1.5.2", "1.", "1.5 2.5")
    ),
    ("1.5", "unreadable"),
    (VALID_BODY.replace('"', "'"), "unreadable"),
    (VALID_BODY.replace("Wren", "Wr\nen"), "unreadable"),
    ('[{"id": 1, "teams": 5}', "unreadable"),
    (VALID_BODY[:-1] + ", 7]", "incomplete"),
    (VALID_BODY[:-1] + ", null]", "incomplete"),
    (VALID_BODY[:-1] + ', {"id": 2}]', "incomplete"),
    (VALID_BODY[:-1] + ', {"id": 2, "teams": {}}]', "incomplete"),
    (VALID_BODY.replace('"North"', "12"), "incomplete"),
    (VALID_BODY.replace('"North"', "1.5"), "incomplete"),
    (VALID_BODY[:-1] + ", 1.5]", "incomplete"),
    (VALID_BODY.replace('"receiving"', "null"), "incomplete"),
    (VALID_BODY.replace('"id": "1"', '"id": "unknown"'), "incomplete"),
    (VALID_BODY.replace('"id": 1', '"id": 1.5'), "incomplete"),
    (VALID_BODY.replace('"id": 1', f'"id": {2**63}'), "incomplete"),
    ('[{"teams": []}]', "incomplete"),
    ("[]", "empty"),
    ('[{"id": 1, "teams": [{"school": "North", "categories": []}]}]', "empty"),
]


def validate_from_source(source: str, raw_df, directory):
    if source == "table":
        return boxscores.screen(raw_df)
    if source == "bare files":
        response_files.write_responses(raw_df, "boxscore", str(directory))
        return boxscores.screen(
            read_table(raw_df.sparkSession, str(directory), "boxscore_payloads")
        )
    json_files.write_boxscore_files(raw_df, str(directory))
    assert (directory / "season=2019" / "season_type=regular" / "week=1").is_dir()
    return json_files.validate_boxscore_files(raw_df.sparkSession, str(directory))


@pytest.mark.parametrize("source", ["table", "files", "bare files"])
def test_validation_assigns_expected_rejection_reasons(spark, tmp_path, source):
    raw_df = make_df(
        spark,
        "boxscore_payloads",
        (make_response(i, case[0]) for i, case in enumerate(VALIDATION_CASES)),
    )
    validated_df = validate_from_source(source, raw_df, tmp_path)
    reasons = index_by_key(validated_df.select("payload_id", "reason"), "payload_id")
    assert [
        (body, reasons[i]["reason"]) for i, (body, _) in enumerate(VALIDATION_CASES)
    ] == VALIDATION_CASES


@pytest.mark.parametrize("source", ["table", "files", "bare files"])
def test_numeric_stats_preserve_original_text(spark, tmp_path, source):
    numbers = ["1.50", "1e2", "0.0005", "12345678.5", "-0", "7"]
    name = 'says "stat": 1.50, [2.0] \\'
    body = VALID_BODY.replace('"Wren"', json.dumps(name))
    templates = [body, body.replace('"stat": "10"', '"st\\u0061t": "10"')]
    bodies = (
        template.replace('"10"', f"\n{number} ")
        for template in templates
        for number in numbers
    )
    responses = (make_response(i, text) for i, text in enumerate(bodies))
    validated_df = validate_from_source(
        source, make_df(spark, "boxscore_payloads", responses), tmp_path
    )
    lines_df = boxscores.extract_lines_with_lineage(validated_df).orderBy("payload_id")
    assert [row["stat_value"] for row in records(lines_df)] == numbers * 2
    assert {row["player_name"] for row in records(lines_df)} == {name}


def test_flat_feed_preserves_numeric_literals_at_any_depth(spark):
    raw_fields = {
        "a": "1.10",
        "b": "-1E400",
        "c": '[[0.5],{"d":-0.0,"e":"1.50,"}]',
        "f": "9" * 40,
    }
    entry = (
        "{" + ",".join(f'"{name}": {text}' for name, text in raw_fields.items()) + "}"
    )
    responses = [
        make_response(1, f"[{','.join([entry] * 20_000)}]"),
        make_response(2, "[1.5]"),
    ]
    ratings_df = feeds.RATINGS.read(make_df(spark, "rating_payloads", responses))
    assert [row.fields for row in ratings_df.collect()] == [raw_fields] * 20_000


def test_rejected_responses_preserve_raw_body(spark):
    raw_df = make_df(
        spark,
        "boxscore_payloads",
        [make_response(1, VALID_BODY), make_response(2, " [{ \n")],
    )
    (rejected_row,) = records(payloads.get_rejected_responses(boxscores.screen(raw_df)))
    assert (rejected_row["payload_id"], rejected_row["body"]) == (2, " [{ \n")


def test_stat_lines_round_trip_through_nesting_and_flattening(spark):
    rng = random.Random(1)
    characters = [*map(chr, range(0x180)), "\u2028", "\ufeff", "\uffff", "\U0001f3c8"]
    texts = ["".join(rng.choices(characters, k=length % 9)) for length in range(400)]
    ids = [0, -1, 2**63 - 1, -(2**63), rng.getrandbits(63)]
    lines = [
        make_stat_line(
            **{name: rng.choice(ids) for name in ("game_id", "player_id")},
            **{
                name: rng.choice(texts[:5])
                for name in ("school", "category", "stat_type")
            },
            **{
                name: rng.choice([None, *texts])
                for name in ("player_name", "stat_value")
            },
        )
        for _ in range(2_000)
    ]
    validated_df = boxscores.screen(
        make_df(spark, "boxscore_payloads", [make_response(1, nest_stat_lines(lines))])
    )
    assert to_multiset(
        boxscores.extract_lines_with_lineage(validated_df).select(*STAT_LINES.names)
    ) == to_multiset(lines)


def test_keeps_latest_valid_fetch_per_game_even_if_empty_or_duplicated(spark):
    def make_game_version(value: str, game_id: int = 1) -> list[dict]:
        return nest_stat_lines([make_stat_line(game_id=game_id, stat_value=value)])

    responses = [
        make_response(
            9,
            make_game_version("earlier") + make_game_version("withdrawn", game_id=2),
            minute=0,
        ),
        make_response(2, make_game_version("same second"), minute=5),
        make_response(
            3, make_game_version("latest") * 2 + [{"id": 2, "teams": []}], minute=5
        ),
        make_response(4, make_game_version("unsound") + [{"id": 3}], minute=9),
    ]
    games_df = boxscores.documents(
        boxscores.screen(make_df(spark, "boxscore_payloads", responses))
    )
    lines = records(boxscores.flatten(boxscores.latest(games_df)))
    assert [row["stat_value"] for row in lines] == ["latest", "latest"]


def test_timestamps_without_offset_default_to_utc(spark):
    expected_utc = datetime(2019, 9, 1, 18, 30, tzinfo=timezone.utc)
    cases = {
        "2019-09-01T18:30:00.000Z": expected_utc,
        "2019-09-01T18:30Z": expected_utc,
        "2019-09-01 18:30:00": expected_utc,
        "2019-09-01T13:30:00-05:00": expected_utc,
        "2019-09-01T20:30:00+0200": expected_utc,
        "2019-09-01": expected_utc.replace(hour=0, minute=0),
        **dict.fromkeys(["TBD", "2019", "2019-02-30", "T18:30", "now", ""]),
    }
    body = [{"start_date": text, "notes": text} for text in cases]
    games_df = feeds.SCHEDULES.read(
        make_df(spark, "schedule_payloads", [make_response(1, body)])
    )
    assert {row["notes"]: row["start_date"] for row in records(games_df)} == cases


def test_unparseable_field_becomes_null_without_dropping_row(spark):
    raw_values = [4.5, "-1.5", 7, "1e1", "unrated", "3d", "NaN", True, [1], None]
    body = [{"team": str(i), "rating": value} for i, value in enumerate(raw_values)]
    ratings_df = feeds.RATINGS.read(
        make_df(spark, "rating_payloads", [make_response(1, body)])
    )
    parsed_values = [row["rating"] for row in records(ratings_df.orderBy("school"))]
    assert parsed_values == [4.5, -1.5, 7.0, 10.0, *[None] * 6]


def test_field_profile_counts_duplicate_json_key_once(spark):
    raw_df = make_df(
        spark, "rating_payloads", [make_response(1, '[{"a": 1, "a": "x"}, {}]')]
    )
    profile_df = undeclared.profile_fields(
        payloads.explode_entries(undeclared.screen(raw_df)), "season"
    )
    (counts,) = profile_df.select(
        "entries", "present", "text_values", "number_values"
    ).collect()
    assert counts == (2, 1, 1, 0)


def test_schema_inference_keeps_every_field_with_narrowest_type(spark, tmp_path):
    responses = [
        make_response(
            1,
            [
                {
                    "year": 1,
                    "rating": 2,
                    "height": 74,
                    "Year": "x",
                    "season": 9,
                    "no": None,
                }
            ],
        ),
        make_response(
            2,
            [{"rating": 2.5, "height": "6-2", "a.b": {"c": [1]}, "fit": True}],
            season=2020,
        ),
        make_response(3, "<html>"),
    ]
    store = FeedStore(spark, str(tmp_path))
    table, columns = ingest_with_inferred_schema(
        "rating", make_df(spark, "rating_payloads", responses), store
    )
    assert {
        column.field_name: (column.column_name, column.data_type) for column in columns
    } == {
        "year": ("year", "bigint"),
        "Year": ("year_2", "string"),
        "rating": ("rating", "double"),
        "height": ("height", "string"),
        "season": ("entry_season", "bigint"),
        "no": ("no", "string"),
        "a.b": ("a_b", "string"),
        "fit": ("fit", "boolean"),
    }
    rows = index_by_key(table.read(), "season")
    assert [rows[2019][name] for name in ("year", "rating", "height", "a_b")] == [
        1,
        2,
        "74",
        None,
    ]
    assert [rows[2020][name] for name in ("year", "height", "a_b")] == [
        None,
        "6-2",
        '{"c":[1]}',
    ]
    assert set(index_by_key(store.quarantine("rating").read(), "payload_id")) == {3}
    report = index_by_key(
        undeclared.build_fill_report(table.read(), columns), "season", "field_name"
    )
    assert [report[season, "fit"]["filled"] for season in (2019, 2020)] == [0, 1]


def test_ingests_response_with_thousands_of_fields(spark, tmp_path):
    responses = [
        make_response(1, [{f"f{n}": n for n in range(2_001)}]),
        make_response(2, [{"f7": 70}]),
    ]
    raw_df = make_df(spark, "rating_payloads", responses)
    table, columns = ingest_with_inferred_schema(
        "rating", raw_df, FeedStore(spark, str(tmp_path))
    )
    assert len(columns) == 2_001
    assert sorted(table.read().select("f7", "f2000").collect()) == [
        (7, 2000),
        (70, None),
    ]
