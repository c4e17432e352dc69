"""Test CSV reading and writing. All files, including deliberately malformed ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from pressbox.schemas import INT, ROSTERS, STAT_LINES, TEXT, schema
from pressbox.sources import csv_records
from pressbox.sources.csv_files import (
    MissingColumnError,
    read_csv,
    read_csv_by_header,
    write_csv,
    write_plain_csv,
)
from tests.builders import to_multiset, make_df, index_by_key, make_stat_line

TRICKY_CHARACTERS = '",\\\n\r \t#aé\x00\x01\ufeff'


def generate_messy_csv(rng: random.Random, headers: list[str]) -> str:
    """Generate CSV text with mixed line endings, blank lines, stray quotes and multiline fields."""

    def quote(text: str) -> str:
        return '"' + text.replace('"', '""') + '"'

    def generate_field() -> str:
        quoted_value = quote(
            "".join(rng.choices('",\n\rq', k=rng.choice([0, 1, 2, 3, 60])))
        )
        return rng.choice(
            ["", "q", "6'2\"", ' "a', quoted_value, quoted_value, quoted_value + 'x"']
        )

    rows = [
        "",
        map(quote, headers),
        *([generate_field() for _ in headers] for _ in range(25)),
    ]
    line_endings = rng.choices(["\n", "\r\n", "\r", "\n\r\n"], k=len(rows) - 1) + [
        rng.choice(["", "\r"])
    ]
    return "".join(",".join(row) + ending for row, ending in zip(rows, line_endings))[
        rng.randrange(2) :
    ]


def test_special_characters_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in range(4)
        for chars in product(TRICKY_CHARACTERS, repeat=n)
    ]
    csv_schema = schema(first=TEXT, place=INT, last=TEXT)
    rows = [
        (text, index, text)
        for index, text in enumerate([*texts, None, "null", "007", "NaN"])
    ]
    write_csv(spark.createDataFrame(rows, csv_schema), str(tmp_path))
    assert set(map(tuple, read_csv(spark, str(tmp_path), csv_schema).collect())) == set(
        rows
    )


@pytest.mark.parametrize("split_bytes", ["128m", "100"])
def test_matches_python_csv_reader_at_any_split_size(
    spark, tmp_path, setting, split_bytes
):
    rng = random.Random(1)
    headers = ["a", "two\r\nlines", 'c,"d"']
    expected = Counter()
    texts = [generate_messy_csv(rng, rng.sample(headers, 3)) for _ in range(4)]
    for index, text in enumerate([*texts, 'a,z\n1,2\r\n"q",4\r5,6', "", "\n"]):
        encoding = "utf-8-sig" if index % 2 else "utf-8"
        (tmp_path / f"{index}.csv").write_bytes(text.encode(encoding))
        rows = csv.DictReader(io.StringIO(text.lstrip("\r\n"), newline=""))
        expected.update(
            tuple(row.get(header) or None for header in headers) for row in rows
        )
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    result_df = read_csv_by_header(
        spark, str(tmp_path), schema(**dict.fromkeys(headers, TEXT))
    )
    assert Counter(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("split_bytes", ["128m", "4"])
def test_reads_mixed_line_endings_at_any_split_size(
    spark, tmp_path, setting, split_bytes
):
    (tmp_path / "a.csv").write_bytes(b'n,text\n1,q\r\n2,"q"\r\n3,q\r4,q\n')
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"n,text\r\n5,q\n6,q"))
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    rows = read_csv(spark, str(tmp_path), schema(n=INT, text=TEXT)).collect()
    assert sorted(rows) == [(n, "q") for n in range(1, 7)]


@pytest.mark.parametrize("line_breaks", [False, True])
def test_large_file_is_read_in_multiple_splits(
    spark, tmp_path, setting, monkeypatch, line_breaks
):
    alphabet = set(TRICKY_CHARACTERS) - set("" if line_breaks else "\r\n")
    texts = [
        "".join(chars)
        for n in range(4)
        for chars in product(sorted(alphabet), repeat=n)
    ]
    csv_schema = schema(first=TEXT, place=INT, last=TEXT)
    path = str(tmp_path / "all.csv")
    rows = [
        (text, index, text) for index, text in enumerate([*texts, None, '",' * 20_000])
    ]
    write_plain_csv(spark.createDataFrame(rows, csv_schema), path)
    original_scan = csv_records._lines
    scanned_dfs = []

    def spy_scan(*args):
        scanned_dfs.append(original_scan(*args))
        return scanned_dfs[-1]

    monkeypatch.setattr(csv_records, "_lines", spy_scan)
    setting("spark.sql.files.maxPartitionBytes", "8k")
    assert (
        list(map(tuple, read_csv(spark, path, csv_schema).orderBy("place").collect()))
        == rows
    )
    assert all(
        lines_df.select("split").distinct().count() > 2 for lines_df in scanned_dfs
    )


def test_reads_multiline_field_after_stray_quote(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "16")
    (tmp_path / "a.csv").write_text('height,note\n6\'2","tall\nand fast"\n')
    result_df = read_csv(spark, str(tmp_path), schema(height=TEXT, note=TEXT))
    assert result_df.collect() == [("6'2\"", "tall\nand fast")]


def test_empty_string_can_be_read_as_null(spark, tmp_path):
    write_csv(
        make_df(spark, "stat_lines", [make_stat_line(player_name="")]),
        str(tmp_path),
        "season",
    )
    result_df = read_csv(spark, str(tmp_path), STAT_LINES, "season", empty_as_null=True)
    assert to_multiset(result_df) == to_multiset([make_stat_line(player_name=None)])


def test_missing_column_raises(spark, tmp_path):
    (tmp_path / "other.csv").write_text("b,c\n1,2\n")
    with pytest.raises(MissingColumnError, match="lacks the columns a"):
        read_csv(spark, str(tmp_path), schema(a=INT, b=INT))


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        ("1", "not fit the header"),
        ("1,2,3", "not fit the header"),
        ('1,"2\n3,4', "never closed"),
    ],
)
def test_malformed_record_raises(spark, tmp_path, row, complaint):
    (tmp_path / "broken.csv").write_text(f"a,b\n{row}\n")
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), schema(a=INT, b=INT)).collect()


def test_aligns_columns_by_header_per_file(spark, tmp_path):
    folder = tmp_path / "odd [name] 100% + more"
    folder.mkdir()
    (folder / "a.csv").write_text(
        'player_id,school,home_city\n1,"North,\nUpper", Ash\n'
    )
    (folder / "b.csv").write_bytes(
        b"\xef\xbb\xbfschool,hobby,player_id\r\nSouth,chess,2\r\n"
    )
    (folder / "header only.csv").write_text("player_id\n")
    rows = index_by_key(read_csv_by_header(spark, str(tmp_path), ROSTERS), "player_id")
    assert {key: (row["school"], row["home_city"]) for key, row in rows.items()} == {
        1: ("North,\nUpper", " Ash"),
        2: ("South", None),
    }


def test_resolves_headers_across_batches_and_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "64k")
    (tmp_path / "a.csv").write_text("player_id,jersey\n" + "1,2\n" * 50_000)
    (tmp_path / "b.csv").write_text("jersey,player_id\n" + "2,1\n" * 50_000)
    result_df = read_csv_by_header(spark, str(tmp_path), ROSTERS)
    assert result_df.groupBy("player_id", "jersey").count().collect() == [
        (1, 2, 100_000)
    ]
    assert result_df.select(F.spark_partition_id()).distinct().count() > 2
