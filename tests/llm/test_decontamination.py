"""Tests for benchmark decontamination. All questions and people are fictional."""

from __future__ import annotations

import random

import pytest

from pressbox.llm.decontamination import drop_benchmark_leaks, find_benchmark_leaks
from tests.builders import index_by_key
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    count_rows_by,
    documents,
    prose,
    add_conflicting_columns,
)

QUESTION_TEMPLATE = "{} walks {} {} to the mill while {} waits, so how far has {} gone?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Wren", "3", "miles", "Quinn", "Wren")
SHORT_BENCHMARK_ITEM = "which river runs past the old mill at night"


def make_benchmark_df(spark, *items: tuple):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_detects_leaks_with_consistent_substitutions(spark, setting, broadcast_rows):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    cases = [
        (BENCHMARK_ITEM, 4, 4, [1]),
        (BENCHMARK_ITEM.lower().replace(" ", "\n"), 4, 4, [1]),
        (BENCHMARK_ITEM.upper(), 4, 4, [1]),
        (QUESTION_TEMPLATE.format("Zoë", "1,250.5", "km", "Remy", "Zoë"), 4, 0, [1]),
        (
            QUESTION_TEMPLATE.format("Quinn", "seven", "yards", "Wren", "Quinn"),
            4,
            0,
            [1],
        ),
        (QUESTION_TEMPLATE.format("Zoë", "3", "miles", "Remy", "Remy"), 2, 0, [1]),
        (QUESTION_TEMPLATE.format("Zoë", "Remy", "miles", "4", "Zoë"), 0, 0, []),
        (BENCHMARK_ITEM.replace("mill", "shop"), 0, 0, []),
        (f"{SHORT_BENCHMARK_ITEM}? {BENCHMARK_ITEM}", 5, 5, [1, 2]),
        (SHORT_BENCHMARK_ITEM.removesuffix(" night"), 0, 0, []),
        ("true or false", 1, 1, [3]),
        (
            QUESTION_TEMPLATE.format(
                "Mary Ann", "3", "miles", "Quinn Lee", "Mary\nAnn"
            ),
            4,
            0,
            [1],
        ),
    ]
    rows = [
        (n, f"{prose(n, n + 20)} {case[0]} {prose(50, 9)}")
        for n, case in enumerate(cases)
    ]
    items = make_benchmark_df(
        spark,
        (1, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (2, SHORT_BENCHMARK_ITEM),
        (3, "true or false"),
    )
    leaks = find_benchmark_leaks(
        documents(spark, rows), items, broadcast_rows=broadcast_rows
    )
    leaks_by_id = index_by_key(leaks, "doc_id")
    for n, (_, *expected) in enumerate(cases):
        row = leaks_by_id[n]
        assert [
            row["leaked_windows"],
            row["verbatim_windows"],
            row["leaked_items"],
        ] == expected
        assert row["contaminated"] == bool(expected[0])


def test_merged_or_split_slots_do_not_match(spark):
    template = "{} gave the red ball to {} and then {} went back home"
    slot_values = [
        ("Ann", "Bo", "Ann"),
        ("Ann", "Bo", "Cy"),
        ("Ann", "Ann", "Ann"),
        ("Ann", "Bo", "Bo"),
    ]
    docs = documents(spark, enumerate(template.format(*names) for names in slot_values))
    clean_docs = drop_benchmark_leaks(
        docs, make_benchmark_df(spark, (1, template.format("Wren", "Quinn", "Wren")))
    )
    assert set(index_by_key(clean_docs, "doc_id")) == {1, 2, 3}


def test_numeric_sequences_only_match_verbatim(spark):
    rows = [(start, " ".join(map(str, range(start, start + 13)))) for start in (1, 50)]
    clean_docs = drop_benchmark_leaks(
        documents(spark, rows), make_benchmark_df(spark, rows[0])
    )
    assert set(index_by_key(clean_docs, "doc_id")) == {50}


def test_short_items_count_as_leaks_unless_below_min_tokens(spark):
    question = "What is the capital city of Australia?"
    items = make_benchmark_df(
        spark, (1, question), (2, "zugzwang"), (3, BENCHMARK_ITEM), (4, "?!")
    )
    docs = documents(
        spark, enumerate([question, f"{prose(1, 30)} zugzwang", prose(2, 30)])
    )
    leaks = find_benchmark_leaks(docs, items)
    assert set(count_rows_by(leaks, "doc_id", "matched_tokens")) == {
        (0, 7),
        (1, 1),
        (2, 0),
    }
    assert set(
        index_by_key(drop_benchmark_leaks(docs, items, min_tokens=2), "doc_id")
    ) == {1, 2}


def test_unchanged_units_count_toward_match(spark):
    template = "Convert {} {} to miles and {} kg to pounds"
    docs = documents(
        spark, enumerate([template.format(7, "km", 9), template.format(7, "cm", 9)])
    )
    clean_docs = drop_benchmark_leaks(
        docs, make_benchmark_df(spark, (1, template.format(5, "km", 3)))
    )
    assert set(index_by_key(clean_docs, "doc_id")) == {1}


def test_template_matching_agrees_with_brute_force(spark):
    values = {
        "number": ["1", "2.5", "ten"],
        "unit": ["km", "kg", "%"],
        "name": ["Ann", "Bo", "Cy"],
    }
    slot_types = {
        value: slot_type for slot_type, options in values.items() for value in options
    }
    rng, window_size = random.Random(1), 9

    def generate_tokens(count: int) -> list[str]:
        return rng.choices([*slot_types, *"wxyz" * 2], k=count)

    def substitute_slot_values(tokens: list[str]) -> list[str]:
        types = rng.sample(sorted(values), rng.randrange(4))
        substitutions = {
            a: b for k in types for a, b in zip(values[k], rng.choices(values[k], k=3))
        }
        return [substitutions.get(token, token) for token in tokens]

    def is_match(item_window: list[str], doc_window: list[str]) -> bool:
        pairs = set(zip(item_window, doc_window))
        changed = {slot_types.get(a, a) for a, b in pairs if a != b}
        return (
            all(slot_types.get(a, a) == slot_types.get(b, b) for a, b in pairs)
            and len(pairs) == len(set(item_window)) == len(set(doc_window))
            and 2 * sum(slot_types.get(token) in changed for token in item_window)
            < len(item_window)
        )

    def compute_leak_stats(tokens: list[str]) -> tuple[int, int]:
        matches = {
            (start, len(item_window))
            for item_window in item_windows
            for start in range(len(tokens) - len(item_window) + 1)
            if is_match(item_window, tokens[start : start + len(item_window)])
        }
        return len({start for start, _ in matches}), max(
            (length for _, length in matches), default=0
        )

    items = [generate_tokens(size) for size in (1, 2, 3, 4, 5, 7, 8, 9, 12, 20)]
    item_windows = [
        item[i : i + window_size]
        for item in items
        for i in range(max(len(item) - window_size, 0) + 1)
    ]
    texts = [
        generate_tokens(n % 7)
        + substitute_slot_values(items[n % 10])
        + generate_tokens(3)
        for n in range(300)
    ]
    docs = documents(spark, enumerate(map(", ".join, texts)))
    leaks = find_benchmark_leaks(
        docs, make_benchmark_df(spark, *enumerate(map("; ".join, items))), window_size
    )
    assert set(count_rows_by(leaks, "doc_id", "leaked_windows", "matched_tokens")) == {
        (n, *compute_leak_stats(tokens)) for n, tokens in enumerate(texts)
    }


def test_seed_matching_finds_windows_at_every_offset(spark):
    item = prose(1, 40).split()
    cases = [(offset, size) for offset in range(16) for size in (12, 13, 14, 30)]
    rows = [
        (
            n,
            f"{prose(2, offset)} {' '.join(item[offset % 5 :][:size])} {prose(3, offset % 3)}",
        )
        for n, (offset, size) in enumerate(cases)
    ]
    leaks = find_benchmark_leaks(
        documents(spark, rows), make_benchmark_df(spark, (1, " ".join(item)))
    )
    assert set(count_rows_by(leaks, "doc_id", "leaked_windows")) == {
        (n, size - 12) for n, (_, size) in enumerate(cases)
    }


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"{prose(1, 200_000)} {BENCHMARK_ITEM}"),
        (3, "1," * 50_000),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)])
    )
    items = add_conflicting_columns(
        make_benchmark_df(
            spark, (None, BENCHMARK_ITEM), (1, None), (2, ""), (3, prose(2, 50_000))
        )
    )
    leaks = find_benchmark_leaks(docs, items)
    assert count_rows_by(leaks.filter("contaminated"), "doc_id", "leaked_windows") == {
        (3, 4): 1,
        (None, 4): 2,
    }
    assert leaks.count() == 6
    assert_preserves_conflicting_columns(leaks, "contaminated")


def test_handles_empty_inputs(spark):
    assert (
        find_benchmark_leaks(
            documents(spark, []), make_benchmark_df(spark, (1, BENCHMARK_ITEM))
        ).collect()
        == []
    )
    assert (
        drop_benchmark_leaks(
            documents(spark, [(1, BENCHMARK_ITEM)]), make_benchmark_df(spark)
        ).count()
        == 1
    )
