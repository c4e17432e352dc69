"""Tests for exact deduplication against an in-memory reference that groups by full text."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

from pressbox.llm.exact_dedup import mark_exact_duplicates
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    count_rows_by,
    documents,
    prose,
    add_conflicting_columns,
)

COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    max_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    return Counter(
        (
            doc_id,
            text,
            max_ids[text or ""],
            len(groups[text or ""]),
            doc_id == max_ids[text or ""],
        )
        for doc_id, text in rows
    )


def test_distinct_short_texts_do_not_collide(spark):
    texts = [
        "".join(letters) for size in range(8) for letters in product("aé", repeat=size)
    ]
    rows = list(enumerate([*texts, *texts[::3], "a\0", "a ", "A", "é"]))
    marked = mark_exact_duplicates(documents(spark, rows), block_bytes=3)
    assert count_rows_by(marked, *COLUMNS) == reference_exact_dedup(rows)


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = prose(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (None, ""),
        (None, "no id"),
        (None, "no id"),
        (3, "x"),
        (3, "x"),
    ]
    rows += [
        (3, "y"),
        (-4, "y"),
        (5, long_text),
        (6, long_text),
        (6, long_text),
        (7, f"{long_text}."),
        (8, f".{long_text}"),
    ]
    rows += [(100 + n, "a third of all rows") for n in range(500)]
    marked = mark_exact_duplicates(
        add_conflicting_columns(documents(spark, rows)), block_bytes=50_000
    )
    assert count_rows_by(marked, *COLUMNS) == reference_exact_dedup(rows)
    assert_preserves_conflicting_columns(marked, "kept")


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
