"""Test suffix arrays against naive sorting, and substring deduplication against a reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pressbox.llm import suffix_dedup
from pressbox.llm.arrays import sizes_to_offsets
from pressbox.llm.suffix_array import suffix_arrays
from pressbox.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    documents,
    replace_words,
    prose,
    add_conflicting_columns,
)


def reference_suffix_dedup(rows: list[tuple], length: int) -> dict:
    """Map each document ID to its byte count, removed byte count, removed spans and kept bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = (len(data), sum(removed_mask), spans, kept_bytes)
    return results


def collect_by_doc_id(result_df) -> dict:
    return {
        row.doc_id: (
            row.n_bytes,
            row.n_removed,
            [*map(tuple, row.removed_spans)],
            row.kept_bytes,
        )
        for row in result_df.collect()
    }


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.binary() | st.text("ab\0", max_size=60).map(str.encode), max_size=6))
def test_suffix_arrays_match_sorted_suffixes(strings):
    data = b"".join(strings)
    offsets = sizes_to_offsets(list(map(len, strings)))
    expected = [
        start + pos
        for start, string in zip(offsets, strings)
        for pos in sorted(range(len(string)), key=lambda pos: string[pos:])
    ]
    assert suffix_arrays(np.frombuffer(data, np.uint8), offsets).tolist() == expected


@pytest.mark.parametrize(("length", "max_crowd"), [(1, 64), (9, 2), (14, 10_000)])
def test_matches_reference_on_random_repetitive_texts(spark, length, max_crowd):
    rng = random.Random(length)
    rows = [
        (n - 20, "".join(rng.choices("abé", [5, 5, 1], k=n * 3))) for n in range(60)
    ]
    result_df = remove_repeated_bytes(documents(spark, rows), length, max_crowd)
    assert collect_by_doc_id(result_df) == reference_suffix_dedup(rows, length)


def test_handles_duplicates_shared_passages_nulls_and_periodic_or_long_texts(spark):
    base_text = prose(1, 300)
    passage = prose(2, 60)
    long_text = prose(3, 330_000)
    letters = "".join(random.Random(4).choices("abcdefgh", k=300))
    rows = [
        (9, base_text),
        (4, base_text),
        (4, base_text),
        (2, replace_words(base_text, 50, 58, 200)),
        (None, base_text[:400]),
    ]
    rows += [
        (10, None),
        (11, ""),
        (12, "short"),
        (13, "short"),
        (14, "z" * 101),
        (15, "xy" * 900),
    ]
    rows += [(20, letters), (21, f"<{letters[:99]}>"), (22, f"[{letters[150:250]}]")]
    rows += [
        (23, letters[100:160]),
        (24, letters[160:220]),
        (30, f"{long_text} {long_text[5000:5300]}"),
    ]
    rows += [
        (100 + n, f"{prose(100 + n, 9)} {passage} {prose(900 + n, 9)}")
        for n in range(200)
    ]
    result_df = remove_repeated_bytes(add_conflicting_columns(documents(spark, rows)))
    actual = collect_by_doc_id(result_df)
    assert actual == reference_suffix_dedup(rows, 100)
    assert [actual[doc_id][1] for doc_id in (14, 21, 22, 23, 24)] == [100, 0, 100, 0, 0]
    assert result_df.count() == len(rows)
    assert_preserves_conflicting_columns(result_df, "n_removed")


def test_texts_with_same_id_keep_one_copy_of_shared_substring(spark):
    rows = [(1, "<0123456789>"), (1, "[0123456789]")]
    result_df = remove_repeated_bytes(documents(spark, rows), length=10)
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 10]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_chunks_sharing_only_a_short_substring_are_not_indexed(monkeypatch):
    texts = [
        f"{f'{n:02}' * 20}{'made up for a test ' * 2}{f'{n:02}' * 20}"
        for n in range(40)
    ]
    texts[1] = f"{texts[0][:-1]}!"
    constant_columns = {
        name: [1] * 40 for name in ("variant", "start", "minimiser", "occurrences")
    }
    chunks = pa.record_batch(
        {"doc_id": range(40), **constant_columns, "text": [*map(str.encode, texts)]}
    )
    indexed_sizes = []

    def spy_suffix_arrays(data, offsets):
        indexed_sizes.append(len(data))
        return suffix_arrays(data, offsets)

    monkeypatch.setattr(suffix_dedup, "suffix_arrays", spy_suffix_arrays)
    assert np.flatnonzero(
        suffix_dedup._mark_duplicate_windows(chunks, 100)
    ).tolist() == [*range(19, 37)]
    assert indexed_sizes == [2 * len(texts[0])]
