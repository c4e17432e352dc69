"""Tests for word-level substring deduplication against a brute-force n-gram count."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pressbox.llm.frames import WORD_PATTERN
from pressbox.llm.scratch import workspace
from pressbox.llm.substring_dedup import remove_repeated_words
from pressbox.llm.super_kmers import WORD_CODEC, partition
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    count_rows_by,
    documents,
    replace_words,
    prose,
    add_conflicting_columns,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_substring_dedup(rows: list[tuple], window: int) -> Counter:
    words_per_doc = [re.findall(WORD_PATTERN, text or "") for _, text in rows]
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(window))))
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    results = Counter()
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), kept_text] += 1
    return results


@pytest.mark.parametrize(("window", "max_crowd"), [(1, 1024), (9, 2), (12, 10_000)])
def test_matches_reference_on_random_repetitive_texts(spark, window, max_crowd):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["a", "aa", str(n)], [9, 9, 1], k=n)))
        for n in range(80)
    ]
    result = remove_repeated_words(documents(spark, rows), window, max_crowd)
    assert count_rows_by(result, *COLUMNS) == reference_substring_dedup(rows, window)


def test_handles_shared_passages_whitespace_nulls_duplicates_and_long_texts(spark):
    base = prose(1, 300)
    at_threshold = prose(2, 35)
    below_threshold = prose(3, 34)
    long_text = prose(4, 70_000)
    rows = [
        (1, base),
        (2, replace_words(base, 100, 120)),
        (None, base[:900]),
        (3, None),
        (4, " \t\n"),
    ]
    rows += [
        (5, f"x {at_threshold} y"),
        (6, at_threshold.replace(" ", "\r\n\x0b\x0c\t ")),
        (7, at_threshold.upper()),
    ]
    rows += [
        (8, at_threshold.replace(" ", "\xa0", 1)),
        (9, below_threshold),
        (10, below_threshold),
        (11, "la " * 36),
    ]
    rows += [(12, prose(5, 40))] * 2 + [
        (12, prose(6, 40)),
        (13, f"{long_text} {long_text[1000:1400]}"),
    ]
    result = remove_repeated_words(add_conflicting_columns(documents(spark, rows)))
    assert count_rows_by(result, *COLUMNS) == reference_substring_dedup(rows, 35)
    assert_preserves_conflicting_columns(result, "n_removed")


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    rows = [
        (n, f"{prose(n, 40)} {prose(-1, 50)} {prose(1000 + n, 40)}")
        for n in range(2, 300)
    ]
    with workspace(spark) as save:
        super_kmers_df = partition(
            documents(spark, rows), WORD_CODEC, 35, 8, save
        ).pieces
        assert max(count_rows_by(super_kmers_df, "minimiser").values()) <= 8


def test_handles_empty_input(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []
