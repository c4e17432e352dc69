"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from pressbox.llm import jaccard
from pressbox.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    count_rows_by,
    documents,
    replace_words,
    prose,
    add_conflicting_columns,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def build_shingle_sets(rows: list[tuple], width: int) -> list[set]:
    texts = [(text or "").encode().lower().split() for _, text in rows]
    return [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in texts
    ]


def reference_jaccard_components(
    rows: list[tuple], width: int, threshold_pct: int
) -> Counter:
    sets = build_shingle_sets(rows, width)
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_min_doc_id(label: int) -> int | None:
        ids = {
            doc_id for (doc_id, _), doc_label in zip(rows, labels) if doc_label == label
        }
        return min(ids - {None}, default=None)

    return Counter(
        zip([doc_id for doc_id, _ in rows], map(len, sets), map(get_min_doc_id, labels))
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts by lightly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        prose(seed + n, size).split() for n, size in enumerate([6, 25, 60, 60, 90])
    ]
    for n in range(250):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = [f"w{n % 40}"] * rng.randrange(1, 3)
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "percent", "fragment_bits"), [(4, 85, 3), (5, 80, 5), (1, 50, 0)]
)
def test_clusters_match_reference_near_threshold(spark, width, percent, fragment_bits):
    rows = generate_near_duplicates(percent)
    clustered = cluster_near_duplicates(
        documents(spark, rows), width, percent / 100, fragment_bits
    )
    assert count_rows_by(clustered, *COLUMNS) == reference_jaccard_components(
        rows, width, percent
    )


def test_clusters_match_reference_with_few_pivots_and_small_slices(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_PIVOT_GROWTH", 4)
    monkeypatch.setattr(jaccard, "_SLICE_SETS", 3)
    rows = generate_near_duplicates(1)
    clustered = cluster_near_duplicates(documents(spark, rows), 4, 0.85)
    assert count_rows_by(clustered, *COLUMNS) == reference_jaccard_components(
        rows, 4, 85
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(generate_near_duplicates(2))
    min_ids = {}
    expected = Counter()
    for (doc_id, _), shingles in zip(rows, map(frozenset, build_shingle_sets(rows, 5))):
        if min_ids.setdefault(shingles, doc_id) != doc_id:
            expected[min_ids[shingles], doc_id, 1] += 1
    for left, right in combinations(min_ids, 2):
        if 5 * len(left & right) >= 4 * len(left | right):
            expected[
                min_ids[left], min_ids[right], len(left & right) / len(left | right)
            ] += 1
    expected[rows[0][0], 5000, 1] += 1
    pairs = find_similar_pairs(
        documents(spark, [*rows, rows[1], (5000, rows[0][1]), (5001, None)])
    )
    assert count_rows_by(pairs, "doc_id", "other_id", "jaccard") == expected


def test_handles_threshold_boundary_short_texts_nulls_and_duplicates(spark):
    words = prose(1, 23).split()
    long_text = prose(2, 50_000)
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    rows += [
        (4, None),
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "Two Words"),
        (9, "two\twords"),
    ]
    rows += [(10, "two words more"), (11, "É"), (12, "é"), (None, "é"), (None, "alone")]
    rows += [
        (13, long_text),
        (13, long_text),
        (13, "other"),
        (-14, replace_words(long_text, 7, 40_000)),
    ]
    clustered = cluster_near_duplicates(
        add_conflicting_columns(documents(spark, rows)), 4, 0.85
    )
    actual = count_rows_by(clustered, *COLUMNS)
    assert actual == reference_jaccard_components(rows, 4, 85)
    assert {(2, 17, 1), (3, 16, 3), (5, 0, 5), (9, 1, 8), (None, 1, 12)} <= set(actual)
    assert_preserves_conflicting_columns(clustered, "component_id")


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verify

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    rows = [(n, f"{replace_words(prose(1, 200), n % 200)} {n}") for n in range(1500)]
    assert count_rows_by(
        cluster_near_duplicates(documents(spark, rows)), "component_id"
    ) == {(0,): 1500}
    assert sum(candidate_counts) < 10 * len(rows)


def test_templated_texts_yield_few_candidate_pairs_each_verified_once(
    spark, monkeypatch
):
    candidate_pairs = []
    original_verify = jaccard._verify
    rng = random.Random(1)

    def verify_spy(candidates, *args):
        candidate_pairs.extend(candidates.select("one", "other").collect())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    slots = ([i for i in range(5, 300, 10) if rng.random() < 0.5] for _ in range(400))
    rows = [
        (n, replace_words(prose(1, 300), *positions))
        for n, positions in enumerate(slots)
    ]
    clustered = cluster_near_duplicates(documents(spark, rows), 4, 0.85)
    assert count_rows_by(clustered, *COLUMNS) == reference_jaccard_components(
        rows, 4, 85
    )
    assert 0 < len(set(candidate_pairs)) == len(candidate_pairs) < len(rows)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    base = prose(1, 200)
    rows = [
        (2, base),
        (2, base),
        (3, replace_words(base, 9)),
        (None, base),
        (4, None),
        (5, prose(2, 200)),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert count_rows_by(deduplicated, "doc_id", "text") == Counter(
        [rows[0], *rows[-2:]]
    )
    assert deduplicated.columns == docs.columns
    assert_preserves_conflicting_columns(deduplicated)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
