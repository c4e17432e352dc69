"""Tests for source mixing against hand-computed targets and a sort-by-hash reference."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pressbox.llm.mixing import MixConfig, mix_sources, sample_mix
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    count_rows_by,
    documents,
    add_conflicting_columns,
)

MIX_CONFIG = MixConfig(weights=(5, 2, 1), shares=(1.5,), max_epochs=2)


def make_corpus_rows(words_by_source: dict) -> list[tuple]:
    rng, rows = random.Random(1), []
    for source, remaining_words in words_by_source.items():
        while remaining_words:
            size = min(remaining_words, rng.randint(1, 9))
            rows.append((len(rows), "w " * size, None, source))
            remaining_words -= size
    return rows


def test_redistributes_capped_source_shortfall_by_weight(spark):
    # In code point order, sources get weights 5, 2, 1 and 5. "B" is capped at 200 of 15,000 words.
    rows = make_corpus_rows({"a": 2100, None: 5000, "é": 2800, "B": 100})
    mix = mix_sources(documents(spark, rows), MIX_CONFIG)
    totals = mix.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("copies")
    )
    stats_by_source = {source: stats for source, *stats in totals.collect()}
    targets = {"B": 200, "a": 3700, "é": 1850, None: 9250}
    assert {source: row[1] for source, row in stats_by_source.items()} == pytest.approx(
        targets
    )
    for _, target, sampled_words, max_copies in stats_by_source.values():
        assert abs(sampled_words - target) <= 4.5 and max_copies <= 2
    assert stats_by_source[None][0] == 5000


def test_redistribution_can_cap_a_second_source(spark):
    # Of the 3,000-word budget, "b" is allocated 750 initially, but 933 once "a" is capped at 200.
    rows = make_corpus_rows({"a": 100, "b": 400, "c": 1500})
    actual = count_rows_by(
        mix_sources(documents(spark, rows), MIX_CONFIG), "source", "target"
    )
    assert dict(actual.keys()) == {"a": 200, "b": 800, "c": 2000}


def test_thresholds_match_hash_sort_and_samples_are_nested(spark):
    rows = make_corpus_rows({"hot": 6000, "cold": 900, "unwanted": 100})
    config = MixConfig(
        {"hot": 3, "cold": 1}, shares=(0.1, 0.35, 0.9), max_epochs=3, seed=4, buckets=8
    )
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(4), "doc_id", F.xxhash64("text")), 2
    )
    mix = mix_sources(documents(spark, rows), config).orderBy(sampling_hash).toPandas()
    for _, group in mix.groupby(["source", "share"]):
        epochs, remainder = divmod(group.target.iloc[0], group.source_size.iloc[0])
        midpoints = group["size"].cumsum() - group["size"] / 2
        assert group.copies.tolist() == (epochs + (midpoints <= remainder)).tolist()
    by_share = mix.pivot(index="doc_id", columns="share", values="copies")
    assert (by_share.diff(axis=1).fillna(0) >= 0).all(axis=None)
    assert mix[mix.source == "unwanted"].taken.sum() == 0


def test_sample_matches_planned_copies_regardless_of_order_and_partitioning(spark):
    rows = make_corpus_rows({"a": 500, "b": 500, "c": 2000})
    plan = mix_sources(
        documents(spark, rows, 1), replace(MIX_CONFIG, shares=(0.8,))
    ).collect()
    docs = add_conflicting_columns(documents(spark, rows[::-1], 7))
    sampled_df = sample_mix(docs, replace(MIX_CONFIG, shares=(0.8,), buckets=16))
    assert count_rows_by(sampled_df, "doc_id") == Counter(
        {(row.doc_id,): row.copies for row in plan}
    )
    assert {row.copies for row in plan} == {0, 1, 2}
    assert sampled_df.columns == docs.columns
    assert_preserves_conflicting_columns(sampled_df)


def test_handles_nulls_duplicates_long_text_and_budget_exceeding_all_caps(spark):
    rows = [
        (1, None, None, "blank"),
        (2, " \n", None, "blank"),
        (None, "a\tb\xa0c", None, "x"),
    ]
    rows += [(3, "a b c", None, "x")] * 2 + [
        (3, "a b c", None, None),
        (4, "w " * 300_000),
    ]
    mix = mix_sources(
        add_conflicting_columns(documents(spark, rows)),
        replace(MIX_CONFIG, shares=(9,)),
    )
    assert count_rows_by(mix, "doc_id", "size", "source_size", "target", "taken") == {
        (1, 0, 0, 0, 0): 1,
        (2, 0, 0, 0, 0): 1,
        (None, 2, 8, 16, 4): 1,
        (3, 3, 8, 16, 6): 2,
        (3, 3, 300_003, 600_006, 6): 1,
        (4, 300_000, 300_003, 600_006, 600_000): 1,
    }
    assert_preserves_conflicting_columns(mix, "size", "copies", "taken")


def test_duplicate_rows_at_threshold_are_sampled_together(spark):
    mix = mix_sources(
        documents(spark, [(1, "a b")] * 10), MixConfig((1,), shares=(0.6,))
    )
    assert count_rows_by(mix, "copies") == {(1,): 10}


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), MIX_CONFIG).collect() == []
