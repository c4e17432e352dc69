"""Tests for the operators on long, repetitive texts that stress regexes and skew buckets."""

from __future__ import annotations

import pytest

from pressbox.llm import queries
from pressbox.llm.tokenizer import load_tokenizer, encode_text
from tests.comparing import run_queries_concurrently
from tests.llm.corpus import documents

TEXT_LENGTH = 1_500_000
TEXTS = [
    " " * TEXT_LENGTH,
    "\n" * TEXT_LENGTH + "All rights reserved.",
    "a" * TEXT_LENGTH,
    "b " * (TEXT_LENGTH // 2),
]

EXPECTED = {
    "language_id": ("lang_pred", ["und", "xx", "xx", "xx"]),
    "suffix_dedup": (
        "n_removed",
        [TEXT_LENGTH - 1, TEXT_LENGTH - 1, TEXT_LENGTH - 1, TEXT_LENGTH - 2],
    ),
    "substring_dedup": ("n_removed", [0, 0, 0, TEXT_LENGTH // 2]),
    "jaccard_join": ("n_shingles", [0, 1, 1, 1]),
    "license_scan": ("dice", [0, 1, 0, 0]),
    "source_mix": ("size", [0, 3, 1, TEXT_LENGTH // 2]),
    "decontamination": ("leaked_windows", [0, 0, 0, TEXT_LENGTH // 2 - 12]),
    "exact_dedup": ("group_size", [1, 1, 1, 1]),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, selected_names):
    data_dir = tmp_path_factory.mktemp("monotonous")
    docs = documents(spark, [(n, text, "xx") for n, text in enumerate(TEXTS)])
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame([(1, "b " * 20)], "item_id long, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return run_queries_concurrently(
        spark, {name: getattr(queries, name) for name in selected_names}, str(data_dir)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_handles_repetitive_texts(name, results):
    column, expected = EXPECTED[name]
    assert results[name].result().sort_by("doc_id")[column].to_pylist() == expected


def test_tokenizer_round_trips_repetitive_texts():
    tokenizer = load_tokenizer()
    assert [
        tokenizer.decode(encode_text(tokenizer, text).tolist()) for text in TEXTS
    ] == TEXTS
