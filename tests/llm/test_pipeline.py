"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from pressbox.llm.queries import SHARD_FOLDER_SETTING
from pressbox.llm.scratch import keep
from tests.comparing import run_queries_concurrently
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    documents,
    replace_words,
    prose,
    add_conflicting_columns,
)

BENCHMARK_ITEM = prose(99, 20)
CLEAN_ROWS = [(n, prose(n, 100), "xx", "abc"[n % 3]) for n in range(30)]
DIRTY_ROWS = [
    (100, None, None, None),
    (101, "12 34 ---", "xx", "a"),
    (102, CLEAN_ROWS[0][1], "xx", "a"),
    (None, replace_words(CLEAN_ROWS[1][1], 50), None, "a"),
    CLEAN_ROWS[2],
    (104, f"{prose(104, 30_000)} {BENCHMARK_ITEM}", "xx", None),
]


def write_data_folder(spark, data_dir, rows) -> str:
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_selects_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_data_folder(spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, data_dir))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
        assert docs.dtypes == input_dtypes
        assert_preserves_conflicting_columns(docs)
    assert ids_by_stage["language_id"] == Counter([*range(30), 102, None, 2, 104])
    assert ids_by_stage["near_duplicates"] == Counter([*range(30), 104])
    assert ids_by_stage["decontamination"] == Counter(range(30))
    # Of 45 equal-length documents, the first source is capped at 20; the other 25 are split 2:1.
    assert Counter(n % 3 for n in ids_by_stage["source_mix"].elements()) == {
        0: 20,
        1: 17,
        2: 8,
    }

    index = corpus_pipeline.run(spark, data_dir).collect()
    assert {n for row in index for n in row.doc_ids} == set(ids_by_stage["source_mix"])


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    rows = [(1, None), (2, "", None, "a"), (None, "no id", None, "b")] + [
        (3, "twice", "xx")
    ] * 2
    data_dir = write_data_folder(
        spark, tmp_path, [*rows, (4, prose(4, 100_000), None, "d")]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stages = {
        name: lambda spark, data_dir, stage=stage: stage(spark, docs, data_dir)
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    futures = run_queries_concurrently(spark, stages, data_dir)
    outputs = {name: futures[name].result().to_pydict() for name in stages}
    input_ids = Counter([1, 2, 3, 3, None, 4])
    assert Counter(outputs["near_duplicates"]["doc_id"]) == Counter(set(input_ids))
    assert Counter(outputs["decontamination"]["doc_id"]) == input_ids
    assert (
        Counter({3: 4, None: 2, 4: 1})
        <= Counter(outputs["source_mix"]["doc_id"])
        <= input_ids + input_ids
    )
    assert {n for ids in outputs["training_shards"]["doc_ids"] for n in ids} == set(
        input_ids
    )


def test_fails_fast_on_missing_tokenizer_or_nonempty_output_dir(
    spark, tmp_path, setting, monkeypatch
):
    (tmp_path / "notes.txt").touch()
    setting(SHARD_FOLDER_SETTING, str(tmp_path))
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, "never read")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="Set TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "never read")
