"""Convert raw documents into token shards in training order.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of name. Every stage accepts an empty table,
and texts of any length are evaluated in full, without truncation. See the individual operators for
how nulls, ties and duplicate rows are handled.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from pressbox.llm.decontamination import drop_benchmark_leaks
from pressbox.llm.jaccard import drop_near_duplicates
from pressbox.llm.language_id import filter_by_language_score, train_language_model
from pressbox.llm.mixing import sample_mix
from pressbox.llm.queries import (
    PRODUCTION_MIX,
    SHARD_FOLDER_SETTING,
    read_corpus_table,
    resolve_shard_folder,
)
from pressbox.llm.scratch import keep, workspace
from pressbox.llm.shards import validate_output_folder, write_shards
from pressbox.llm.tokenizer import load_tokenizer
from pressbox.session import get_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or in which no labelled language has a majority."""
    return filter_by_language_score(docs, train_language_model(docs), min_score=0.5)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the first per group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table, even with changed values."""
    return drop_benchmark_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the production mix."""
    return sample_mix(docs, PRODUCTION_MIX)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shards to ``spark.pressbox.shards.dir`` or the shared folder, and return the index."""
    return write_shards(docs, resolve_shard_folder(spark), load_tokenizer())


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("training_shards", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each.

    The tokenizer and output folder required by the last stage are validated up front.
    """
    load_tokenizer()
    validate_output_folder(spark, resolve_shard_folder(spark))
    docs = read_corpus_table(spark, sf_dir)
    with ExitStack() as temp_tables:
        for _, stage in STAGES:
            # Delete each stage's input table as soon as its output is written.
            with temp_tables.pop_all():
                docs = temp_tables.enter_context(workspace(spark))(
                    stage(spark, docs, sf_dir)
                )
        return keep(docs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="folder for the shards: new, or left unfinished")
    options = parser.parse_args()
    index = run(get_session({SHARD_FOLDER_SETTING: options.shards}), options.data)
    print(f"Wrote {index.count()} sequences to {options.shards}")
