"""Tests that corpus operators return the same rows after recovering from shuffle output loss."""

from __future__ import annotations

import corpus_pipeline
from pressbox.llm import queries
from pressbox.llm.preference import format_turns
from tests.losses import assert_recovers_from_shuffle_loss


def manifest_audit(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir)
    return queries.manifest_audit(docs, docs)


def preference_pairs(spark, data_dir):
    # Build synthetic preference pairs from consecutive conversations.
    pair_exprs = (
        "conv_id DIV 2 AS pair_id",
        "if(conv_id % 2 = 0, 'chosen', 'rejected') AS side",
    )
    turns = queries.read_corpus_table(spark, data_dir, "conversations")
    return format_turns(turns.selectExpr("*", *pair_exprs))


SHUFFLE_QUERIES = (
    corpus_pipeline.run,
    preference_pairs,
    manifest_audit,
    queries.phrase_collocations,
    queries.jaccard_join,
    queries.exact_dedup,
    queries.suffix_dedup,
    queries.substring_dedup,
    queries.source_mix,
    queries.training_shards,
    queries.decontamination,
    queries.language_id,
)


def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_data):
    assert_recovers_from_shuffle_loss(
        spark, {query.__name__: query for query in SHUFFLE_QUERIES}, sample_data
    )
