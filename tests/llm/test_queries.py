"""Tests for the built-in corpus queries on the sample data."""

from __future__ import annotations

import html
import re
import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from pressbox.llm import queries
from pressbox.llm.sql import get_query_sql
from pressbox.llm.tokenizer import load_tokenizer
from tests.builders import to_multiset, index_by_key, records
from tests.llm.test_suffix_dedup import reference_suffix_dedup


@pytest.fixture(scope="module")
def docs(larger_data):
    rows = pq.read_table(f"{larger_data}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize(
    "name", ["exact_dedup", "substring_dedup", "jaccard_join", "phrase_collocations"]
)
def test_query_matches_reference_sql(spark, larger_data, name):
    connection = duckdb.connect()
    connection.read_parquet(f"{larger_data}/documents.parquet").to_view("documents")
    expected = connection.sql(get_query_sql(name)).to_arrow_table()
    result = getattr(queries, name)(spark, larger_data).toArrow()
    assert result.schema.types == expected.schema.types
    assert to_multiset(result.to_pylist()) == to_multiset(expected.to_pylist())


def test_suffix_dedup_matches_brute_force_reference(spark, larger_data, docs):
    expected = reference_suffix_dedup(
        [(doc_id, row["text"]) for doc_id, row in docs.items()], 100
    )
    assert set(map(tuple, queries.suffix_dedup(spark, larger_data).collect())) == {
        (doc_id, size, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, (size, n_removed, spans, kept_bytes) in expected.items()
    }


def test_language_id_is_accurate_on_held_out_documents(spark, larger_data, docs):
    predictions = index_by_key(queries.language_id(spark, larger_data), "doc_id")
    held_out = {doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2}
    assert {doc_id for doc_id in docs if predictions[doc_id]["held_out"]} == held_out
    assert sum(
        predictions[doc_id]["lang_pred"] == docs[doc_id]["lang"] for doc_id in held_out
    ) >= 0.97 * len(held_out)


def test_decontamination_flags_only_documents_with_benchmark_overlap(
    spark, larger_data, docs
):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = pq.read_table(f"{larger_data}/benchmark.parquet")["text"].to_pylist()
    tokenized_items = [normalize_text(item).split() for item in items]
    ngrams = {
        " ".join(item[start : start + 13])
        for item in tokenized_items
        for start in range(len(item) - 12)
    }
    texts = {doc_id: normalize_text(row["text"]) for doc_id, row in docs.items()}
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if any(ngram in text for ngram in ngrams)
    }
    contaminated_df = queries.decontamination(spark, larger_data).where("contaminated")
    assert expected and set(index_by_key(contaminated_df, "doc_id")) == expected


def test_detected_licenses_match_document_notices(spark, larger_data, docs):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "MIT License",
    }
    actual = index_by_key(
        queries.license_scan(spark, larger_data).where("license IS NOT NULL"), "doc_id"
    )
    assert (
        {doc_id: set(row["licenses"]) for doc_id, row in actual.items()}
        == {
            doc_id: {name for name, phrase in notices.items() if phrase in row["text"]}
            for doc_id, row in docs.items()
            if re.search("License|rights reserved", row["text"])
        }
        != {}
    )


def test_source_mix_meets_targets_within_tolerance(spark, larger_data, docs):
    mix = queries.source_mix(spark, larger_data).toPandas()
    source_stats = mix.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sorted(mix.doc_id) == sorted(docs)
    assert source_stats.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (mix.taken <= 2 * mix["size"]).all()


def test_shard_token_count_matches_corpus(spark, larger_data, docs):
    encode = load_tokenizer().encode_ordinary
    index = records(queries.training_shards(spark, larger_data))
    assert sum(row["n_tokens"] for row in index) == sum(
        len(encode(row["text"])) + 1 for row in docs.values()
    )


def test_html_extraction_returns_article_text(spark, larger_data):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = pq.read_table(f"{larger_data}/pages.parquet").to_pylist()
    actual = index_by_key(queries.html_extraction(spark, larger_data), "page_id")
    assert {page_id: row["text"] for page_id, row in actual.items()} == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }
