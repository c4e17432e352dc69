"""Corpus queries that run each operator with production parameters on tables in a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.llm.collocations import mine_collocations
from pressbox.llm.decontamination import find_benchmark_leaks
from pressbox.llm.exact_dedup import mark_exact_duplicates
from pressbox.llm.frames import text_bytes
from pressbox.llm.jaccard import cluster_near_duplicates
from pressbox.llm.language_id import identify_languages, train_language_model
from pressbox.llm.licenses import scan_licenses
from pressbox.llm.main_text import extract_main_text
from pressbox.llm.merkle import build_manifest, proof_digest
from pressbox.llm.mixing import MixConfig, mix_sources
from pressbox.llm.shards import write_shards
from pressbox.llm.substring_dedup import remove_repeated_words
from pressbox.llm.suffix_dedup import remove_repeated_bytes
from pressbox.llm.tokenizer import load_tokenizer
from pressbox.session import get_shared_folder

SHARD_FOLDER_SETTING = "spark.pressbox.shards.dir"

# Source weights cycle through 5, 2, 1. The budget is 150% of all words, at most 2 epochs per source.
PRODUCTION_MIX = MixConfig(weights=(5, 2, 1), shares=(1.5,), max_epochs=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_shard_folder(spark: SparkSession) -> str:
    """Return the folder set by ``SHARD_FOLDER_SETTING``, or a new path under the shared folder.

    Unlike scratch tables, this folder persists after the application exits.
    """
    configured_folder = spark.conf.get(SHARD_FOLDER_SETTING, None)
    return (
        configured_folder
        or f"{get_shared_folder(spark)}/training-shards-{uuid.uuid4().hex}"
    )


def id_checksum() -> Column:
    """Return the CRC-32 of the decimal string of ``doc_id``, for deterministic sampling."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    held_out = id_checksum() % 4 == 2
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and summarize each document."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word sequences that occur more than once and summarize each document."""
    return remove_repeated_words(read_corpus_table(spark, data_dir), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled sequences of 2,048 token ids, and return their index."""
    docs = read_corpus_table(spark, data_dir)
    return write_shards(docs, resolve_shard_folder(spark), load_tokenizer())


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 over four-word shingles."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in each document."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.select(
        "doc_id", "license", "dice", F.col("licenses.license").alias("licenses")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different values."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    leaks = find_benchmark_leaks(read_corpus_table(spark, data_dir), benchmark)
    count_columns = ("leaked_windows", "verbatim_windows", "matched_tokens")
    return leaks.select("doc_id", "contaminated", *count_columns, "leaked_items")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document."""
    mix = mix_sources(read_corpus_table(spark, data_dir), PRODUCTION_MIX)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by identical text and mark the largest id in each group as kept."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_bytes(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def manifest_audit(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Build the Merkle manifest of ``docs`` and verify each row of ``replica`` against it."""
    verification = build_manifest(docs, fan_out=16).verify(replica)
    proof = proof_digest(F.col("proof")).alias("proof_sha256")
    return verification.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words that occur at least 100 times."""
    docs = read_corpus_table(spark, data_dir)
    return mine_collocations(
        docs, min_count=100, max_words=5, absorbed_percent=100, top=2000
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
