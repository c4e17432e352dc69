"""Exact deduplication using block IDs rather than content hashes, which can collide.

The distinct blocks of all texts are sorted and dictionary-encoded, turning each text into a
sequence of integer IDs. Adjacent IDs are then paired and encoded the same way, halving each
sequence until one ID per text remains (Karp, Miller and Rosenberg, "Rapid Identification of
Repeated Patterns in Strings, Trees and Arrays", 1972). IDs are assigned by comparing values, so two
texts end with the same ID at the same level if and only if they are equal.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.llm.frames import (
    DOC_KEY,
    join_results,
    select_with_key,
    union_all,
    text_bytes,
)
from pressbox.llm.scratch import Materializer, keep, workspace
from pressbox.operators.skew import join_lookup

# Locates a symbol by document key, the document's symbol count, and index within the document.
_BLOCK_KEY = (*DOC_KEY, "width", "index")
_CONTENT_KEY = ("level", "name")


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Add ``keep_id`` (the largest id with identical text), ``group_size`` and ``kept``.

    Null text is treated as empty. Null ids sort lowest, so they are kept only if no duplicate has
    an id. Repeated rows each count towards ``group_size`` and get the same result. Each doubling of
    text length adds only one level. Empty input returns no rows.
    """
    with workspace(docs.sparkSession) as materialize:
        content_keys = _compute_content_keys(docs, block_bytes, materialize)
        groups = content_keys.groupBy(*_CONTENT_KEY).agg(
            F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
        )
        results = keep(join_lookup(content_keys, groups, _CONTENT_KEY))
    return join_results(
        docs,
        results,
        lambda result: {
            "keep_id": result["keep_id"],
            "group_size": result["group_size"],
            "kept": result["doc_id"].eqNullSafe(result["keep_id"]),
        },
    )


def _compute_content_keys(
    docs: DataFrame, block_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return each distinct document's content key (``level``, ``name``) and count (``rows``)."""
    symbols = _split_into_blocks(docs, block_bytes)
    completed_dfs = []
    for level in count():
        encoded_df = _assign_symbol_ids(symbols, materialize)
        completed_dfs.append(
            encoded_df.filter("width = 1").withColumn("level", F.lit(level))
        )
        remaining_df = encoded_df.filter("width > 1")
        if remaining_df.isEmpty():
            break
        symbols = _pair_adjacent_ids(remaining_df)
    return (
        union_all(completed_dfs)
        .groupBy(*DOC_KEY, *_CONTENT_KEY)
        .agg(F.sum("rows").alias("rows"))
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    num_blocks = F.greatest(F.ceil(F.length("text") / block_bytes), F.lit(1)).cast(
        "int"
    )
    block = F.substring("text", F.col("index") * block_bytes + 1, block_bytes)
    return (
        select_with_key(docs, text=text_bytes())
        .withColumn("width", num_blocks)
        .withColumn("index", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .select(*_BLOCK_KEY, F.lit(1).cast("long").alias("rows"), block.alias("symbol"))
    )


def _pair_adjacent_ids(encoded_df: DataFrame) -> DataFrame:
    """Combine each pair of adjacent IDs into a symbol, padding an unpaired last ID with null."""
    is_even = F.col("index") % 2 == 0
    return encoded_df.groupBy(
        *DOC_KEY,
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("index", 1).alias("index"),
    ).agg(
        F.sum(F.when(is_even, F.col("rows"))).alias("rows"),
        F.struct(
            F.max(F.when(is_even, F.col("name"))).alias("left"),
            F.max(F.when(~is_even, F.col("name"))).alias("right"),
        ).alias("symbol"),
    )


def _assign_symbol_ids(symbols: DataFrame, materialize: Materializer) -> DataFrame:
    """Replace each symbol with an ID from its partition and rank among the sorted distinct symbols.

    Most symbols occur once. The aggregation preserves their position, so only repeated symbols
    need to be joined back.
    """
    passthrough_cols = (*_BLOCK_KEY, "rows")
    dictionary = materialize(
        symbols.groupBy("symbol")
        .agg(
            (F.count("*") > 1).alias("shared"),
            *(F.max(name).alias(name) for name in passthrough_cols),
        )
        .sortWithinPartitions("symbol")
        .withColumn("name", F.monotonically_increasing_id())
        .withColumn("symbol", F.when(F.col("shared"), F.col("symbol")))
    )
    repeated_df = symbols.join(
        dictionary.filter("shared").select("symbol", "name"), "symbol"
    )
    unique_df = dictionary.filter("NOT shared").select(*passthrough_cols, "name")
    return unique_df.unionByName(materialize(repeated_df.drop("symbol")))
