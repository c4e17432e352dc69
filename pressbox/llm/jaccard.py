"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are ordered by their 63-bit hash, and the hash range is split into fragments. Each
document's shingle set is therefore split into one segment per fragment. Overlaps are counted per
fragment and summed per pair (Rong et al., "Fast and Scalable Distributed Set Similarity Joins for
Big Data Analytics", 2017).

Only candidate pairs are verified, and none of the pruning steps introduces false negatives:

1. Prefilter: a document is pruned if its leading fragments alone contain too many shingles unique
   to it to meet the threshold. This prunes most documents without shuffling their other fragments.
2. Deduplication: identical sets are merged.
3. Prefix and positional filtering: similar sets must share one of their rarest shingles, early
   enough in both (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
4. Pivots: the sets in a shingle's posting list are compared with a few pivots at a time, skipping
   pairs that are already connected. A large near-duplicate cluster thus costs about one comparison
   per member. Shingles found in exactly the same sets, e.g. from one passage, share a posting list.
5. Bitmap filter: a set's signature stores the parity of its shingle count in each of 1,024 hash
   ranges. Each bit that differs between two signatures implies an unshared shingle (Sandes et al.,
   "Bitmap Filter", 2020). This prunes most pairs of templated texts before segments are shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.llm.arrays import (
    sizes_to_offsets,
    changes,
    rebatch_by_bytes,
    flat_words,
    hash_words,
    list_array,
    concat_ranges,
    mix_hash64,
)
from pressbox.llm.frames import (
    DOC_KEY,
    join_results,
    select_with_key,
    union_all,
    text_bytes,
)
from pressbox.llm.scratch import Materializer, keep, workspace
from pressbox.operators.components import connected_components
from pressbox.operators.skew import join_lookup

# Growth factor for the pivot count on each pass over posting lists that still have unconnected sets.
_PIVOT_GROWTH = 256
# Approximate number of sets per posting list slice. Slicing spreads a long list across tasks.
_SLICE_SETS = 512
# Log2 of the signature length in bits. Signatures are stored as 64-bit words.
_SIGNATURE_INDEX_BITS = 10
_SIGNATURE_WORDS = 2**_SIGNATURE_INDEX_BITS // 64


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragment_bits: int = 3,
) -> DataFrame:
    """Add ``component_id`` (smallest id in the connected component) and ``n_shingles`` (set size).

    Text is split on spaces and ASCII characters 9-13, and A-Z are lowercased. A document's set
    contains its distinct shingles of ``shingle_words`` words; a shorter text is a single shingle.
    Two documents are connected if their Jaccard similarity is at least ``threshold``, using exact
    arithmetic. The number of fragments, ``2 ** fragment_bits``, does not affect the result.

    Null or blank text has an empty set and matches nothing. Rows with a null id are matched as
    usual, but ``component_id`` is null only if no member has an id. Duplicate rows get the same
    result. Text is never truncated. Empty input returns no rows.
    """
    return join_results(
        docs,
        _compute_components(docs, shingle_words, threshold, fragment_bits),
        lambda result: {
            "n_shingles": result["size"],
            "component_id": result["leader"]["doc_id"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragment_bits: int = 3,
) -> DataFrame:
    """Return the row with the smallest id in each ``cluster_near_duplicates`` component, unchanged.

    Ties between different texts with the same id are broken by hash. If both id and text are
    equal, an arbitrary row is kept.
    """
    components = _compute_components(docs, shingle_words, threshold, fragment_bits)
    canonical_keys = components.filter(
        F.col("leader") == _canonical_sort_key()
    ).selectExpr(*DOC_KEY, "true AS leads")
    # Look up each row's canonical flag and drop duplicate rows in a single shuffle.
    return (
        select_with_key(docs, row=F.struct("*"))
        .unionByName(canonical_keys, allowMissingColumns=True)
        .groupBy(*DOC_KEY)
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.bool_or("leads").alias("leads"),
        )
        .filter("leads")
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragment_bits: int = 3,
) -> DataFrame:
    """Return the edges of ``cluster_near_duplicates`` as ``doc_id``, ``other_id`` and ``jaccard``.

    Within a pair, ``doc_id`` sorts first. Documents with identical sets are paired only with the
    first of them, which represents them in all other pairs. Every edge between distinct sets is
    returned, so unlike the components, the output is quadratic in the size of a cluster.
    """
    least = _to_fraction(threshold)
    with workspace(docs.sparkSession) as materialize:
        _, candidate_docs, sets = _deduplicate_shingle_sets(
            docs, shingle_words, least, fragment_bits, materialize
        )
        postings = _with_central_pivots(
            _build_prefix_index(sets, least, materialize), least
        )
        candidates = materialize(
            _candidates(materialize(postings.withColumn("pivot", F.lit(True))), least)
        )
        edges = _verify(candidates, sets, least, fragment_bits)
        for side in ("one", "other"):
            edges = edges.join(
                sets.selectExpr(f"node AS {side}", f"leader AS {side}_key"), side
            )
        duplicate_pairs = (
            candidate_docs.select(_canonical_sort_key().alias("one_key"), "digest")
            .distinct()
            .join(
                sets.selectExpr("digest", "leader AS other_key", "1D AS jaccard"),
                "digest",
            )
            .filter("one_key != other_key")
        )
        pairs = union_all(
            df.select("one_key", "other_key", "jaccard")
            for df in (edges, duplicate_pairs)
        )
        return keep(
            pairs.select(
                F.least("one_key", "other_key")["doc_id"].alias("doc_id"),
                F.greatest("one_key", "other_key")["doc_id"].alias("other_id"),
                "jaccard",
            )
        )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _canonical_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY)


def _compute_components(
    docs: DataFrame, shingle_words: int, threshold: float, fragment_bits: int
) -> DataFrame:
    """Return each distinct document's set ``size`` and its component's canonical key, ``leader``."""
    least = _to_fraction(threshold)
    with workspace(docs.sparkSession) as materialize:
        pruned_docs, candidate_docs, sets = _deduplicate_shingle_sets(
            docs, shingle_words, least, fragment_bits, materialize
        )
        labelled = _with_component(
            sets, _find_connected_components(sets, least, fragment_bits, materialize)
        )
        canonical_keys = labelled.groupBy("component").agg(
            F.min("leader").alias("leader")
        )
        by_digest = join_lookup(
            labelled.select("digest", "component"), canonical_keys, ["component"]
        )
        results = (
            candidate_docs.join(by_digest, "digest"),
            pruned_docs.withColumn("leader", _canonical_sort_key()),
        )
        return keep(
            union_all(
                df.select(*DOC_KEY, "size", "leader") for df in results
            ).distinct()
        )


def _deduplicate_shingle_sets(
    docs: DataFrame,
    shingle_words: int,
    least: Fraction,
    fragment_bits: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return pruned documents, candidate documents, and one ``node`` per distinct candidate set."""
    texts = select_with_key(docs, text=text_bytes())
    prefiltered = _prefilter_candidates(
        texts, shingle_words, least, fragment_bits, materialize
    )
    candidate_texts = join_results(
        texts, prefiltered.filter("hopeful"), lambda result: {"size": result["size"]}
    )
    candidate_docs = materialize(
        _compute_shingles(
            candidate_texts.filter("size > 0"), shingle_words, Fraction(1)
        )
    )
    sets = materialize(
        candidate_docs.groupBy("digest", "size", "signature")
        .agg(
            F.min(_canonical_sort_key()).alias("leader"),
            F.first("shingles").alias("shingles"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    return prefiltered.filter("NOT hopeful"), candidate_docs, sets


def _prefilter_candidates(
    texts: DataFrame,
    shingle_words: int,
    least: Fraction,
    fragment_bits: int,
    materialize: Materializer,
) -> DataFrame:
    """Return each distinct document's set ``size`` and whether it may have a match (``hopeful``)."""
    num_fragments = 2**fragment_bits
    # Scan 1.5x the fraction of shingles a match may lack, to allow for variance and common phrases.
    hash_fraction = Fraction(
        min(num_fragments, math.floor(num_fragments * (1 - least) * 3 / 2) + 1),
        num_fragments,
    )
    with workspace(texts.sparkSession) as materialize_temp:
        segments = _compute_shingles(texts, shingle_words, hash_fraction).drop(
            "digest", "signature"
        )
        segments = materialize_temp(
            segments.withColumn("row", F.monotonically_increasing_id())
        )
        unshared_counts = (
            segments.select("row", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.max("row").alias("row"))
            .filter("holders = 1")
            .groupBy("row")
            .agg(F.count("*").alias("private"))
        )
        max_overlap = F.col("size") - F.zeroifnull("private")
        is_candidate = (max_overlap > 0) & (
            max_overlap * least.denominator >= F.col("size") * least.numerator
        )
        with_counts = segments.join(unshared_counts, "row", "left")
        return materialize(
            with_counts.select(
                *DOC_KEY, "size", is_candidate.alias("hopeful")
            ).distinct()
        )


def _compute_shingles(
    texts: DataFrame, shingle_words: int, hash_fraction: Fraction
) -> DataFrame:
    """Return each set's ``size``, ``digest``, ``shingles`` and ``signature``.

    The last two cover only the leading ``hash_fraction`` of the hash range.
    """
    shingle_fn = partial(
        _shingle_batches, width=shingle_words, last=int(hash_fraction * 2**63) - 1
    )
    columns = "size long, digest binary, shingles array<long>, signature array<long>"
    return texts.select(*DOC_KEY, "text").mapInArrow(
        shingle_fn, f"doc_id long, variant long, {columns}"
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int, last: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        hashes, offsets = _hash_shingles(batch["text"], width)
        sets = [
            _sorted_unique(hashes[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        prefixes = [
            shingles[: shingles.searchsorted(last, "right")] for shingles in sets
        ]
        prefix_hashes = np.concatenate(prefixes)
        prefix_offsets = sizes_to_offsets(list(map(len, prefixes)))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOC_KEY},
                "size": [len(shingles) for shingles in sets],
                "digest": [hashlib.sha256(shingles).digest() for shingles in sets],
                "shingles": list_array(prefix_hashes, prefix_offsets),
                "signature": _compute_signatures(prefix_hashes, prefix_offsets),
            }
        )


def _compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the bitmap signature of each sorted set in a flattened array."""
    signature_offsets = np.arange(len(offsets)) * _SIGNATURE_WORDS
    word_idx, bit_idx = np.divmod(shingles >> (63 - _SIGNATURE_INDEX_BITS), 64)
    word_idx += signature_offsets[:-1].repeat(np.diff(offsets))
    run_starts = np.flatnonzero(changes(word_idx))
    words = np.zeros(signature_offsets[-1], np.int64)
    words[word_idx[run_starts]] = np.bitwise_xor.reduceat(1 << bit_idx, run_starts)
    return list_array(words, signature_offsets)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 63-bit hash for every shingle, and each text's offsets into the hashes."""
    words, offsets = flat_words(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    # Zero-pad each text so that one with fewer than ``width`` words still yields a shingle.
    starts = offsets[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(offsets[-1] + width * len(word_counts), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hash_words(words)
    hashes = padded
    for shift in range(1, width):
        hashes = mix_hash64(hashes[:-1]) + padded[shift:]
    return (hashes[concat_ranges(starts, shingle_counts)] >> np.uint64(1)).view(
        np.int64
    ), sizes_to_offsets(shingle_counts)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[changes(ordered)]


def _find_connected_components(
    sets: DataFrame, least: Fraction, fragment_bits: int, materialize: Materializer
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    postings = materialize(
        _with_central_pivots(_build_prefix_index(sets, least, materialize), least)
    )
    edges = []
    compared_pairs: list[DataFrame] = []
    for iteration in count(1):
        candidates = _candidates(postings, least)
        if compared_pairs:
            candidates = candidates.join(
                union_all(compared_pairs), ["one", "other"], "left_anti"
            )
        compared_pairs.append(materialize(candidates))
        edges.append(
            materialize(_verify(compared_pairs[-1], sets, least, fragment_bits))
        )
        if iteration == 1 or not edges[-1].isEmpty():
            components = materialize(
                connected_components(union_all(edges), "one", "other")
            )
        pending = postings.filter("NOT pivot").drop("component", "members", "pivot")
        pending = _with_component(pending, components)
        postings = materialize(_with_outside_pivots(pending, _PIVOT_GROWTH**iteration))
        if postings.isEmpty():
            return components


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components.select("node", "component"), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _build_prefix_index(
    sets: DataFrame, least: Fraction, materialize: Materializer
) -> DataFrame:
    """Index each set by the shingles that could be the rarest it shares with a similar set.

    ``rest`` counts the set's shingles from that one onward, an upper bound on the pair's overlap.
    In the output, ``shingle`` is a hash of the nodes containing the shingle. A hash collision
    merges two posting lists, which can add candidates but never drops any.
    """
    entries = sets.select("node", F.explode("shingles").alias("shingle"))
    shingle_aggs = (
        F.count("*").alias("count"),
        F.bit_xor(F.xxhash64("node")).alias("holders"),
    )
    shared_shingles = materialize(
        entries.groupBy("shingle").agg(*shingle_aggs).filter("count > 1")
    )
    min_overlap = F.ceil(F.col("size") * least.numerator / least.denominator)
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("holders")
    )
    return materialize(
        entries.join(shared_shingles, "shingle")
        .groupBy("node", "count", "holders")
        .agg(F.sum(F.count("*")).over(frequency_window).alias("rest"))
        .join(sets.select("node", "size", "signature"), "node")
        .filter(F.col("rest") >= min_overlap)
        .selectExpr("holders AS shingle", "node", "size", "signature", "rest")
    )


def _with_central_pivots(postings: DataFrame, least: Fraction) -> DataFrame:
    """In each posting list, mark the set with the lowest share of rarer shingles as the ``pivot``.

    Drop postings whose ``rest`` is too low to match even the smallest set in the list.
    """
    centrality = F.struct(F.col("rest") / F.col("size"), "node")
    posting_stats = postings.groupBy("shingle").agg(
        F.max(centrality)["node"].alias("centre"),
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
    )
    return (
        join_lookup(postings, posting_stats.filter("members > 1"), ["shingle"], "inner")
        .filter(
            _meets_threshold(F.col("rest"), F.col("size") + F.col("smallest"), least)
        )
        .selectExpr(
            *postings.columns, "node AS component", "members", "node = centre AS pivot"
        )
    )


def _with_outside_pivots(postings: DataFrame, num_pivots: int) -> DataFrame:
    """Sample about ``num_pivots`` pivots from outside each posting list's largest component.

    Posting lists with a single component are dropped.
    """
    posting_stats = (
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    uniform_hash = F.pmod(F.xxhash64("node"), F.lit(2**53)) / 2**53
    is_pivot = (F.col("component") != F.col("largest")) & (
        uniform_hash * F.col("outsiders") < float(num_pivots)
    )
    return join_lookup(
        postings, posting_stats.filter("outsiders > 0"), ["shingle"], "inner"
    ).select(*postings.columns, "members", is_pivot.alias("pivot"))


def _meets_threshold(overlap: Column, total_size: Column, least: Fraction) -> Column:
    return overlap * least.denominator >= (total_size - overlap) * least.numerator


def _candidates(postings: DataFrame, least: Fraction) -> DataFrame:
    """Pair each pivot with unconnected sets in its posting list that could meet the threshold."""
    num_slices = F.ceil(F.col("members") / _SLICE_SETS)
    pivots = postings.filter("pivot").withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    salted_postings = postings.withColumn("part", F.pmod(F.hash("node"), num_slices))
    join_condition = F.expr(
        "a.shingle = b.shingle AND a.part = b.part AND a.component != b.component"
    )
    dedup_condition = F.expr("a.node < b.node OR NOT b.pivot")
    total_size = F.expr("a.size + b.size")
    hamming_terms = (
        f"bit_count(a.signature[{n}] ^ b.signature[{n}])"
        for n in range(_SIGNATURE_WORDS)
    )
    overlap_bounds = (
        F.least("a.rest", "b.rest"),
        F.shiftright(total_size - F.expr(" + ".join(hamming_terms)), 1),
    )
    return (
        pivots.alias("a")
        .join(
            salted_postings.alias("b"),
            [
                join_condition,
                dedup_condition,
                *(
                    _meets_threshold(bound, total_size, least)
                    for bound in overlap_bounds
                ),
            ],
        )
        .select(
            F.least("a.node", "b.node").alias("one"),
            F.greatest("a.node", "b.node").alias("other"),
            total_size.alias("sizes"),
        )
        .distinct()
    )


def _verify(
    candidates: DataFrame, sets: DataFrame, least: Fraction, fragment_bits: int
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep pairs with Jaccard similarity >= ``least``."""
    fragments = F.sequence(F.lit(0), F.lit(2**fragment_bits - 1))

    def in_fragment(shingle: Column) -> Column:
        return F.shiftright(shingle, 63 - fragment_bits) == F.col("fragment")

    def build_segments(side: str) -> DataFrame:
        return (
            sets.select(F.col("node").alias(side), "shingles")
            .join(candidates.select(side).distinct(), side)
            .withColumn("fragment", F.explode(fragments))
            .select(
                side, "fragment", F.filter("shingles", in_fragment).alias(f"of_{side}")
            )
        )

    return (
        candidates.withColumn("fragment", F.explode(fragments))
        .join(build_segments("one"), ["one", "fragment"])
        .join(build_segments("other"), ["other", "fragment"])
        .groupBy("one", "other", "sizes")
        .agg(F.sum(F.size(F.array_intersect("of_one", "of_other"))).alias("overlap"))
        .filter(_meets_threshold(F.col("overlap"), F.col("sizes"), least))
        .selectExpr("one", "other", "overlap / (sizes - overlap) AS jaccard")
    )
