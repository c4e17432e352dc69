"""Mix sources to target weights using deterministic hash-based sampling.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled with
the documents whose hash is below a threshold. The threshold comes from a histogram of word counts
by hash, refining only the bucket where the budget runs out. Documents are never sorted or
collected by source, and the mix for a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.llm.frames import (
    DOC_KEY,
    WORD_PATTERN,
    join_results,
    document_key_columns,
    select_with_key,
    union_all,
)
from pressbox.llm.scratch import Materializer, keep, workspace
from pressbox.operators.skew import (
    MAX_GROUP_ROWS,
    with_blockwise_running_sums,
    assign_range_blocks,
)

Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS = 62
_OUTPUT_COLUMNS = ("share", "size", "source_size", "target", "copies", "taken")


@dataclass(frozen=True)
class MixConfig:
    """Data mix settings. Each of ``shares`` is a budget, as a fraction of the total word count.

    A budget is allocated across ``source`` values by weight. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the others. ``weights`` is either a
    mapping from source to weight (0 if omitted) or a sequence cycled over the sources in code point
    order, nulls last. The number of histogram ``buckets`` does not affect the result.
    """

    weights: Weights
    shares: Sequence[float] = (1.0,)
    max_epochs: int = 1
    seed: int = 0
    buckets: int = 1024

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights) < 0 or min(self.shares) < 0:
            raise ValueError("Weights and shares cannot be negative")
        if self.buckets < 2:
            raise ValueError("A histogram needs two buckets at least")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of ``copies`` of each document in the mix, with one row per ``share``.

    Also adds the document's ``size`` in words, the ``source_size``, the source's ``target`` and the
    words ``taken``. Documents are never truncated, however long, so a source can miss its target by
    up to half the size of the document at the threshold. Null and blank texts have size 0.
    Duplicate rows each count and are sampled together. The result depends only on the rows and the
    config. Empty input returns no rows.
    """
    doc_sizes = keep(_with_word_count(docs, config))
    copy_counts = _assign_copies(
        doc_sizes.distinct(), _build_sampling_plan(doc_sizes, config)
    )
    return join_results(
        docs,
        copy_counts.withColumn("taken", F.col("copies") * F.col("size")),
        lambda result: {name: result[name] for name in _OUTPUT_COLUMNS},
        on={**document_key_columns(), "source": F.col("source")},
    )


def sample_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, unchanged, once per copy assigned by ``mix_sources``. Requires one share."""
    if len(config.shares) != 1:
        raise ValueError("Rows can be taken for only one share at a time")
    with workspace(docs.sparkSession) as materialize:
        plan = _build_sampling_plan(materialize(_with_word_count(docs, config)), config)
    with_copies = _assign_copies(
        _with_sampling_hash(docs, config, row=F.struct("*")), plan
    )
    return with_copies.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def _with_sampling_hash(
    docs: DataFrame, config: MixConfig, **columns: Column
) -> DataFrame:
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), *DOC_KEY), 64 - _HASH_BITS
    )
    return select_with_key(docs, source=F.col("source"), **columns).withColumn(
        "lot", sampling_hash
    )


def _with_word_count(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN))
    return _with_sampling_hash(docs, config, size=F.zeroifnull(word_count).cast("long"))


def _assign_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    return join_results(
        df,
        plan,
        lambda result: {
            **{name: result[name] for name in ("share", "source_size", "target")},
            "copies": result["epochs"]
            + (F.col("lot") < result["threshold"]).cast("long"),
        },
        on={"source": F.col("source")},
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the full ``epochs`` and the partial epoch's hash ``threshold`` per source and share."""
    with workspace(doc_sizes.sparkSession) as materialize:
        sources = materialize(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = materialize(_with_weights(sources, config.weights))
        targets = materialize(
            union_all(
                _compute_targets(sources, share, config.max_epochs)
                for share in set(config.shares)
            )
        )
        return keep(
            join_results(
                targets,
                _find_hash_thresholds(doc_sizes, targets, config.buckets, materialize),
                lambda result: {"threshold": F.zeroifnull(result["threshold"])},
                on={name: F.col(name) for name in ("source", "share")},
            )
        )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    order_by = [F.col("source").asc_nulls_last()]
    blocks = assign_range_blocks(sources, order_by, MAX_GROUP_ROWS)
    numbered = with_blockwise_running_sums(blocks, [], order_by, {"number": F.lit(1)})
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit(list(map(float, weights))), weight_index)
    )


def _compute_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder (``wanted``)."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (size * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        budget, capped_words, uncapped_weight = sources.agg(
            F.sum(size) * share,
            F.sum(F.when(is_capped, size).otherwise(0)) * max_epochs,
            F.sum(F.when(~is_capped, weight).cast("decimal(28, 12)")),
        ).first()
        next_words_per_weight = (
            (budget - capped_words) / float(uncapped_weight) if uncapped_weight else 0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(cap, weight * words_per_weight)
    epochs = F.zeroifnull(F.floor(F.try_divide(target, size)))
    return sources.select(
        "source",
        F.lit(float(share)).alias("share"),
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * size).alias("wanted"),
    )


def _find_hash_thresholds(
    doc_sizes: DataFrame,
    targets: DataFrame,
    num_buckets: int,
    materialize: Materializer,
) -> DataFrame:
    """Narrow the hash range in which each budget runs out until a single hash remains."""
    full_range = {"low": F.lit(0).cast("long"), "high": F.lit(2**_HASH_BITS - 1)}
    boundaries = targets.filter("wanted > 0").withColumns(full_range)
    doc_hashes = doc_sizes.filter("size > 0").select(
        F.col("source").alias("origin"), "lot", "size"
    )
    while True:
        boundaries = materialize(_boundary_buckets(doc_hashes, boundaries, num_buckets))
        if boundaries.filter("low < high").isEmpty():
            break
    include_boundary = (F.col("wanted") * 2 >= F.col("words")).cast("long")
    return boundaries.select(
        "source", "share", (F.col("low") + include_boundary).alias("threshold")
    )


def _boundary_buckets(
    doc_hashes: DataFrame, boundaries: DataFrame, num_buckets: int
) -> DataFrame:
    join_condition = F.col("origin").eqNullSafe(F.col("source")) & F.expr(
        "lot BETWEEN low AND high"
    )
    bucket = F.expr(f"(lot - low) DIV ((high - low) DIV {num_buckets:d} + 1)").alias(
        "bucket"
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "share").orderBy("bucket")
    )
    return (
        doc_hashes.join(boundaries, join_condition)
        .groupBy("source", "share", "wanted", bucket)
        .agg(
            F.sum("size").alias("words"),
            F.min("lot").alias("low"),
            F.max("lot").alias("high"),
        )
        .withColumn("wanted", F.col("wanted") - (cumulative_words - F.col("words")))
        .filter("wanted >= 0 AND wanted < words")
    )
