"""Language identification with a byte-level bidirectional recurrent network.

The full text is split into consecutive segments of the sequence length used in training. The
network predicts language probabilities for each byte of a segment, and these are averaged over all
bytes to give the document's probabilities. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.llm.arrays import (
    sizes_to_offsets,
    flat_bytes,
    list_array,
    concat_ranges,
    find_nonzero_runs,
    text_udf,
)
from pressbox.llm.frames import text_bytes, with_derived_columns
from pressbox.llm.gru import PAD_TOKEN, Weights, fit, init_weights, probabilities

UNDETERMINED_LANGUAGE = "und"

# Segments per batch, sized so that the working set of one time step fits in the CPU cache.
_INFERENCE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and limits on the training sample.

    The sample has at most ``sample_rows`` labelled rows, roughly balanced across languages. Each
    contributes up to ``excerpt_bytes`` bytes from a random offset, so the product of the two bounds
    the data collected to the driver.
    """

    sample_rows: int = 8000
    excerpt_bytes: int = 1024
    segment_bytes: int = 64
    units: int = 12
    steps: int = 300
    batch_size: int = 128
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights (tens of kilobytes) and the language label of each output class."""

    languages: tuple[str, ...]
    weights: Weights
    segment_bytes: int


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training is deterministic regardless of row order or partitioning. If no rows qualify, the
    model has no languages.
    """
    sample = _collect_training_sample(docs, config)
    languages = tuple(sorted({lang for lang, _ in sample}))
    rng = np.random.default_rng(config.seed)
    weights = init_weights(max(len(languages), 1), config.units, rng)
    if len(languages) > 1:
        learning_rates = np.linspace(
            config.learning_rate, 0, config.steps, endpoint=False
        ).tolist()
        weights = fit(
            weights,
            _generate_training_batches(sample, languages, config, rng),
            learning_rates,
        )
    return LanguageModel(languages, weights, config.segment_bytes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most probable language as ``lang_pred``, and its probability as ``score``.

    Predictions depend only on the full text, so duplicate rows get the same result. The result is
    "und" with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the first language in code point order. Empty input returns no rows.
    """
    return with_derived_columns(
        docs,
        _predict_language(model),
        lambda prediction: {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
        },
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return rows whose ``identify_languages`` score is at least ``min_score``, unchanged.

    Texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    docs_with_letters = docs.filter(_has_letter())
    return (
        docs_with_letters.filter(_predict_language(model)["score"] >= min_score)
        if model.languages
        else docs_with_letters
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, the ``[start, end)`` byte ranges with the same predicted ``lang``.

    Span boundaries mark language changes. The spans cover the whole text; null text has no spans.
    """
    class_names = pa.array(model.languages or [UNDETERMINED_LANGUAGE])

    def predict_spans(texts: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(texts)
        classes = np.zeros(len(data), np.int16)
        for _, byte_indices, mask, probs in _predict_segments(model, data, offsets):
            classes[byte_indices[mask]] = probs.argmax(axis=0)[mask]
        row_indices, starts, ends = find_nonzero_runs(classes + 1, offsets)
        fields = [
            starts,
            ends,
            class_names.take(classes[offsets[row_indices] + starts]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return list_array(
            spans, sizes_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        )

    spans_udf = text_udf(
        predict_spans, "array<struct<start: long, end: long, lang: string>>"
    )
    return docs.withColumn("lang_spans", spans_udf(text_bytes()))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    class_names = pa.array([*model.languages, UNDETERMINED_LANGUAGE])

    def predict_batch(texts: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(texts)
        prob_sums = np.zeros((len(texts), len(model.weights.bias)))
        for row_indices, _, mask, probs in _predict_segments(model, data, offsets):
            np.add.at(prob_sums, row_indices, (probs * mask).sum(axis=1).T)
        sizes = np.diff(offsets)
        has_prediction = (sizes > 0) & bool(model.languages)
        best_class = np.where(
            has_prediction, prob_sums.argmax(axis=1), len(model.languages)
        )
        score = (
            np.where(has_prediction, prob_sums.max(axis=1) / sizes.clip(1), 0)
            .clip(0, 1)
            .round(5)
        )
        return pa.StructArray.from_arrays(
            [class_names.take(best_class), score], ["lang", "score"]
        )

    predict_udf = text_udf(predict_batch, "struct<lang: string, score: double>")
    return predict_udf(F.when(_has_letter(), text_bytes()).otherwise(F.lit(b"")))


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments' indices into ``data`` and padded tokens, shaped (position, segment)."""
    byte_indices = starts + np.arange(length)[:, None]
    return byte_indices, np.where(
        byte_indices < ends,
        data.take(byte_indices, mode="clip").astype(np.intp),
        PAD_TOKEN,
    )


def _predict_segments(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (row indices, byte indices, non-padding mask, probabilities) per batch of segments."""
    length = model.segment_bytes
    segment_counts = -(-np.diff(offsets) // length)
    row_indices = np.arange(len(segment_counts)).repeat(segment_counts)
    starts = offsets[row_indices] + length * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        byte_indices, tokens = _extract_segments(
            data, starts[batch], offsets[row_indices[batch] + 1], length
        )
        yield row_indices[batch], byte_indices, tokens != PAD_TOKEN, probabilities(
            model.weights, tokens
        )


def _collect_training_sample(
    docs: DataFrame, config: TrainingConfig
) -> list[tuple[str, bytes]]:
    labelled = (
        docs.select("doc_id", "text", "lang")
        .filter("lang IS NOT NULL")
        .filter(_has_letter())
    )
    lang_counts = (
        labelled.groupBy("lang").count().limit(config.sample_rows + 1).collect()
    )
    if not lang_counts:
        return []
    if len(lang_counts) > config.sample_rows:
        raise ValueError("The sample needs room for a row of each language")
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    )
    row_hash = F.pmod(F.xxhash64(F.lit(config.seed), "doc_id", "text"), F.lit(2**53))
    approx_rank = row_hash / 2**53 * count_by_lang[F.col("lang")]
    max_start = F.greatest(F.octet_length("text") - config.excerpt_bytes + 1, F.lit(1))
    excerpt = F.substring(
        text_bytes(), (row_hash % max_start + 1).cast("int"), config.excerpt_bytes
    )
    sampled = (
        labelled.select(approx_rank.alias("place"), "lang", excerpt.alias("excerpt"))
        .filter(F.col("place") < config.sample_rows / len(lang_counts))
        .orderBy("place", "lang", "excerpt")
        .limit(config.sample_rows)
    )
    return [(row.lang, bytes(row.excerpt)) for row in sampled.collect()]


def _generate_training_batches(
    sample: list[tuple[str, bytes]],
    languages: tuple[str, ...],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random segments indefinitely, sampling languages with equal probability.

    About a quarter of the segments are truncated to simulate short texts.
    """
    data, offsets = flat_bytes(pa.array([excerpt for _, excerpt in sample]))
    labels = np.array([languages.index(lang) for lang, _ in sample])
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    length = config.segment_bytes
    while True:
        row_indices = rng.choice(len(labels), config.batch_size, p=sampling_probs)
        excerpt_starts = offsets[row_indices]
        excerpt_ends = offsets[row_indices + 1]
        starts = rng.integers(
            excerpt_starts,
            np.maximum(excerpt_starts, excerpt_ends - length),
            endpoint=True,
        )
        ends = np.minimum(
            excerpt_ends, starts + rng.integers(1, 4 * length, len(row_indices))
        )
        yield _extract_segments(data, starts, ends, length)[1], labels[row_indices]
