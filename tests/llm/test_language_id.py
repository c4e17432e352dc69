"""Tests for the GRU and for language identification, using two synthetic languages."""

from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pytest

from pressbox.llm import gru, queries
from pressbox.llm.language_id import (
    TrainingConfig,
    identify_languages,
    filter_by_language_score,
    detect_language_spans,
    train_language_model,
)
from tests.builders import index_by_key
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    count_rows_by,
    documents,
    prose,
    add_conflicting_columns,
)

# Both languages have the same character frequencies, so only character order distinguishes them.
SYLLABLES = {"up": "ab cd ef gé", "down": "ba dc fe ég"}
FAST_TRAINING_CONFIG = TrainingConfig(steps=80, segment_bytes=32)


def make_labeled_rows(count: int) -> list[tuple]:
    languages = ["up", "up", "up", "down"] * (count // 4)
    return [
        (n, prose(n, 30, SYLLABLES[lang]), lang) for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "none"), (901, "123", "digits"), (None, "abab", None)]
    return train_language_model(
        add_conflicting_columns(documents(spark, make_labeled_rows(80) + invalid_rows)),
        FAST_TRAINING_CONFIG,
    )


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(3, 4, rng))
    )
    tokens = rng.integers(0, 5, (7, 6))
    labels = rng.integers(0, 3, 6)
    tokens[4:, 2] = gru.PAD_TOKEN

    def compute_loss(param_name: str, delta: np.ndarray) -> float:
        perturbed = weights._replace(
            **{param_name: getattr(weights, param_name) + delta}
        )
        label_probs = gru.probabilities(perturbed, tokens)[labels, :, np.arange(6)].T
        return -np.log(label_probs)[tokens != gru.PAD_TOKEN].mean()

    for param_name, gradient in (
        gru.compute_gradients(weights, tokens, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_diff = (
            compute_loss(param_name, delta) - compute_loss(param_name, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_diff, 1e-4)


def test_predictions_use_bidirectional_context():
    weights = gru.init_weights(2, 4, np.random.default_rng(1))
    middle_probs = gru.probabilities(
        weights, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )[0, 1]
    assert len(set(middle_probs)) == 3


def test_identifies_language_of_unseen_texts(spark, model):
    unseen = documents(spark, make_labeled_rows(280)[80:])
    assert set(
        count_rows_by(identify_languages(unseen, model), "lang", "lang_pred")
    ) == {
        ("up", "up"),
        ("down", "down"),
    }


def plain_probabilities(model, text: str) -> np.ndarray:
    """Run the GRU forward pass byte by byte and mean-pool the probabilities over the text."""

    def softsign(values: np.ndarray) -> np.ndarray:
        return values / (1 + np.abs(values))

    weights = model.weights
    length = model.segment_bytes
    data = text.encode()
    probs = []
    for start in range(0, len(data), length):
        segment = [*data[start : start + length], *[gru.PAD_TOKEN] * length][:length]
        logits = np.tile(weights.bias, (length, 1))
        for direction, timesteps in enumerate([range(length), range(length)[::-1]]):
            state = np.zeros(weights.inputs.shape[-1])
            for t in timesteps:
                x_proj = weights.inputs[direction, :, segment[t]]
                h_proj = state @ weights.recurrent[direction]
                update, reset = (softsign(x_proj[:2] + h_proj[:2]) + 1) / 2
                state = (1 - update) * state + update * softsign(
                    x_proj[2] + reset * h_proj[2]
                )
                logits[t] += weights.outputs[direction] @ state
        probs += [np.exp(row) / np.exp(row).sum() for row in logits]
    return np.mean(probs[: len(data)], axis=0)


def test_scores_match_reference_forward_pass_with_mean_pooling(spark, model):
    texts = [prose(n, n, "ab cd ba dc gé") for n in range(1, 20)]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        expected = plain_probabilities(model, row.text)
        assert row.lang_pred == model.languages[expected.argmax()]
        assert row.score == pytest.approx(expected.max(), abs=1e-4)


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = replace(
        model, weights=gru.Weights(*map(np.zeros_like, model.weights))
    )
    result = identify_languages(documents(spark, [(1, "abcd")]), zero_weight_model)
    assert count_rows_by(result, "lang_pred", "score") == {("down", 0.5): 1}


def test_held_out_labels_do_not_leak_into_model(spark, tmp_path, monkeypatch, model):
    training_inputs, rows = [], make_labeled_rows(40)
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        queries,
        "train_language_model",
        lambda docs: training_inputs.append(docs) or model,
    )
    predicted = count_rows_by(
        queries.language_id(spark, str(tmp_path)), "doc_id", "lang_pred", "score"
    )
    assert set(index_by_key(*training_inputs, "doc_id")) == {
        n for n in range(40) if zlib.crc32(str(n).encode()) % 4 != 2
    }
    unlabeled_result = identify_languages(
        documents(spark, [row[:2] for row in rows]), model
    )
    assert predicted == count_rows_by(unlabeled_result, "doc_id", "lang_pred", "score")


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark, model):
    mixed_text = (
        f"{prose(1, 100_000, SYLLABLES['up'])} {prose(2, 300_000, SYLLABLES['down'])}"
    )
    rows = [
        (1, mixed_text, "up"),
        (2, None),
        (3, ""),
        (4, "12 + 3 ?"),
        *[(None, "abcd efab")] * 2,
    ]
    result = identify_languages(add_conflicting_columns(documents(spark, rows)), model)
    actual = count_rows_by(result, "doc_id", "lang_pred", "score")
    assert {key[:2]: count for key, count in actual.items()} == {
        (1, "down"): 1,
        **{(n, "und"): 1 for n in (2, 3, 4)},
        (None, "up"): 2,
    }
    scores = {doc_id: score for doc_id, _, score in actual}
    assert [scores[n] for n in (1, 2, 3, 4)] == pytest.approx([0.75, 0, 0, 0], abs=0.03)
    assert_preserves_conflicting_columns(result, "score")


def test_language_spans_label_every_byte(spark, model):
    halves = [prose(1, 80, syllables).encode() for syllables in SYLLABLES.values()]
    docs = documents(spark, [(1, b"".join(halves).decode()), (2, None)])
    rows_by_id = index_by_key(detect_language_spans(docs, model), "doc_id")
    spans = rows_by_id[1]["lang_spans"]
    labels = [span["lang"] for span in spans for _ in range(span["start"], span["end"])]
    expected = ["up"] * len(halves[0]) + ["down"] * len(halves[1])
    assert np.mean(np.array(labels) == expected) > 0.95
    assert rows_by_id[2]["lang_spans"] == []


def test_filter_drops_only_low_confidence_documents(spark, model):
    up, down = (prose(1, 80, syllables) for syllables in SYLLABLES.values())
    docs = documents(spark, [(1, up), (2, down), (3, up + down), (4, "404"), (5, None)])
    assert set(
        index_by_key(filter_by_language_score(docs, model, min_score=0.7), "doc_id")
    ) == {1, 2}


def test_sampled_training_is_independent_of_row_order_and_partitioning(spark):
    config = TrainingConfig(sample_rows=20, steps=3)
    rows = make_labeled_rows(200)
    model_a, model_b = (
        train_language_model(docs, config)
        for docs in (documents(spark, rows, 1), documents(spark, rows[::-1], 7))
    )
    assert model_a.languages == ("down", "up")
    assert all(map(np.array_equal, model_a.weights, model_b.weights))


@pytest.mark.parametrize(
    ("lang", "verdict"), [(None, ("und", 0)), ("only", ("only", 1))]
)
def test_handles_models_with_zero_or_one_language(spark, lang, verdict):
    docs = documents(spark, [(1, "some words", lang)])
    model = train_language_model(docs)
    assert count_rows_by(identify_languages(docs, model), "lang_pred", "score") == {
        verdict: 1
    }
    assert filter_by_language_score(docs, model).count() == 1


def test_handles_empty_input(spark):
    empty_docs = documents(spark, [])
    assert (
        identify_languages(empty_docs, train_language_model(empty_docs)).collect() == []
    )
