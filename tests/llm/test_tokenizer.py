"""Test that word-by-word encoding matches whole-text encoding. All texts are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import pyarrow as pa
import pytest

from pressbox.llm.tokenizer import (
    _encode_with_long_whitespace,
    encode_batch,
    load_tokenizer,
    encode_text,
)
from tests.llm.corpus import prose

WHITE_SPACE = [char for char in map(chr, range(0x3001)) if char.isspace()]
FRAGMENTS = [
    *WHITE_SPACE,
    *" " * 30,
    *"the é мир 語 🙂 12 . ' 's s « — \0 <|endoftext|>".split(" "),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def assert_matches_whole_text_encoding(tokenizer, texts: list[bytes]) -> None:
    token_ids, offsets = encode_batch(tokenizer, pa.array([b"sliced off", *texts])[1:])
    expected = [
        tokenizer.encode_ordinary(text.decode(errors="replace")) for text in texts
    ]
    assert [
        token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == expected


def test_encodes_all_short_character_sequences(tokenizer):
    sequences = (
        chars for size in range(6) for chars in product(" \n\xa0s'1", repeat=size)
    )
    assert_matches_whole_text_encoding(
        tokenizer, ["".join(chars).encode() for chars in sequences]
    )


def test_encodes_random_mixed_scripts_and_whitespace(tokenizer):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=size % 40)) for size in range(5000)]
    assert_matches_whole_text_encoding(
        tokenizer, [text.encode() for text in [*texts, prose(1, 20_000)]]
    )


@pytest.mark.parametrize(
    "texts", [[], [b""], [b"", b""], [b" "], [b"a \xff b\xc3", b"\xa9 c"]]
)
def test_encodes_empty_batches_empty_texts_and_invalid_utf8(tokenizer, texts):
    assert_matches_whole_text_encoding(tokenizer, texts)


def test_supports_custom_split_pattern():
    assert_matches_whole_text_encoding(
        load_tokenizer(pattern=r"\S+\s*|\s+"), [b"one and the same", b" and the"]
    )


def test_splitting_out_long_whitespace_preserves_token_ids(tokenizer):
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(
            fragment * rng.choice([1, 2, 1001])
            for fragment in rng.choices(FRAGMENTS, k=6)
        )
        assert _encode_with_long_whitespace(
            tokenizer, text
        ).tolist() == tokenizer.encode_ordinary(text)


def test_very_long_whitespace_run_preserves_surrounding_token_ids(tokenizer):
    prefix = prose(1, 300_000)
    suffix = f" {prose(2, 9)}"
    prefix_ids, suffix_ids = map(tokenizer.encode_ordinary, (prefix, suffix))
    token_ids = encode_text(tokenizer, prefix + " " * 1_100_000 + suffix).tolist()
    assert (token_ids[: len(prefix_ids)], token_ids[-len(suffix_ids) :]) == (
        prefix_ids,
        suffix_ids,
    )
