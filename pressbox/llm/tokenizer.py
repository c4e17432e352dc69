"""A byte-level BPE tokenizer, loaded from a published file of merge ranks."""

from __future__ import annotations

import base64
import os
import re
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from pressbox.llm.arrays import binary_array, sizes_to_offsets, flat_bytes

DEFAULT_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization regex used by the published byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A long whitespace run as matched by SPLIT_PATTERN, where code points 28-31 are not whitespace.
_LONG_WHITESPACE_RE = re.compile(r"([^\S\x1c-\x1f]{1000,}(?![\S\x1c-\x1f]))")

# Lookup table that is true for bytes that cannot start a UTF-8 whitespace character.
_IS_NON_SPACE_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def load_tokenizer(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a ``.tiktoken`` file, defaulting to ``DEFAULT_VOCAB_FILE`` in ``$TOKENIZER_DIR``.

    The first id after the vocabulary is used as the end-of-text token.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCAB_FILE}"
        )
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)
    )
    lines = map(bytes.split, vocab_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        vocab_path.stem,
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens={"<|endoftext|>": max(ranks.values()) + 1},
    )


def encode_text(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode a text as token ids, treating special-token strings as ordinary text.

    The tokenizer's regex engine fails on about a million consecutive whitespace characters. The
    fallback splits out those runs at the same boundaries as the pattern, so the ids are unchanged.
    """
    try:
        return tokenizer.encode_to_numpy(text, disallowed_special=())
    except ValueError:
        if tokenizer._pat_str != SPLIT_PATTERN:
            raise
        return _encode_with_long_whitespace(tokenizer, text)


def encode_batch(
    tokenizer: tiktoken.Encoding, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode byte strings as ``encode_text`` would, returning concatenated ids and per-text offsets.

    Tokens never cross the start of a word, so each distinct word is encoded only once. This is
    only guaranteed for ``SPLIT_PATTERN``; with any other pattern, texts are encoded whole.
    Invalid UTF-8 is decoded as the replacement character.
    """
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    data, bounds = flat_bytes(pa.array(decoded, pa.large_string()))
    is_boundary = _mark_word_starts(tokenizer, data, bounds)
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    words = binary_array(data, word_bounds).dictionary_encode()
    encoded, offsets = flat_bytes(
        _encode_words(tokenizer, words.dictionary).take(words.indices)
    )
    ids = encoded.view(np.uint32)
    return ids, offsets[word_bounds.searchsorted(bounds)] // ids.itemsize


def _encode_with_long_whitespace(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    encoders = cycle([tokenizer.encode_ordinary, tokenizer._encode_single_piece])
    parts = zip(encoders, _LONG_WHITESPACE_RE.split(text))
    return np.concatenate([np.array(encode(part), np.uint32) for encode, part in parts])


def _mark_word_starts(
    tokenizer: tiktoken.Encoding, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return a mask of the spaces that precede a word, where the pattern is guaranteed to split."""
    is_word_start = np.zeros(len(data) + 1, bool)
    if tokenizer._pat_str == SPLIT_PATTERN:
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start[spaces] = _IS_NON_SPACE_BYTE[data[spaces + 1]]
        is_word_start[bounds - 1] = False
    return is_word_start


def _encode_words(tokenizer: tiktoken.Encoding, words: pa.Array) -> pa.Array:
    """Return each word's token ids as bytes, batching words that the pattern will split again."""
    data, bounds = flat_bytes(words)
    split_offsets = bounds[~_mark_word_starts(tokenizer, data, bounds)[bounds]]
    chunks = (chunk.tobytes().decode() for chunk in np.split(data, split_offsets))
    ids = np.concatenate([encode_text(tokenizer, chunk) for chunk in chunks])
    token_lengths = np.zeros(tokenizer.n_vocab, np.int64)
    unique_ids = np.flatnonzero(np.bincount(ids))
    token_lengths[unique_ids] = list(
        map(len, tokenizer.decode_tokens_bytes(unique_ids.tolist()))
    )
    return binary_array(
        ids, sizes_to_offsets(token_lengths[ids]).searchsorted(bounds) * ids.itemsize
    )
