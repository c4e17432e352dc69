"""A keyed permutation of ``range(size)`` that any task can evaluate without a lookup table.

A Feistel network permutes integers of an even bit width. Out-of-range results are permuted again
until they fall in range (cycle walking), which keeps the mapping bijective (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002). Suitable for shuffling, not for cryptographic use.
"""

from __future__ import annotations

import hashlib

import numpy as np

from pressbox.llm.arrays import mix_hash64


def permute(
    indices: np.ndarray, size: int, key: int, inverse: bool = False
) -> np.ndarray:
    """Apply the permutation for ``key`` to each index, or its inverse if ``inverse`` is set."""
    if np.any((indices < 0) | (indices >= size)):
        raise ValueError(f"Only numbers from 0 to {size - 1} can be permuted")
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    subkeys = np.frombuffer(hashlib.sha512(str(key).encode()).digest(), "<u8")
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for subkey in subkeys[::-1] if inverse else subkeys:
            left, right = right, left ^ (mix_hash64(mix_hash64(right ^ subkey)) & mask)
        permuted[pending] = right << half_bits | left
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
