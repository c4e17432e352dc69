"""NumPy and Arrow steps for tasks that work on many texts at once.

Texts are held end to end in one flat array. Their ``bounds`` give the position at which each
begins, followed by the total length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working arrays are a small multiple of this, or of the longest single text.
CHUNK_BYTES = 2 << 20

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Divide items, keeping each whole, into portions whose sizes add up to about ``limit``."""
    edges = np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*edges.tolist(), len(sizes)])
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """A task's rows, in batches that hold about ``limit`` bytes of ``column``."""
    for batch in batches:
        for rows in portions(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[rows]


def text_udf(function: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """A UDF that passes chunks of texts, and the same rows of other columns, to ``function``."""

    def in_chunks(texts, *others):
        sizes = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [
                function(texts[rows], *(other[rows] for other in others))
                for rows in portions(sizes, CHUNK_BYTES)
            ]
        )

    return F.arrow_udf(in_chunks, returns)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of items of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def changes(values: np.ndarray) -> np.ndarray:
    """Mark the first value and each that differs from the one before."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + size)``, one range after the other."""
    shifts = (starts - sizes.cumsum() + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Group flat values into one list per item."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def flat_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between spaces and the bytes 9 to 13 in texts without nulls, and their bounds."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    filled = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values if filled.all() else parts.values.filter(filled)
    return words.view(pa.binary()), sizes_to_offsets(filled)[parts.offsets.to_numpy()]


def join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Each item's words, joined by single spaces."""
    return pc.binary_join(list_array(words, bounds), pa.scalar(b" "))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[coded.indices.to_numpy()]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers, one to one."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def range_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark the positions below ``length`` that lie in any range ``[start, end)``."""
    depth = np.zeros(length + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.subtract.at(depth, ends, 1)
    return depth.cumsum(dtype=np.int32)[:-1] > 0


def find_nonzero_runs(
    marks: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The item, and the start and end within it, of each longest run of one value that is not 0."""
    fresh = np.append(changes(marks), True)
    fresh[bounds] = True
    edges = np.flatnonzero(fresh)
    wanted = np.flatnonzero(marks[edges[:-1]])
    items = np.searchsorted(bounds, edges[wanted], "right") - 1
    return items, edges[wanted] - bounds[items], edges[wanted + 1] - bounds[items]
