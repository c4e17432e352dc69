"""Deduplicate byte substrings with suffix arrays, keeping the first occurrence in the corpus.

A suffix array over the whole corpus would not fit on one machine. Suffixes with the same leading
bytes share a minimiser, so a separate suffix array is built for each minimiser bucket. Matching
suffixes are adjacent in that array, and all but the earliest are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from pressbox.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    changes,
    flat_bytes,
    list_array,
    portions,
    concat_ranges,
    find_nonzero_runs,
    text_udf,
)
from pressbox.llm.frames import join_results, text_bytes
from pressbox.llm.scratch import workspace
from pressbox.llm.suffix_array import suffix_arrays
from pressbox.llm.super_kmers import (
    BYTE_CODEC,
    mark_covered_units,
    mark_windows,
    partition,
    collect_ranges_by_document,
    hash_windows,
)

# A batch of suffix arrays takes as many steps as its longest string, regardless of batch size.
# Most pieces need no suffix array, so prefilter large batches to leave enough to fill a build.
_SCREENED_BYTES, _INDEXED_BYTES = 8 << 20, 1 << 19

_OUTPUT_TYPES = {
    "n_bytes": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: long, end: long>>",
    "kept_bytes": "binary",
}


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, max_bucket_size: int = 64
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Substrings may overlap, never span
    documents, and are matched on the original input. Adds ``n_bytes``, ``n_removed``,
    ``removed_spans`` as maximal ``[start, end)`` ranges, and ``kept_bytes``, which may split a
    multi-byte character. ``max_bucket_size`` only tunes the size of each suffix array and never
    affects the result.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Null ids sort
    first. Different texts with the same id are ordered by hash, and duplicate rows count as one
    document and get the same result. Texts are searched in full regardless of length. Empty input
    returns no rows.
    """
    with workspace(docs.sparkSession) as materialize:
        pieces, duplicates, _ = partition(
            docs, BYTE_CODEC, length, max_bucket_size, materialize
        )
        mark_duplicates = partial(_mark_duplicate_windows, length=length)
        duplicate_windows = mark_windows(
            pieces, length, mark_duplicates, _SCREENED_BYTES
        )
        removal_ranges = collect_ranges_by_document(duplicate_windows, duplicates)
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _OUTPUT_TYPES.items()
    )
    remove_udf = text_udf(partial(_remove_ranges, length=length), f"struct<{fields}>")
    return join_results(
        docs,
        removal_ranges,
        lambda removals: {
            name: remove_udf(text_bytes(), removals["ranges"])[name]
            for name in _OUTPUT_TYPES
        },
    )


def _mark_duplicate_windows(pieces: pa.RecordBatch, length: int) -> np.ndarray:
    """Mark the windows of sorted pieces that have an earlier occurrence in their bucket.

    Among identical pieces, only the earliest is indexed. A bucket left with a single occurrence of
    its minimiser has no duplicate windows and needs no suffix array. Pieces whose window hashes are
    all unique, such as those sharing only a short boilerplate phrase, are also skipped.
    """
    texts = pieces["text"]
    window_counts = pc.binary_length(texts).to_numpy() - length + 1
    is_first = np.append(
        True, pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
    )
    bucket_ids = changes(pieces["minimiser"].to_numpy()).cumsum()
    occurrences = np.bincount(bucket_ids, pieces["occurrences"].to_numpy() * is_first)
    needs_index = is_first & (occurrences[bucket_ids] > 1)
    is_duplicate = ~is_first.repeat(window_counts)
    if needs_index.any():
        needs_index[np.flatnonzero(needs_index)] = _map_bucket_batches(
            _mark_duplicate_candidates, pieces.filter(needs_index), length
        )
    if needs_index.any():
        has_earlier_match = _map_bucket_batches(
            _mark_adjacent_duplicates, pieces.filter(needs_index), length
        )
        is_duplicate[needs_index.repeat(window_counts)] = has_earlier_match
    return is_duplicate


def _map_bucket_batches(
    step: Callable, pieces: pa.RecordBatch, length: int
) -> np.ndarray:
    """Apply ``step`` to batches of about ``_INDEXED_BYTES`` without splitting any bucket."""
    bucket_offsets = np.flatnonzero(
        np.append(changes(pieces["minimiser"].to_numpy()), True)
    )
    sizes = np.diff(
        sizes_to_offsets(pc.binary_length(pieces["text"]).to_numpy())[bucket_offsets]
    )
    row_slices = (
        slice(bucket_offsets[batch.start], bucket_offsets[batch.stop])
        for batch in portions(sizes, _INDEXED_BYTES)
    )
    return np.concatenate([step(pieces[row_slice], length) for row_slice in row_slices])


def _mark_duplicate_candidates(pieces: pa.RecordBatch, length: int) -> np.ndarray:
    """Mark pieces that contain a repeated window hash. This prefilter has no false negatives."""
    data, offsets = flat_bytes(pieces["text"])
    window_counts = np.diff(offsets) - length + 1
    hashes = hash_windows(data, concat_ranges(offsets[:-1], window_counts), length)
    _, hash_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return np.logical_or.reduceat(
        counts[hash_ids] > 1, sizes_to_offsets(window_counts)[:-1]
    )


def _mark_adjacent_duplicates(pieces: pa.RecordBatch, length: int) -> np.ndarray:
    """Mark all but the earliest of the adjacent suffixes that share a ``length``-byte prefix."""
    data, offsets = flat_bytes(pieces["text"])
    window_counts = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    window_by_position = np.full(len(data), -1)
    window_by_position[starts] = np.arange(len(starts))

    bucket_offsets = offsets[np.append(changes(pieces["minimiser"].to_numpy()), True)]
    sorted_windows = window_by_position[suffix_arrays(data, bucket_offsets)]
    sorted_windows = sorted_windows[sorted_windows >= 0]
    prefixes = sliding_window_view(data, length)[starts[sorted_windows]]
    is_group_start = changes(prefixes.view(f"V{length}").ravel())

    position_keys = concat_ranges(_rank_by_position(pieces) * len(data), window_counts)[
        sorted_windows
    ]
    earliest_keys = np.minimum.reduceat(position_keys, np.flatnonzero(is_group_start))
    is_duplicate = np.empty(len(starts), bool)
    is_duplicate[sorted_windows] = (
        position_keys > earliest_keys[is_group_start.cumsum() - 1]
    )
    return is_duplicate


def _rank_by_position(pieces: pa.RecordBatch) -> np.ndarray:
    doc_ids = pieces["doc_id"]
    sort_keys = (
        pieces["start"],
        pieces["variant"],
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
    )
    return np.lexsort(
        [key.to_numpy(zero_copy_only=False) for key in sort_keys]
    ).argsort()


def _remove_ranges(texts: pa.Array, listed: pa.Array, length: int) -> pa.Array:
    data, offsets = flat_bytes(texts)
    is_removed = mark_covered_units(listed, offsets, length)
    rows, starts, ends = find_nonzero_runs(is_removed, offsets)
    span_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    cumulative_removed = sizes_to_offsets(ends - starts)[span_offsets]
    spans = list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
    )
    kept_bytes = binary_array(data[~is_removed], offsets - cumulative_removed)
    columns = [np.diff(offsets), np.diff(cumulative_removed), spans, kept_bytes]
    return pa.StructArray.from_arrays(columns, list(_OUTPUT_TYPES))
