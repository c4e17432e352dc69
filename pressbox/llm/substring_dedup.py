"""Remove every occurrence of word sequences that are duplicated in the corpus.

Word windows are packed into super-k-mers and shuffled into buckets by minimiser. Each bucket is
then unpacked and sorted to get an exact count of every window.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from pressbox.llm.arrays import (
    sizes_to_offsets,
    changes,
    flat_words,
    join_words,
    concat_ranges,
    text_udf,
)
from pressbox.llm.frames import join_results, text_bytes
from pressbox.llm.scratch import workspace
from pressbox.llm.super_kmers import (
    WORD_CODEC,
    mark_covered_units,
    mark_windows,
    partition,
    collect_ranges_by_document,
)


def remove_repeated_words(
    docs: DataFrame, window: int = 35, max_bucket_size: int = 64
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on spaces and ASCII characters 9 to 13, and compared without normalization.
    Duplicates may be within one document and are detected on the original input. Adds ``n_words``,
    ``n_removed`` and ``kept_text``, the remaining words joined by single spaces.
    ``max_bucket_size`` only tunes bucket size and never affects the result.

    Null or blank texts have no words, and texts shorter than ``window`` keep all their words. Ids
    are not compared, so no tie-breaking is needed, and duplicate rows count as copies like any
    other. Texts are searched in full regardless of length. Empty input returns no rows.
    """
    with workspace(docs.sparkSession) as materialize:
        pieces, duplicates, originals = partition(
            docs, WORD_CODEC, window, max_bucket_size, materialize
        )
        duplicate_windows = mark_windows(
            pieces, window, partial(_mark_duplicate_windows, window=window)
        )
        removal_ranges = collect_ranges_by_document(
            duplicate_windows, duplicates, originals
        )
    remove_udf = text_udf(
        partial(_remove_ranges, window=window),
        "struct<all: long, gone: long, kept: binary>",
    )

    def build_output_columns(removals: Column) -> dict[str, Column]:
        result = remove_udf(text_bytes(), removals["ranges"])
        return {
            "n_words": result["all"],
            "n_removed": result["gone"],
            "kept_text": result["kept"].cast("string"),
        }

    return join_results(docs, removal_ranges, build_output_columns)


def _mark_duplicate_windows(pieces: pa.RecordBatch, window: int) -> np.ndarray:
    """Sort the dictionary-encoded windows of complete buckets and mark all that are duplicated."""
    words, offsets = flat_words(pieces["text"])
    word_ids = words.dictionary_encode().indices.to_numpy()
    window_counts = np.diff(offsets) - window + 1
    rows = sliding_window_view(word_ids, window)[
        concat_ranges(offsets[:-1], window_counts)
    ]
    windows = rows.view(f"V{window * word_ids.itemsize}").ravel()

    order = windows.argsort(kind="stable")
    is_group_start = changes(windows[order])
    copies = pieces["copies"].to_numpy().repeat(window_counts)[order]
    counts = np.add.reduceat(copies, np.flatnonzero(is_group_start))
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[order] = counts[is_group_start.cumsum() - 1] > 1
    return is_duplicate


def _remove_ranges(texts: pa.Array, listed: pa.Array, window: int) -> pa.Array:
    words, offsets = flat_words(texts)
    is_removed = mark_covered_units(listed, offsets, window)
    cumulative_removed = sizes_to_offsets(is_removed)[offsets]
    kept_text = join_words(words.filter(~is_removed), offsets - cumulative_removed)
    columns = [np.diff(offsets), np.diff(cumulative_removed), kept_text]
    return pa.StructArray.from_arrays(columns, ["all", "gone", "kept"])
