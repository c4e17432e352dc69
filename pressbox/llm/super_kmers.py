"""Co-locate identical windows of a corpus in small buckets without shuffling every window.

A window is a fixed number of units (bytes or words). Its minimiser is the shorter substring with
the smallest hash, so identical windows have the same minimiser. Consecutive windows usually share
a minimiser and are shuffled to its bucket as one string, a super-k-mer (Li et al., "Memory
Efficient Minimum Substring Partitioning", 2013). Hashes are only used to assign buckets; matching
within a bucket compares the actual contents.

Three optimizations limit shuffle volume and bucket size without losing any matches:

- Identical strings are deduplicated, map-side too, into their first occurrence and a count.
- Minimisers are counted first, so a super-k-mer that would be alone in its bucket is not shuffled.
- Super-k-mers in a skewed bucket are split again with longer, more selective minimisers. The last
  minimiser is the window itself, so deduplication removes any remaining skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    changes,
    rebatch_by_bytes,
    range_mask,
    flat_bytes,
    flat_words,
    hash_words,
    join_words,
    portions,
    concat_ranges,
    mix_hash64,
    find_nonzero_runs,
)
from pressbox.llm.frames import DOC_KEY, select_with_key, union_all, text_bytes
from pressbox.llm.scratch import Materializer, keep, workspace

# A string's position in the corpus. Sorting by these columns gives corpus order.
POSITION_KEY = (*DOC_KEY, "start")

_SPANS_SCHEMA = "doc_id long, variant long, start long, end long"
_RUNS_SCHEMA = "string long, minimiser long, offset int, size int, occurrences int"
_SUPER_KMERS_SCHEMA = f"{_SPANS_SCHEMA}, copies long, minimiser long, crowd long, occurrences int, text binary"

# Windows per block when computing minimisers, chosen so that the arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
# Repetitive text has a single minimiser throughout, so runs are split after this many windows.
_MAX_RUN_LENGTH = 256
# Target size in bytes for a batch of complete buckets.
_BUCKET_BYTES = 1 << 20


class UnitCodec(NamedTuple):
    """Functions to split texts into units, hash the units, and join them back into texts."""

    split: Callable
    hash: Callable
    join: Callable


BYTE_CODEC = UnitCodec(flat_bytes, np.asarray, binary_array)
WORD_CODEC = UnitCodec(flat_words, hash_words, join_words)


class SuperKmerTables(NamedTuple):
    """Output of ``partition``. Each table has the document key and a string's ``[start, end)`` range.

    ``pieces`` holds the super-k-mers, with their ``text``, ``minimiser``, bucket size (``crowd``),
    number of minimiser ``occurrences``, and the number of ``copies`` each row represents.
    ``echoes`` holds the strings removed as duplicates, and ``originals`` holds the first
    occurrences of those strings.
    """

    pieces: DataFrame
    echoes: DataFrame
    originals: DataFrame


def partition(
    docs: DataFrame,
    units: UnitCodec,
    window: int,
    max_bucket_size: int,
    materialize: Materializer,
) -> SuperKmerTables:
    """Split documents into super-k-mers, with at most about ``max_bucket_size`` per minimiser."""
    if window < 1:
        raise ValueError("A window needs a length of 1 at least")
    super_kmer_dfs = []
    duplicate_dfs = []
    original_dfs = []

    def deduplicate(strings: DataFrame, *extra_keys: str) -> DataFrame:
        distinct_df = materialize(
            strings.groupBy("text", *extra_keys)
            .agg(
                F.min(F.struct(*POSITION_KEY, "end")).alias("first"),
                F.sum("copies").alias("copies"),
            )
            .select("first.*", "copies", *extra_keys, "text")
            .withColumn("string", F.monotonically_increasing_id())
        )
        duplicate_dfs.append(
            strings.select(*POSITION_KEY, "end").subtract(
                distinct_df.select(*POSITION_KEY, "end")
            )
        )
        original_dfs.append(
            distinct_df.filter("copies > 1").select(*POSITION_KEY, "end")
        )
        return distinct_df

    # Byte length is an upper bound on word count; ranges are clipped to the actual length later.
    initial_cols = {
        "start": F.lit(0),
        "end": F.octet_length("text"),
        "copies": F.lit(1),
    }
    strings = select_with_key(
        docs,
        text=text_bytes(),
        **{name: initial_cols[name].cast("long") for name in initial_cols},
    )
    strings = strings.filter(F.col("end") >= window)
    for length in sorted({max(1, window // 3), max(1, 3 * window // 4), window}):
        super_kmers = _extract_shared_super_kmers(
            deduplicate(strings), units, window, length, materialize
        )
        super_kmer_dfs.append(super_kmers.filter(F.col("crowd") <= max_bucket_size))
        strings = super_kmers.filter(F.col("crowd") > max_bucket_size)
        if strings.isEmpty():
            break
    else:
        super_kmer_dfs.append(
            deduplicate(strings, "minimiser", "crowd", "occurrences").drop("string")
        )
    return SuperKmerTables(
        union_all(super_kmer_dfs), union_all(duplicate_dfs), union_all(original_dfs)
    )


def mark_windows(
    super_kmers: DataFrame,
    window: int,
    predicate: Callable[[pa.RecordBatch], np.ndarray],
    batch_bytes: int = _BUCKET_BYTES,
) -> DataFrame:
    """Repartition super-k-mers by minimiser and return the window ranges flagged by ``predicate``.

    ``predicate`` receives a batch of complete buckets, each sorted by text and position, and returns
    one flag per window of each super-k-mer. Buckets are ordered by size, so those in a batch are
    similarly sized. Each batch holds about ``batch_bytes`` of text.
    """

    def find_flagged_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches, batch_bytes):
            starts = batch["start"].to_numpy()
            window_offsets = sizes_to_offsets(
                batch["end"].to_numpy() - starts - window + 1
            )
            rows, run_starts, run_ends = find_nonzero_runs(
                predicate(batch), window_offsets
            )
            spans = batch.select(DOC_KEY).take(rows)
            spans = spans.append_column("start", pa.array(starts[rows] + run_starts))
            yield spans.append_column(
                "end", pa.array(starts[rows] + run_ends + window - 1)
            )

    return (
        super_kmers.repartition("minimiser")
        .sortWithinPartitions("crowd", "minimiser", "text", *POSITION_KEY)
        .mapInArrow(find_flagged_spans, _SPANS_SCHEMA)
    )


def collect_ranges_by_document(*tables: DataFrame) -> DataFrame:
    """Collect each document's ``ranges`` into an array and persist the result."""
    ranges_col = F.collect_list(F.struct("start", "end")).alias("ranges")
    return keep(union_all(tables).groupBy(*DOC_KEY).agg(ranges_col))


def mark_covered_units(ranges: pa.Array, bounds: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the units covered by ``ranges``, ignoring texts shorter than a window."""
    sizes = np.diff(bounds)
    rows = np.arange(len(sizes)).repeat(ranges.value_lengths().fill_null(0).to_numpy())
    max_ends = np.where(sizes >= window, sizes, 0)[rows]
    starts, ends = (
        np.minimum(field.to_numpy(), max_ends) for field in ranges.flatten().flatten()
    )
    return range_mask(bounds[-1], bounds[rows] + starts, bounds[rows] + ends)


def hash_windows(symbols: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return a 64-bit hash of the window at each offset in ``starts``, which must be ascending."""
    blocks = np.split(starts, np.flatnonzero(changes(starts // _BLOCK_SIZE))[1:])
    return np.concatenate(
        [
            _hash_kmers(symbols[block[0] : block[-1] + window], window)[
                block - block[0]
            ]
            for block in blocks
        ]
    )


def _extract_shared_super_kmers(
    strings: DataFrame,
    units: UnitCodec,
    window: int,
    length: int,
    materialize: Materializer,
) -> DataFrame:
    """Extract the super-k-mers whose minimiser of ``length`` units occurs more than once."""
    find_runs = partial(_find_runs, units=units, window=window, length=length)
    with workspace(strings.sparkSession) as materialize_temp:
        runs = materialize_temp(
            strings.select("string", "text").mapInArrow(find_runs, _RUNS_SCHEMA)
        )
        bucket_sizes = materialize_temp(
            runs.groupBy("minimiser")
            .agg(F.count("*").alias("crowd"), F.sum("occurrences").alias("total"))
            .filter("total > 1")
        )
        runs_col = F.collect_list(
            F.struct("minimiser", "crowd", "occurrences", "offset", "size")
        )
        shared_runs = materialize(
            runs.join(bucket_sizes, "minimiser")
            .groupBy("string")
            .agg(runs_col.alias("runs"))
        )
    return materialize(
        strings.join(shared_runs, "string").mapInArrow(
            partial(_slice_super_kmers, units=units), _SUPER_KMERS_SCHEMA
        )
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], units: UnitCodec, window: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Find runs of windows that share a minimiser, and count its ``occurrences`` in each run.

    Identical windows share an occurrence only if they start at the same position, so a minimiser
    that occurs once in the whole corpus cannot belong to a duplicate window.
    """
    for batch in rebatch_by_bytes(batches):
        values, bounds = units.split(batch["text"])
        symbols = units.hash(values)
        rows, starts, sizes, minimisers = _minimiser_runs(
            symbols, bounds, window, length
        )
        offsets = starts - bounds[rows]
        is_run_start = (
            changes(minimisers) | changes(rows) | changes(offsets // _MAX_RUN_LENGTH)
        )
        run_bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        yield pa.record_batch(
            {
                "string": batch["string"].take(rows[is_run_start]),
                "minimiser": minimisers[is_run_start].view(np.int64),
                "offset": offsets[is_run_start].astype(np.int32),
                "size": (
                    np.diff(sizes_to_offsets(sizes)[run_bounds]) + window - 1
                ).astype(np.int32),
                "occurrences": np.diff(run_bounds).astype(np.int32),
            }
        )


def _minimiser_runs(
    symbols: np.ndarray, bounds: np.ndarray, window: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, first window, window count and hash of each minimiser occurrence."""
    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_window_start = range_mask(len(symbols), bounds[:-1], start_limits)
    is_text_start = np.zeros(len(symbols) + 1, bool)
    is_text_start[bounds] = True
    index_bits = np.uint64((_BLOCK_SIZE + window).bit_length())
    starts = [np.empty(0, np.int64)]
    minimisers = [np.empty(0, np.uint64)]
    for block_start in range(0, len(symbols) - window + 1, _BLOCK_SIZE):
        hashes = _hash_kmers(
            symbols[block_start : block_start + _BLOCK_SIZE + window - 1], length
        )
        # Pack the index into the low bits so that the minimum hash also gives its first position.
        packed_hashes = hashes << index_bits | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_reduce(packed_hashes, window - length + 1, np.minimum)
        block = slice(block_start, block_start + len(minima))
        run_offsets = np.flatnonzero(
            (changes(minima) | is_text_start[block]) & is_window_start[block]
        )
        starts.append(block_start + run_offsets)
        minimisers.append(hashes[minima[run_offsets] % (np.uint64(1) << index_bits)])
    run_starts = np.concatenate(starts)
    rows = np.searchsorted(bounds, run_starts, "right") - 1
    run_ends = np.minimum(np.append(run_starts, len(symbols))[1:], start_limits[rows])
    return rows, run_starts, run_ends - run_starts, np.concatenate(minimisers)


def _hash_kmers(symbols: np.ndarray, length: int) -> np.ndarray:
    symbols_u64 = symbols.astype(np.uint64)
    return mix_hash64(
        _sliding_reduce(
            symbols_u64, length, lambda left, right: mix_hash64(left) + right
        )
    )


def _sliding_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by combining two possibly overlapping halves."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _slice_super_kmers(
    batches: Iterator[pa.RecordBatch], units: UnitCodec
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, limit=_BUCKET_BYTES):
        values, bounds = units.split(batch["text"])
        rows = np.arange(len(batch)).repeat(batch["runs"].value_lengths().to_numpy())
        runs = batch["runs"].flatten()
        minimisers, bucket_sizes, occurrences, offsets, sizes = map(
            np.asarray, runs.flatten()
        )
        starts = batch["start"].to_numpy()[rows] + offsets
        for chunk in portions(sizes, _BUCKET_BYTES):
            indices = concat_ranges(bounds[rows[chunk]] + offsets[chunk], sizes[chunk])
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows[chunk]) for name in DOC_KEY},
                    "start": starts[chunk],
                    "end": starts[chunk] + sizes[chunk],
                    "copies": batch["copies"].take(rows[chunk]),
                    "minimiser": minimisers[chunk],
                    "crowd": bucket_sizes[chunk],
                    "occurrences": occurrences[chunk],
                    "text": units.join(
                        values.take(indices), sizes_to_offsets(sizes[chunk])
                    ),
                }
            )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted super-k-mers on bucket boundaries, buffering the last bucket for the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in rebatch_by_bytes(batches, limit=limit // 4):
        pending.append(batch)
        if sum(buffered["text"].nbytes for buffered in pending) < limit:
            continue
        batch = pa.concat_batches(pending)
        last_bucket_start = int(
            np.flatnonzero(changes(batch["minimiser"].to_numpy()))[-1]
        )
        pending = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    if pending:
        yield pa.concat_batches(pending)
