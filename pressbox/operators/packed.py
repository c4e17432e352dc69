"""Shuffle full stat line tables as compressed columnar blocks.

A stat line takes a few bytes in Parquet, but about 50 as a shuffle row, and as many again on every
spill. Here each task serializes its rows for a bucket into small Parquet blocks. The bucket count
scales with the row count, so task size is independent of table size.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import GAME_KEY

# Pickle this module by value so that executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows that a task holds in memory at a time.
TASK_ROWS = 500_000

ArrowTransform = Callable[[pa.Table], pa.Table]


def sum_by_group(
    rows: DataFrame,
    sum_cols: Sequence[str],
    keep: ArrowTransform,
    together: Sequence[str] = (),
) -> DataFrame:
    """Sum the 64-bit integer ``sum_cols`` of game rows, grouping by all other columns.

    ``keep`` filters the aggregated groups in each bucket. Groups from the same game with equal
    ``together`` columns share a bucket. ``rows`` is scanned twice, the first time only for counts.
    """
    keys = [name for name in rows.columns if name not in sum_cols]

    def aggregate_table(table: pa.Table) -> pa.Table:
        group_cols = [name for name in table.column_names if name not in sum_cols]
        sums = table.group_by(group_cols, use_threads=False).aggregate(
            [(c, "sum") for c in sum_cols]
        )
        reordered = sums.select([*group_cols, *(f"{name}_sum" for name in sum_cols)])
        return reordered.rename_columns([*group_cols, *sum_cols])

    def merge_and_filter(blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        if tables := list(blocks):
            yield keep(aggregate_table(pa.concat_tables(tables)))

    bucket, buckets = _assign_game_buckets(rows, together or keys)
    return _shuffle_by_bucket(
        rows.select(*keys, *sum_cols, bucket.alias("bucket")),
        buckets,
        aggregate_table,
        merge_and_filter,
    )


def repartition_by_range(rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Range-partition by an integer ``key`` into at most ``num_partitions`` of similar size."""
    probabilities = [i / num_partitions for i in range(1, num_partitions)]
    boundaries = (
        sorted(set(rows.approxQuantile(key, probabilities, 0.1 / num_partitions)))
        if probabilities
        else []
    )
    if not boundaries:
        return rows.coalesce(1)
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=key, outputCol="bucket"
    )
    bucketed = bucketizer.transform(rows).withColumn(
        "bucket", F.zeroifnull("bucket").cast("int")
    )
    return _shuffle_by_bucket(bucketed, len(boundaries) + 1)


def _assign_game_buckets(
    rows: DataFrame, together: Sequence[str]
) -> tuple[Column, int]:
    """Return the bucket id expression and the number of buckets.

    Small seasons share a bucket, and large ones span several. Whole games compress best, so games
    are split across buckets only in a season that contains an oversized game.
    """
    game_sizes = rows.groupBy(*GAME_KEY).agg(F.count("*").alias("size"))
    season_sizes = (
        game_sizes.groupBy("season").agg(F.sum("size"), F.max("size")).collect()
    )
    bucket = F.when(F.lit(False), 0)
    buckets = 0
    remaining_capacity = 0
    for season, row_count, max_game_rows in season_sizes:
        num_season_buckets = math.ceil(row_count / TASK_ROWS)
        if row_count > remaining_capacity:
            buckets = buckets + num_season_buckets
            remaining_capacity = TASK_ROWS
        remaining_capacity -= row_count
        key_hash = F.xxhash64(
            *(together if max_game_rows > TASK_ROWS // 10 else GAME_KEY)
        )
        bucket_id = (
            buckets - num_season_buckets + F.pmod(key_hash, F.lit(num_season_buckets))
        )
        bucket = bucket.when(F.col("season").eqNullSafe(season), bucket_id)
    return bucket.cast("int"), max(buckets, 1)


def _shuffle_by_bucket(
    rows: DataFrame,
    buckets: int,
    combiner: ArrowTransform = lambda table: table,
    reducer: Callable[[Iterator[pa.Table]], Iterator[pa.Table]] = iter,
) -> DataFrame:
    """Shuffle rows using ``bucket`` as the partition id, and drop that column."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            table = combiner(table).combine_chunks().sort_by("bucket")
            bucket_ids, sizes = np.unique(
                table["bucket"].to_numpy(), return_counts=True
            )
            table = table.drop_columns("bucket")
            blocks = [
                _serialize_table(table.slice(*span))
                for span in zip(sizes.cumsum() - sizes, sizes)
            ]
            yield pa.record_batch(
                {"bucket": bucket_ids, "block": pa.array(blocks, pa.binary())}
            )

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            pq.ParquetFile(block.as_buffer())
            for batch in batches
            for block in batch["block"]
        )
        for table in reducer(file.read(use_threads=False) for file in files):
            yield from table.to_batches(10_000)

    blocks = rows.mapInArrow(serialize, "bucket int, block binary")
    return blocks.repartitionById(buckets, "bucket").mapInArrow(
        deserialize, rows.drop("bucket").schema
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= TASK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="zstd", write_statistics=False)
    return sink.getvalue().to_pybytes()
