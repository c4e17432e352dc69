"""Joins, running sums and per-group operations that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.session import materialize

# Maximum number of rows from one group that a single task processes.
MAX_GROUP_ROWS = 1_000_000
# Exceeds any job's partition count, so coalescing to this number merges no partitions.
_SALT_RANGE = 2**30
# Approximate lookup rows per salt bucket. Each joined row is compared with all rows in its bucket.
_SLICE_ROWS = 32


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key to ``rows``, allowing Spark to split hot keys.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate on the join key keeps its own partitioning instead, which would pin all rows of a
    hot key to one task. A no-op coalesce hides that partitioning from the planner.
    """
    return rows.join(lookup.coalesce(_SALT_RANGE), list(join_keys), how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, group_cols: Sequence[str], join_key: str
) -> DataFrame:
    """Left join a lookup that is unique on ``group_cols`` and ``join_key``, salting large groups.

    The salt, added as ``slice``, is a hash of the join key; small groups stay colocated. The result
    is partitioned by ``group_cols`` and ``slice``, so aggregating within these needs no shuffle.
    Spark can still split a hot key. ``lookup`` is scanned twice, the first time only for counts.
    """
    salt_counts = lookup.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / _SLICE_ROWS).alias("slices")
    )
    large_groups = materialize(salt_counts.filter("slices > 1"))
    salt = F.pmod(F.xxhash64(join_key), F.coalesce("slices", F.lit(1)))
    rows, lookup = (
        side.join(large_groups, list(group_cols), "left")
        .withColumn("slice", salt)
        .drop("slices")
        for side in (rows, lookup)
    )
    partition_cols = [*group_cols, "slice"]
    lookup_aliases = {name: f"summary_{name}" for name in (*partition_cols, join_key)}
    partition_conditions = [
        F.col(name) == F.col(lookup_aliases[name]) for name in partition_cols
    ]
    # An equality would add the join key to the shuffle key and spread every group across partitions.
    key_condition = F.col(join_key).between(
        F.col(lookup_aliases[join_key]), F.col(lookup_aliases[join_key])
    )
    joined = rows.join(
        lookup.withColumnsRenamed(lookup_aliases),
        [*partition_conditions, key_condition],
        "left",
    )
    return joined.drop(*lookup_aliases.values())


def groups_fit_in_window(
    rows: DataFrame, group_cols: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> bool:
    """Return whether every group is small enough for a single window partition."""
    return rows.groupBy(*group_cols).count().filter(F.col("count") > max_rows).isEmpty()


def assign_range_blocks(
    rows: DataFrame, order_cols: Sequence[Column | str], rows_per_block: int
) -> DataFrame:
    """Range-partition into blocks of about ``rows_per_block`` rows, and add their id as ``block``.

    The boundaries come from a sample, so the result is materialized to keep them fixed.
    """
    partitioned = rows.repartitionByRange(
        rows.count() // rows_per_block + 1, *order_cols
    )
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def with_blockwise_running_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Mapping[str, Column],
) -> DataFrame:
    """Add running sums of ``sum_cols`` per group, without processing a whole group in one task.

    ``rows`` needs a ``block`` column that is non-decreasing along ``order_cols``. Running sums are
    computed within each block, then offset by the totals of the preceding blocks.
    """
    block_keys = [*group_cols, "block"]
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = rows.groupBy(*block_keys).agg(
        *(
            F.sum(F.sum(sum_cols[name])).over(offset_window).alias(f"{name}_offset")
            for name in sum_cols
        )
    )
    local_sums = rows.withColumns(
        {name: F.sum(column).over(running_window) for name, column in sum_cols.items()}
    )
    return (
        local_sums.join(offsets, block_keys, "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"{name}_offset") for name in sum_cols}
        )
        .select(*rows.drop("block").columns, *sum_cols)
    )
