"""Exact k-nearest-neighbor search for low-dimensional points, without comparing all pairs.

1. Query points are deduplicated, so many duplicates cost no more than a single point.
2. The space is recursively split at quantiles into cells with a bounded number of points. The
   splits are stored as DataFrames, so this k-d tree can be any size.
3. Each point searches its own cell, giving an upper bound on the distance to its true neighbors.
4. It then searches only the other cells within that radius.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pressbox.functions import kernels
from pressbox.operators.skew import join_lookup
from pressbox.session import materialize

_MAX_FAN_OUT = 8
# Upper bound on the jitter that breaks ties along an axis to keep splits balanced.
_EPSILON = 1e-9


def nearest_neighbors(points: DataFrame, k: int, cell_points: int = 1_000) -> DataFrame:
    """Find the ``k`` nearest neighbors of each ``id`` by Euclidean distance, excluding itself.

    ``point`` is an array of doubles, all at roughly unit scale. The result has ``id``,
    ``neighbor_rank``, ``neighbor_id`` and ``distance``.
    """
    # A point is its own nearest neighbor, so search for k + 1. Further duplicates cannot matter.
    search_k = k + 1
    duplicate_rank = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    ranked_points = points.withColumns(
        {"copy_no": duplicate_rank, "root": F.lit(0).cast("bigint")}
    )
    candidates = materialize(ranked_points.where(F.col("copy_no") <= search_k))
    candidates, levels = _partition_into_cells(
        candidates, max(cell_points, 4 * search_k)
    )
    queries = candidates.where("copy_no = 1")

    unbounded_queries = queries.withColumn("radius", F.lit(math.inf))
    local_neighbors = materialize(
        _search_cells(unbounded_queries, candidates, search_k, ["cell"])
    )
    radius = F.when(F.count("*") == search_k, F.max("distance")).otherwise(math.inf)
    bounded_queries = queries.join(
        local_neighbors.groupBy("id").agg(radius.alias("radius")), "id"
    )
    query_cells = materialize(_find_candidate_cells(bounded_queries, levels))
    cross_cell_neighbors = _search_in_batches(
        query_cells, candidates, search_k, shift_size=4 * cell_points
    )

    distance_window = Window.partitionBy("id").orderBy("distance", "neighbor_id")
    neighbor_lists = (
        local_neighbors.union(cross_cell_neighbors)
        .withColumn("place", F.row_number().over(distance_window))
        .where(F.col("place") <= search_k)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbor_id"))).alias(
                "found"
            )
        )
        .join(queries, "id")
        .select("point", "found")
    )
    top_neighbors = F.slice(
        F.filter("found", lambda neighbor: neighbor.neighbor_id != F.col("id")), 1, k
    )
    return (
        points.join(neighbor_lists, "point", "left")
        .select("id", F.posexplode(top_neighbors))
        .select(
            "id",
            (F.col("pos") + 1).alias("neighbor_rank"),
            "col.neighbor_id",
            "col.distance",
        )
    )


def _partition_into_cells(
    points: DataFrame, cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with a ``cell`` assigned, and one DataFrame of splits per tree level."""
    cell_size, num_dimensions = points.agg(F.count("*"), F.max(F.size("point"))).first()
    jitter = (F.xxhash64("id") / 2.0**64) * _EPSILON
    points = points.withColumn("cell", F.col("root"))
    levels = []
    while cell_size > cell_points:
        fan_out = min(_MAX_FAN_OUT, math.ceil(cell_size / cell_points))
        quantiles = [i / fan_out for i in range(1, fan_out)]
        candidate_splits = [
            F.struct(
                F.stddev_pop(F.col("point")[axis]).alias("spread"),
                F.lit(axis).alias("axis"),
                F.percentile_approx(
                    F.col("point")[axis] + jitter, quantiles, 1_000
                ).alias("cuts"),
            )
            for axis in range(num_dimensions)
        ]
        best_splits = points.groupBy("cell").agg(
            F.array_max(F.array(*candidate_splits)).alias("split")
        )
        levels.append(
            materialize(best_splits.select("cell", "split.axis", "split.cuts"))
        )
        child_cell = _child_cell_id(
            _split_index(F.col("point")[F.col("axis")] + jitter)
        )
        points = points.join(levels[-1], "cell", "left").withColumn("cell", child_cell)
        points = points.drop("axis", "cuts")
        cell_size = math.ceil(cell_size / fan_out)
    return (materialize(points) if len(levels) > 1 else points), levels


def _find_candidate_cells(queries: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Return one row per query point and cell within its radius, excluding its own cell."""
    query_cells = queries.where("radius > 0").select(
        "id",
        "point",
        "radius",
        F.col("cell").alias("home"),
        F.col("root").alias("cell"),
    )
    coordinate = F.col("point")[F.col("axis")]
    search_radius = F.col("radius") + _EPSILON
    for splits in levels:
        child_cells = F.sequence(
            _child_cell_id(_split_index(coordinate - search_radius)),
            _child_cell_id(_split_index(coordinate + search_radius)),
        )
        query_cells = query_cells.join(splits, "cell").withColumn(
            "cell", F.explode(child_cells)
        )
        query_cells = query_cells.drop("axis", "cuts")
    return query_cells.where("cell != home").drop("home")


def _search_in_batches(
    query_cells: DataFrame, candidates: DataFrame, k: int, shift_size: int
) -> DataFrame:
    """Search cells, salting queries into batches of about ``shift_size`` to bound group size."""
    batch_counts = query_cells.groupBy("cell").agg(
        F.ceil(F.count("*") / shift_size).alias("shifts")
    )
    salt = F.pmod(F.xxhash64("id"), "shifts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shifts") - 1))
    salted_queries = join_lookup(query_cells, batch_counts, ["cell"]).withColumn(
        "shift", salt
    )
    replicated_candidates = candidates.join(batch_counts, "cell").withColumn(
        "shift", all_salts
    )
    return _search_cells(salted_queries, replicated_candidates, k, ["cell", "shift"])


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, keys: list[str]
) -> DataFrame:
    def group_by_keys(df: DataFrame, *columns: str) -> GroupedData:
        """Group by ``keys``, re-aliasing columns to avoid ambiguity as both sides share lineage."""
        return df.select(*keys, *columns).toDF(*keys, *columns).groupBy(*keys)

    return (
        group_by_keys(queries, "id", "point", "radius")
        .cogroup(group_by_keys(candidates, "id", "point"))
        .applyInPandas(
            lambda query_pdf, candidate_pdf: kernels.find_nearest_neighbors(
                query_pdf, candidate_pdf, k
            ),
            "id bigint, neighbor_id bigint, distance double",
        )
    )


def _split_index(coordinate: Column) -> Column:
    return F.size(F.filter("cuts", lambda boundary: boundary < coordinate))


def _child_cell_id(child_index: Column) -> Column:
    return F.col("cell") * _MAX_FAN_OUT + child_index
