"""Connected components for graphs of any size and shape.

Each task first contracts its local edges in bounded chunks. The remaining edges are merged by
alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014), which converge in a logarithmic number of iterations even for long chains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions import kernels
from pressbox.operators.skew import MAX_GROUP_ROWS, join_lookup
from pressbox.session import loop_state, materialize


def connected_components(
    edges: DataFrame,
    src_column: str,
    dst_column: str,
    within: Sequence[str] = (),
    chunk_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Label each connected ``node`` with its ``component`` (smallest node) and ``component_size``.

    The ``within`` columns group the edges into independent graphs.
    """
    within = list(within)

    def contract_partition(batches):
        for chunk in kernels.rebatch(batches, chunk_rows):
            yield kernels.contract_edges(chunk, within)

    oriented_edges = edges.where(F.col(src_column) != F.col(dst_column)).select(
        *within,
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    # Rebalancing keeps a small graph in one partition and splits a large one across many.
    oriented_edges = materialize(
        oriented_edges.hint("rebalance", *within).mapInPandas(
            contract_partition, oriented_edges.schema
        )
    )
    if not _is_star_forest(oriented_edges, within):
        oriented_edges = _contract_to_stars(oriented_edges, within)

    members = oriented_edges.select(
        *within, F.col("high").alias("node"), F.col("low").alias("component")
    )
    sizes = members.groupBy(*within, "component").agg(
        (F.count("*") + 1).alias("component_size")
    )
    return (
        join_lookup(members, sizes, [*within, "component"])
        .unionByName(sizes.withColumn("node", F.col("component")))
        .select(*within, "node", "component", "component_size")
    )


def _contract_to_stars(edges: DataFrame, within: list[str]) -> DataFrame:
    with loop_state(edges.sparkSession, cut_every=1) as persist_state:
        while True:
            edges = persist_state(_small_star(_large_star(edges, within), within))
            if _is_star_forest(edges, within):
                return materialize(edges)


def _with_min_neighbor(edges: DataFrame, within: list[str], endpoint: str) -> DataFrame:
    min_neighbors = edges.groupBy(*within, "high").agg(F.min("low").alias("lowest"))
    return join_lookup(
        edges, min_neighbors.withColumnRenamed("high", endpoint), [*within, endpoint]
    )


def _large_star(edges: DataFrame, within: list[str]) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbor, if any."""
    new_low = F.coalesce("lowest", "low").alias("low")
    return (
        _with_min_neighbor(edges, within, "low")
        .select(*within, "high", new_low)
        .distinct()
    )


def _small_star(edges: DataFrame, within: list[str]) -> DataFrame:
    """Connect each node and all its lower neighbors to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbor(edges, within, "high")
        .select(*within, new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, within: list[str]) -> bool:
    """Return whether every node with a lower neighbor has exactly one edge."""
    return (
        edges.unpivot(within, ["high", "low"], "end", "node")
        .groupBy(*within, "node")
        .agg(
            (F.bool_or(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
        )
        .where("unsettled")
        .isEmpty()
    )
