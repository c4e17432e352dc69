"""Approximate distinct player counts using sketches that can be merged across seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.operators.lines import is_clean

# 2^15 registers take at most 32 KB, and give a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def build_player_sketches(lines: DataFrame) -> DataFrame:
    """Count clean lines and build a HyperLogLog sketch of player ids per season and category."""
    return (
        lines.filter(is_clean())
        .groupBy("season", "category")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("player_id", _SKETCH_BITS).alias("player_sketch"),
        )
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per category and season, plus an all-season rollup (null season)."""
    return sketches.groupingSets(
        [["category", "season"], ["category"]], "category", "season"
    ).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("player_sketch")).alias("players"),
    )
