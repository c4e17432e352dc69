"""Publish the player tables as CSV, read them back, and run the career analysis on the export."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from pressbox import schemas
from pressbox.operators import careers, marts, players
from pressbox.session import cached, materialize, run_concurrently, use_small_tasks
from pressbox.sources.csv_files import read_csv, write_csv
from pressbox.sources.labels import index_by_label

_log = logging.getLogger(__name__)

VALUE_REPORT = "value_report"


class MalformedValueError(ValueError):
    """Raised in strict mode when a catalogued statistic has a non-numeric value."""


@dataclass(frozen=True)
class OutputSpec:
    """A published table's schema, transformation from the master table, and sort order."""

    schema: StructType
    derive: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()


OUTPUTS = {
    "player_season": OutputSpec(schemas.PLAYER_SEASONS, lambda master: master),
    "skill_stats": OutputSpec(
        schemas.SKILL_STATS, marts.skill_stats, (*marts.NAMED_SEASON_KEY, "school")
    ),
    "qb_stats": OutputSpec(schemas.QB_STATS, marts.qb_stats, marts.NAMED_SEASON_KEY),
    "defense_stats": OutputSpec(
        schemas.DEFENSE_STATS, marts.defense_stats, marts.NAMED_SEASON_KEY
    ),
}
ALL_OUTPUTS = tuple(OUTPUTS)


def report_values(
    bad_values: DataFrame, output_dir: str, *, strict: bool = False
) -> None:
    """Write a report of null and malformed values. If ``strict``, raise on malformed values."""
    write_csv(bad_values, f"{output_dir}/{VALUE_REPORT}")
    (malformed_count,) = (
        bad_values.filter("problem = 'malformed'").agg(F.sum("line_count")).first()
    )
    if malformed_count:
        message = f"{malformed_count} stat values are malformed; see {output_dir}/{VALUE_REPORT}"
        if strict:
            raise MalformedValueError(message)
        _log.warning(message)


def publish_tables(
    lines: DataFrame, output_dir: str, names: Sequence[str] = ALL_OUTPUTS
) -> None:
    """Build the master table once and overwrite each named output at ``output_dir/<name>``."""
    write_tables(
        _build_master_for_outputs(lines, names).rows,
        partial(_write_output, output_dir),
        names,
    )


def validate_and_publish(
    lines: DataFrame,
    output_dir: str,
    names: Sequence[str] = ALL_OUTPUTS,
    *,
    strict: bool = False,
) -> None:
    """Publish the tables and report invalid values from one scan. Strict mode validates first."""
    master = _build_master_for_outputs(lines, names)
    write_report = partial(report_values, master.bad_values, output_dir, strict=strict)
    write_outputs = partial(
        write_tables, master.rows, partial(_write_output, output_dir), names
    )
    if strict:
        write_report()
        write_outputs()
    else:
        run_concurrently(lines.sparkSession, write_report, write_outputs)


def write_tables(
    master: DataFrame,
    write: Callable[[str, DataFrame], None],
    names: Sequence[str] = ALL_OUTPUTS,
) -> None:
    """Compute the master table once and call ``write`` with each output's name and DataFrame."""
    if len(names) > 1:
        with use_small_tasks(master.sparkSession):
            master = materialize(master)

    def export_table(name: str) -> None:
        spec = OUTPUTS[name]
        # Materializing loses the partitioning. One range repartition serves both the mart's
        # aggregation and its sort.
        needs_repartition = spec.order and len(names) > 1
        output_df = spec.derive(
            master.repartitionByRange(*spec.order) if needs_repartition else master
        )
        # Cache because a global sort reads its input twice, first to sample the range boundaries.
        with cached(output_df) if spec.order and len(names) == 1 else nullcontext():
            write(name, output_df.orderBy(*spec.order) if spec.order else output_df)

    run_concurrently(
        master.sparkSession, *(partial(export_table, name) for name in names)
    )


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one published table with its declared schema."""
    return read_csv(spark, f"{output_dir}/{name}", OUTPUTS[name].schema)


def control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute row counts, player counts and sums per table and season, for reconciling a copy."""

    def read_row_totals(name: str) -> DataFrame:
        df = read_published(spark, output_dir, name)
        measure_cols = [
            f.name for f in df.drop("player_id").schema if f.dataType == LongType()
        ]
        row_total = F.expr(" + ".join(measure_cols)).alias("across")
        return df.select(
            F.lit(name).alias("output_name"), "season", "player_id", "games", row_total
        )

    return (
        reduce(DataFrame.union, map(read_row_totals, OUTPUTS))
        .groupBy("output_name", "season")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("player_id").alias("players"),
            F.sum("games").alias("games_sum"),
            F.sum("across").alias("measure_sum"),
        )
    )


def profile_receivers(spark: SparkSession, skill_stats_csv: str) -> DataFrame:
    """Build receiver profiles from a ``skill_stats`` CSV with column names or labels as headers."""
    csv_schema = schemas.SKILL_STATS
    seasons_df = read_csv(
        spark, skill_stats_csv, csv_schema, aliases=index_by_label(csv_schema.names)
    )
    return careers.build_receiver_profiles(seasons_df)


def _build_master_for_outputs(
    lines: DataFrame, names: Sequence[str]
) -> players.MasterTable:
    required_cols = {column for name in names for column in OUTPUTS[name].schema.names}
    return players.build_master_table(lines, columns=required_cols)


def _write_output(output_dir: str, name: str, rows: DataFrame) -> None:
    write_csv(rows, f"{output_dir}/{name}")
