"""Import or export a data folder of per-season CSV files, or rebuild its player tables.

    season_stats/season_stats_2019.csv      ratings/ratings_2019.csv
    games/games_2019_regular.csv            roster/roster_2019.csv
    cum_stats/ind_stats.csv, skill_pos_stats.csv, qb_stats.csv and def_stats.csv

Each path may be a single file (optionally compressed) or a folder of files. Datasets may also be
placed directly in the root folder. Column headers use the feed's labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampType

from pressbox.functions.values import JSON_NUMBER_PATTERN, try_parse_value
from pressbox.operators.players import player_seasons
from pressbox.plans import publish
from pressbox.schemas import INT, LONG, STAT_LINES
from pressbox.session import materialize, run_concurrently
from pressbox.sources import feeds, filesystem, folder_names
from pressbox.sources.csv_files import require_columns, write_csv, write_plain_csv
from pressbox.sources.csv_records import CsvRecords, Header, read_records
from pressbox.sources.labels import LINE_LABELS, label_of
from pressbox.sources.season_table import SeasonTable
from pressbox.sources.store import FeedStore

LINES_DATASET = "season_stats"
FEEDS = {"games": feeds.SCHEDULES, "ratings": feeds.RATINGS, "roster": feeds.ROSTERS}
DATASETS = (LINES_DATASET, *FEEDS)

# Paths where downstream consumers expect the four player tables.
OUTPUT_FOLDER = "cum_stats"
OUTPUT_FILES = {
    "player_season": "ind_stats.csv",
    "skill_stats": "skill_pos_stats.csv",
    "qb_stats": "qb_stats.csv",
    "defense_stats": "def_stats.csv",
}

# Prefix for the request key columns appended to each feed row on export.
REQUEST_PREFIX = "request."

# Matches a dataset's file or folder name, capturing the season and, for games, the season type.
_DATASET_NAME_PATTERN = r"(?:export=)?{}_(-?\d+)(?:_([^/]*?))?(?:\.csv(?:\.\w+)?)?"


class LayoutError(ValueError):
    """Raised when a data folder is missing required datasets or contains duplicates."""


def find_datasets(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return the paths of each dataset in the folder, ignoring unrecognized names."""
    paths_by_dataset = {}
    for dataset in DATASETS:
        matches = {
            f"{parent}/{name}": match.groups()
            for parent in (folder, f"{folder}/{dataset}")
            for name in filesystem.list_names(spark, parent)
            if (match := re.fullmatch(_DATASET_NAME_PATTERN.format(dataset), name))
        }
        counts = Counter(matches.values())
        if duplicates := [
            path for path, partition in matches.items() if counts[partition] > 1
        ]:
            raise LayoutError(
                f"These hold the same season; keep only one: {', '.join(duplicates)}"
            )
        if matches:
            paths_by_dataset[dataset] = list(matches)
    return paths_by_dataset


def import_folder(folder: str, store: FeedStore) -> None:
    """Import each dataset, overwriting the seasons present in the folder.

    Columns are matched by header, and seasons are parsed from file names. Integers may be
    formatted like ``21.0``. Unparseable feed values become null, and their raw text is preserved
    in ``fields``. Raises ``LayoutError`` if the folder contains no datasets.
    """
    _import_datasets(_require_datasets(store.spark, folder, DATASETS), store)


def rebuild_folder(folder: str, store: FeedStore, plain_files: bool = False) -> None:
    """Import a folder, then rebuild and overwrite its four player tables from all stored lines.

    A table is written as a single file if it already is one or ``plain_files`` is set, and as a
    folder of part files otherwise. Nothing else in the folder is modified.
    """
    _import_datasets(_require_datasets(store.spark, folder, [LINES_DATASET]), store)

    def write_table(name: str, df: DataFrame) -> None:
        path = f"{folder}/{OUTPUT_FOLDER}/{OUTPUT_FILES[name]}"
        _write(df.toDF(*map(label_of, df.columns)), path, plain_files)

    publish.write_tables(player_seasons(store.lines.read()), write_table)


def export_store(
    store: FeedStore, folder: str, *seasons: int, plain_files: bool = False
) -> None:
    """Export the given seasons (all by default), overwriting only those seasons' previous exports.

    Feed exports include every source field and every stored fetch.
    """
    task_builders = (
        partial(_build_export_tasks, store, dataset, folder, seasons, plain_files)
        for dataset in DATASETS
    )
    run_concurrently(
        store.spark,
        *(
            task
            for tasks in run_concurrently(store.spark, *task_builders)
            for task in tasks
        ),
    )


def compute_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals per dataset, season and populated field, for reconciling a copy.

    The totals are the row count, the non-null count (``filled``), the sum of the absolute values
    of numeric cells and the total length of non-numeric cells.
    """
    paths_by_dataset = find_datasets(spark, folder)

    def read_cells(dataset: str) -> DataFrame:
        records = _read_dataset(spark, dataset, paths_by_dataset.get(dataset, []))
        # Prepend a null sentinel entry so the same aggregation also counts rows.
        cells = F.array_prepend(
            F.map_entries(_build_field_map(records, dataset)), F.lit(None)
        )
        return records.rows.select(F.lit(dataset), "season", F.inline(cells))

    cell_dfs = run_concurrently(
        spark, *(partial(read_cells, dataset) for dataset in DATASETS)
    )
    is_number = F.col("cell").rlike(rf"\A{JSON_NUMBER_PATTERN}\z")
    abs_value = F.when(is_number, F.abs(F.col("cell").try_cast("double"))).otherwise(
        0.0
    )
    totals = materialize(
        reduce(DataFrame.union, cell_dfs)
        .toDF("dataset", "season", "field_name", "cell")
        .groupBy("dataset", "season", "field_name")
        .agg(
            F.expr("count_if(cell IS NOT NULL OR field_name IS NULL) AS filled"),
            F.sum(abs_value).alias("number_total"),
            F.sum(F.when(~is_number, F.length("cell")).otherwise(0)).alias(
                "text_length"
            ),
        )
    )
    row_counts = totals.filter("field_name IS NULL").selectExpr(
        "dataset", "season", "filled AS row_count"
    )
    field_totals = totals.filter("field_name IS NOT NULL AND filled > 0").join(
        row_counts, ["dataset", "season"]
    )
    return field_totals.select(*totals.columns[:3], "row_count", *totals.columns[3:])


def compute_output_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the column position, row count and sum per player table, season and ``header``.

    Identifier columns have a null total.
    """

    def read_cells(file_name: str) -> DataFrame:
        records = read_records(
            spark, [filesystem.escape_glob(f"{folder}/{OUTPUT_FOLDER}/{file_name}")]
        )
        cells = F.arrays_zip(
            records.by_layout(records.headers, "string").alias("header"), "cells"
        )
        season = _get_cell(
            records, [header.index("season") for header in records.headers]
        ).cast(INT)
        return records.rows.select(F.lit(file_name), season, F.posexplode(cells))

    cell_dfs = run_concurrently(
        spark, *(partial(read_cells, file_name) for file_name in OUTPUT_FILES.values())
    )
    amount = F.when(~F.col("cell.header").isin(*LINE_LABELS), F.col("cell.cells")).cast(
        LONG
    )
    return (
        reduce(DataFrame.union, cell_dfs)
        .toDF("dataset", "season", "place", "cell")
        .groupBy(
            "dataset", "season", "cell.header", (F.col("place") + 1).alias("column_no")
        )
        .agg(F.count("*").alias("row_count"), F.sum(amount).alias("total"))
    )


def table_of(store: FeedStore, dataset: str) -> SeasonTable:
    """Return the store table for a dataset."""
    return store.lines if dataset == LINES_DATASET else store.table_of(FEEDS[dataset])


def _require_datasets(spark: SparkSession, folder: str, any_of: Sequence[str]) -> dict:
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    paths_by_dataset = find_datasets(spark, folder)
    if paths_by_dataset.keys().isdisjoint(any_of):
        expected = " or ".join(
            f"{dataset}/{dataset}_<season>.csv" for dataset in any_of
        )
        raise LayoutError(f"{folder} holds no dataset named like {expected}")
    return paths_by_dataset


def _import_datasets(
    paths_by_dataset: Mapping[str, list[str]], store: FeedStore
) -> None:
    """Import the datasets, validating all headers before modifying any table."""

    def read_rows(dataset: str) -> DataFrame:
        records = _read_dataset(store.spark, dataset, paths_by_dataset[dataset])
        return (
            _lines(records)
            if dataset == LINES_DATASET
            else _build_feed_rows(records, dataset)
        )

    dfs = run_concurrently(
        store.spark, *(partial(read_rows, dataset) for dataset in paths_by_dataset)
    )
    tables = (table_of(store, dataset) for dataset in paths_by_dataset)
    tasks = (partial(table.replace, df, "import") for table, df in zip(tables, dfs))
    run_concurrently(store.spark, *tasks)


def _build_export_tasks(
    store: FeedStore,
    dataset: str,
    folder: str,
    seasons: Sequence[int],
    plain_files: bool,
) -> list[Callable[[], None]]:
    """Build one export task per dataset partition. Each task reads only its partition's files."""
    table = table_of(store, dataset)
    df = table.read(*seasons)
    if dataset == LINES_DATASET:
        columns = [F.col(name).alias(label) for label, name in LINE_LABELS.items()]
    else:
        df = FEEDS[dataset].with_fields(df)
        columns = list(_feed_columns(df, dataset))

    def export_partition(partition: Sequence) -> None:
        partition_df = df.filter(
            F.struct(*table.partitions) == F.struct(*map(F.lit, partition))
        )
        name = quote("_".join(map(str, (dataset, *partition))), safe="")
        _write(
            partition_df.select(columns), f"{folder}/{dataset}/{name}.csv", plain_files
        )

    return [
        partial(export_partition, partition)
        for partition in df.select(*table.partitions).distinct().collect()
    ]


def _feed_columns(df: DataFrame, dataset: str) -> Iterator[Column]:
    for (name,) in sorted(
        df.select(F.explode(F.map_keys("fields"))).distinct().collect()
    ):
        yield F.nullif(F.col("fields")[name], F.lit("")).alias(name)
    yield from (
        F.col(name).alias(REQUEST_PREFIX + name) for name in FEEDS[dataset].origin
    )


def _write(df: DataFrame, path: str, plain_file: bool) -> None:
    spark = df.sparkSession
    is_file = filesystem.exists(spark, path) and not filesystem.is_folder(spark, path)
    (write_plain_csv if plain_file or is_file else write_csv)(df, path)


def _read_dataset(
    spark: SparkSession, dataset: str, paths: Sequence[str]
) -> CsvRecords:
    """Read a dataset's records, adding ``season`` and ``season_type`` parsed from file names."""
    records = read_records(spark, [filesystem.escape_glob(path) for path in paths])
    season, season_type = (
        F.regexp_extract(
            "file", f".*/{_DATASET_NAME_PATTERN.format(dataset)}(?:/|\\z)", group
        )
        for group in (1, 2)
    )
    partition_columns = {
        "season": season.cast(INT),
        "season_type": folder_names.unescape_uri_segment(season_type),
    }
    return replace(records, rows=records.rows.withColumns(partition_columns))


def _get_column_positions(
    header: Header, dataset: str
) -> tuple[dict[str, int], dict[str, int]]:
    """Return the positions of a header's source fields and of any request keys added on export.

    Request keys are only recognized at the end of the header, so source fields can have any name.
    """
    request_keys = FEEDS[dataset].origin if dataset in FEEDS else []
    request_start = len(header) - len(request_keys)
    if header[request_start:] != tuple(REQUEST_PREFIX + name for name in request_keys):
        request_start, request_keys = len(header), []
    source_positions = {
        label: position for position, label in enumerate(header[:request_start])
    }
    return source_positions, {
        name: position for position, name in enumerate(request_keys, request_start)
    }


def _build_field_map(records: CsvRecords, dataset: str) -> Column:
    """Build a map column from each source field's label to its raw text."""
    layouts = [_get_column_positions(header, dataset)[0] for header in records.headers]
    positions = records.by_layout([layout.values() for layout in layouts], "int")
    values = F.transform(positions, lambda position: F.col("cells")[position])
    return F.map_from_arrays(records.by_layout(layouts, "string"), values)


def _lines(records: CsvRecords) -> DataFrame:
    layouts = [
        {
            LINE_LABELS.get(label, label): position
            for position, label in enumerate(header)
        }
        for header in records.headers
    ]
    csv_columns = [column for column in STAT_LINES if column.name != "season"]
    for layout in layouts:
        require_columns(LINES_DATASET, layout, [column.name for column in csv_columns])

    def parse_column(name: str, dtype: DataType) -> Column:
        return _normalize_integer_text(
            _get_cell(records, [layout[name] for layout in layouts]), dtype
        ).cast(dtype)

    return records.rows.withColumns(
        {c.name: parse_column(c.name, c.dataType) for c in csv_columns}
    )


def _build_feed_rows(records: CsvRecords, dataset: str) -> DataFrame:
    feed = FEEDS[dataset]
    layouts = [_get_column_positions(header, dataset) for header in records.headers]

    def parse_column(name: str, dtype: DataType) -> Column:
        positions = [
            request_positions.get(
                name,
                source_positions.get(feed.field_of(name), source_positions.get(name)),
            )
            for source_positions, request_positions in layouts
        ]
        if isinstance(dtype, TimestampType):
            return try_parse_value(_get_cell(records, positions), dtype)
        return _normalize_integer_text(_get_cell(records, positions), dtype).try_cast(
            dtype
        )

    derived_columns = ("season", *feed.subfolders, "fields")
    columns = {
        c.name: parse_column(c.name, c.dataType)
        for c in feed.stored_schema
        if c.name not in derived_columns
    }
    return records.rows.withColumns(
        {**columns, "fields": _build_field_map(records, dataset)}
    )


def _get_cell(records: CsvRecords, positions: Sequence[int | None]) -> Column:
    return F.expr(records.cell_sql(positions))


def _normalize_integer_text(text: Column, dtype: DataType) -> Column:
    """Strip the trailing ``.0`` that some tools write in integer columns containing nulls."""
    if not isinstance(dtype, IntegralType):
        return text
    return F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)
