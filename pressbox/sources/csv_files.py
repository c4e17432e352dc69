"""Read and write CSV files with headers so that values round-trip losslessly."""

from __future__ import annotations

import csv
import io
from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pressbox.session import use_job_settings, get_shared_folder
from pressbox.sources import filesystem, folder_names
from pressbox.sources.csv_records import CsvRecords, read_records

# RFC 4180 quoting, preserving surrounding whitespace: ' Team' and 'Team' are different names.
_CSV_OPTIONS = {
    "escape": '"',
    # If unset, this defaults to NUL, so a NUL character before a quote would be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Gzip is not splittable, so cap the file size to limit what a single task has to read.
_COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}


class MissingColumnError(ValueError):
    """Raised when a file's header is missing a required column."""


def write_csv(
    rows: DataFrame, path: str, *folders: str, compressed: bool = False
) -> None:
    """Overwrite ``path``. If partitioned by ``folders``, replace only the partitions in ``rows``.

    With ``compressed``, part files are ``.csv.gz``, which this module reads transparently.
    """
    with use_job_settings(rows.sparkSession):
        (
            rows.write.mode("overwrite")
            .options(**_CSV_OPTIONS, header=True, partitionOverwriteMode="dynamic")
            .options(**(_COMPRESSION_OPTIONS if compressed else {}))
            .partitionBy(*folders)
            .csv(path)
        )


def write_plain_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a single CSV file, preserving sort order, for consumers that cannot read a folder.

    Part files are written in parallel, then concatenated through a single stream.
    """
    spark, header = rows.sparkSession, io.StringIO()
    if filesystem.is_folder(spark, path):
        raise IsADirectoryError(
            f"{path} is a folder; remove it to get a plain file there"
        )
    csv.writer(header, lineterminator="\n").writerow(rows.columns)
    with filesystem.short_lived_folder(
        spark, get_shared_folder(spark), "pressbox-csv"
    ) as folder:
        rows.write.options(**_CSV_OPTIONS).csv(f"{folder}/parts")
        # Sort by length, since a longer file name has a larger part number.
        part_names = sorted(filesystem.list_names(spark, f"{folder}/parts"), key=len)
        part_paths = [f"{folder}/parts/{name}" for name in part_names]
        filesystem.concatenate_files(spark, header.getvalue(), part_paths, path)


def read_csv(
    spark: SparkSession,
    root: str,
    columns: StructType,
    *folders: str,
    aliases: Mapping[str, str] | None = None,
    optional: Container[str] = (),
    empty_as_null: bool = False,
) -> DataFrame:
    """Union all files at or below ``root``, resolving each file's columns from its own header.

    ``aliases`` maps header labels to schema names, and columns not in the schema are dropped.
    ``folders`` names partition columns parsed from the path, as in ``season=2019``. Only
    ``optional`` columns may be missing, and are then null. An uncastable value fails the job.
    """
    records = read_records(spark, [root], empty_as_null)
    layouts = [
        {(aliases or {}).get(label, label): index for index, label in enumerate(header)}
        for header in records.headers
    ]
    for layout in layouts:
        required = [
            name
            for name in columns.names
            if name not in optional and name not in folders
        ]
        require_columns(root, layout, required)
    return _cast_records(records, layouts, columns, folders)


def read_csv_by_header(
    spark: SparkSession, root: str, columns: StructType
) -> DataFrame:
    """Union files by column name, reading missing columns and empty strings as null."""
    return read_csv(spark, root, columns, optional=columns.names, empty_as_null=True)


def require_columns(
    source: str, present: Container[str], required: Sequence[str]
) -> None:
    """Raise ``MissingColumnError`` unless all required columns are present."""
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnError(
            f"A file of {source} lacks the columns {', '.join(missing)}"
        )


def _cast_records(
    records: CsvRecords,
    layouts: Sequence[Mapping[str, int]],
    columns: StructType,
    folders: Sequence[str],
) -> DataFrame:
    def get_column_sql(name: str) -> str:
        if name in folders:
            return f"`{name}`"
        return records.cell_sql([layout.get(name) for layout in layouts])

    rows = records.rows.withColumns(
        {key: folder_names.extract_partition_value("file", key) for key in folders}
    )
    casts = (
        f"CAST({get_column_sql(c.name)} AS {c.dataType.simpleString()}) AS `{c.name}`"
        for c in columns
    )
    # Cast inside a lambda; otherwise wide rows generate a method too large for the JVM's JIT.
    return rows.selectExpr(
        f"inline(transform(array(cells), cells -> struct({', '.join(casts)})))"
    )
