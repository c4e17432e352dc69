"""Parse CSV files of any size into records and cells in parallel, with consistent quoting rules.

A record ends at an unquoted CR, LF or CRLF. A quote only opens a quoted value at the start of a
cell, so the one in ``6'2"`` is a literal character. Blank lines are skipped, and each file's first
record is its header.

A first pass collects each file's first line and checks for lines with an unclosed quote. If there
are none, each line is a record. Other files are still split across tasks: each task computes the
quote state of its lines for both possible starting states of its split, and a prefix scan over the
splits then determines which one applies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pressbox.schemas import INT, TEXT, schema
from pressbox.session import materialize, bind_to_session, clone_session
from pressbox.sources.scans import create_empty_df

Header = tuple[str, ...]

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\r\n]*+'
_BALANCED_QUOTES_PATTERN = rf"\A{_CELL_PATTERN}(?:[,\r]{_CELL_PATTERN})*+\z"
_RECORD_PATTERN = rf"\G({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r|\z)"
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'

# Whether a text segment ends inside quotes, given that it starts outside or inside them.
_QUOTE_STATE_COLUMNS = ("if_outside", "if_inside")


class MalformedCsvError(ValueError):
    """Raised when a file ends with an unclosed quote."""


@dataclass(frozen=True)
class CsvRecords:
    """Records parsed from a set of CSV files, along with their distinct ``headers``.

    Each row has its source ``file``, the index of that file's header as ``layout``, and its
    ``cells`` as strings. Reading a row whose cell count differs from its header's fails the job.
    """

    headers: Sequence[Header]
    rows: DataFrame

    def cell_sql(self, positions: Sequence[int | None]) -> str:
        """Build SQL that selects a cell by its position in each header, or null if absent."""
        indices = [-1 if position is None else position for position in positions] or [
            -1
        ]
        index = (
            indices[0]
            if len(set(indices)) == 1
            else f"get(array{tuple(indices)}, layout)"
        )
        return f"get(cells, {index})"

    def by_layout(self, lists: Sequence[Sequence], kind: str) -> Column:
        """Given one list per header, select the row's list, with elements of SQL type ``kind``."""
        arrays = F.array(*(F.lit(list(items)) for items in lists)).cast(
            f"array<array<{kind}>>"
        )
        return arrays[F.col("layout")]


def read_records(
    spark: SparkSession, roots: Sequence[str], empty_as_null: bool = True
) -> CsvRecords:
    """Read the files at or under ``roots`` in a single scan, even if their headers differ.

    Unquoted empty cells are null. With ``empty_as_null``, quoted empty cells are null too.
    """
    records, headers = (
        create_empty_df(spark, schema(file=TEXT, layout=INT, record=TEXT)),
        [],
    )
    if roots:
        headers, file_records = _read_headers_and_records(spark, list(roots))
        records = records.unionByName(file_records)
    column_counts = F.lit([len(header) for header in headers]).cast("array<int>")
    error_message = F.format_string(
        "A record of %s does not fit the header: %s", "file", "record"
    )
    is_valid = F.size("cells") == column_counts[F.col("layout")]
    validated = (
        F.when(is_valid, F.col("cells"))
        .otherwise(F.raise_error(error_message))
        .alias("cells")
    )
    rows = records.withColumn("cells", _parse_cells(empty_as_null))
    return CsvRecords(headers, rows.select("file", "layout", validated))


def _read_headers_and_records(
    spark: SparkSession, roots: list[str]
) -> tuple[list[Header], DataFrame]:
    lines = _lines(spark, roots)
    is_first = F.expr("split = 0 AND line_no = 0")
    is_irregular = _has_unclosed_quote(F.col("record")) | (
        is_first & (F.col("record") == "")
    )
    candidates = lines.filter(is_first | is_irregular).select(
        "file", F.when(~is_irregular, _parse_header_labels()).alias("header")
    )
    raw_headers = [
        row.header for row in candidates.select("header").distinct().collect()
    ]
    records = lines.filter(~is_first & (F.col("record") != "")).select("file", "record")
    if len(raw_headers) <= 1 and None not in raw_headers:
        return [*map(tuple, raw_headers)], records.withColumn("layout", F.lit(0))

    irregular = F.bool_or(F.isnull("header")).alias("irregular")
    files = materialize(
        candidates.groupBy("file").agg(F.max("header").alias("header"), irregular)
    )
    parts = [(records, files.filter("NOT irregular"))] if any(raw_headers) else []
    if None in raw_headers:
        irregular_lines = _lines(spark, roots, "\n").join(
            files.filter("irregular"), "file", "left_semi"
        )
        records, irregular_files = _separate_headers(_assemble_records(irregular_lines))
        parts.append((records, irregular_files))
        raw_headers += [
            row.header for row in irregular_files.select("header").distinct().collect()
        ]
    headers = sorted({tuple(header) for header in raw_headers if header is not None})
    header_array = F.array(*(F.lit(list(header)) for header in headers)).cast(
        "array<array<string>>"
    )
    layout = (
        (F.array_position(header_array, F.col("header")) - 1)
        .cast("int")
        .alias("layout")
    )
    with_layout = (
        rows.join(files_df.select("file", layout), "file") for rows, files_df in parts
    )
    return headers, reduce(DataFrame.unionByName, with_layout)


def _lines(
    spark: SparkSession, roots: list[str], ending: str | None = None
) -> DataFrame:
    """Read each line as a ``record``, with its ``split`` byte offset and index in that split."""
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # With one split per task, the row index within a partition is the line number within the split.
    sizes = dict.fromkeys(("maxPartitionBytes", "openCostInBytes"), split_bytes)
    scan_conf = {**sizes, "maxPartitionNum": str(2**31 - 1)}
    scan_session = clone_session(
        spark, {f"spark.sql.files.{name}": value for name, value in scan_conf.items()}
    )
    lines = scan_session.read.text(
        roots, lineSep=ending, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        f"monotonically_increasing_id() % {2**33} AS line_no",
        "value AS record",
    )
    # A scan retains the split settings of the session that created it.
    return bind_to_session(spark, lines)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble LF-delimited lines into records, with their position in the file as ``place``."""
    split_window = Window.partitionBy("file", "split").orderBy("line_no")
    variants = (F.col("record"), F.concat(F.lit('"'), "record"))
    line_states = dict(zip(_QUOTE_STATE_COLUMNS, map(_has_unclosed_quote, variants)))
    lines = _accumulate_quote_states(lines.withColumns(line_states), split_window)
    preceding = split_window.rowsBetween(Window.unboundedPreceding, -1)
    end_counts = {
        f"ends_{state}": F.count_if(~F.col(state)) for state in _QUOTE_STATE_COLUMNS
    }
    lines = materialize(
        lines.withColumns(
            {name: end_counts[name].over(preceding) for name in end_counts}
        )
    )
    splits = lines.groupBy("file", "split").agg(
        *(F.max_by(state, "line_no").alias(state) for state in _QUOTE_STATE_COLUMNS),
        *(count.alias(name) for name, count in end_counts.items()),
    )
    split_end_count = F.expr("if(starts_inside, ends_if_inside, ends_if_outside)")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_no", "record")))[
        "record"
    ]
    records = F.regexp_extract_all(
        F.array_join(sorted_lines, "\n"), F.lit(_RECORD_PATTERN)
    )
    return (
        lines.join(_resolve_split_states(splits, split_end_count), ["file", "split"])
        .groupBy("file", (F.col("earlier_ends") + split_end_count).alias("stretch"))
        .agg(records.alias("records"))
        .select("file", "stretch", F.posexplode("records").alias("number", "record"))
        .filter("record != ''")
        .select("file", F.struct("stretch", "number").alias("place"), "record")
    )


def _resolve_split_states(splits: DataFrame, split_end_count: Column) -> DataFrame:
    """Resolve each split's initial quote state and count earlier lines that end outside quotes."""
    file_window = Window.partitionBy("file").orderBy("split")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    resolved = materialize(
        _accumulate_quote_states(splits, file_window)
        .withColumn(
            "starts_inside", F.lag("if_outside", default=False).over(file_window)
        )
        .withColumn(
            "earlier_ends", F.zeroifnull(F.sum(split_end_count).over(preceding))
        )
        .withColumn(
            "cut_off", F.col("if_outside") & F.lead("split").over(file_window).isNull()
        )
    )
    if unterminated := resolved.filter("cut_off").first():
        raise MalformedCsvError(f"A quote in {unterminated.file} is never closed")
    return resolved.select("file", "split", "starts_inside", "earlier_ends")


def _accumulate_quote_states(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert per-segment quote states into cumulative states over ``window``.

    Each segment preserves, toggles or resets the state, so the cumulative state is determined by
    the last reset and the number of toggles since then.
    """
    flipped = F.count_if(F.expr("if_outside AND NOT if_inside")).over(window) % 2 == 1
    implied_initial_state = F.when(
        F.expr("if_outside = if_inside"), F.expr("if_outside != flipped")
    )
    cumulative_states = {
        state: F.coalesce("begun", F.lit(state == "if_inside")) != F.col("flipped")
        for state in _QUOTE_STATE_COLUMNS
    }
    return (
        segments.withColumn("flipped", flipped)
        .withColumn(
            "begun", F.last(implied_initial_state, ignorenulls=True).over(window)
        )
        .withColumns(cumulative_states)
        .drop("flipped", "begun")
    )


def _separate_headers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    records = materialize(records)
    first_record = F.min(F.struct(F.col("place").alias("first"), "record")).alias(
        "least"
    )
    header_records = records.groupBy("file").agg(first_record).select("file", "least.*")
    files = materialize(
        header_records.select("file", "first", _parse_header_labels().alias("header"))
    )
    data_records = records.join(files.drop("header"), "file").filter("place > first")
    return data_records.select("file", "record"), files


def _has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & ~text.rlike(_BALANCED_QUOTES_PATTERN)


def _parse_cells(empty_as_null: bool) -> Column:
    """Parse a record into cells. Most have no quotes or empty cells and only need a plain split."""
    record = F.col("record")

    def parse_cell(cell: Column) -> Column:
        content, suffix = (
            F.regexp_extract(cell, _QUOTED_CELL_PATTERN, group) for group in (1, 2)
        )
        unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
        text = F.when(cell.startswith('"'), unquoted).otherwise(cell)
        return F.when(~cell.isin(["", '""'] if empty_as_null else [""]), text)

    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
    )
    has_empty_cell = (
        record.contains(",,") | record.startswith(",") | record.endswith(",")
    )
    slow_path = F.when(
        record.contains('"') | has_empty_cell, F.transform(raw_cells, parse_cell)
    )
    return slow_path.otherwise(F.split(record, ","))


def _parse_header_labels() -> Column:
    return F.transform(_parse_cells(True), lambda label: F.coalesce(label, F.lit("")))
