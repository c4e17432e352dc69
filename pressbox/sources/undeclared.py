"""Schema inference and field profiling for flat feeds read without a declared schema."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, VariantType

from pressbox.functions.text import column_names
from pressbox.schemas import LONG, TEXT, schema
from pressbox.session import materialize
from pressbox.sources import payloads

# Maps Spark variant type names to JSON value kinds.
_KIND_BY_VARIANT_TYPE = {
    "VOID": "null",
    "STRING": "text",
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
}

_FILL_REPORT_SCHEMA = schema(
    field_name=TEXT, column_name=TEXT, data_type=TEXT, row_count=LONG, filled=LONG
)


@dataclass(frozen=True)
class InferredColumn:
    """A source field with its target column name and SQL type."""

    field_name: str
    column_name: str
    data_type: str


def screen(responses_df: DataFrame) -> DataFrame:
    """Parse and validate responses, reading each entry as a map from field name to variant."""
    return payloads.screen(
        responses_df, payloads.EntryRules(MapType(TEXT, VariantType()))
    )


def profile_fields(entries_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the entries that contain each field per ``group_cols``, in total and by value kind.

    Each entry also emits a sentinel row with a null field name, so the total entry count is
    computed in the same pass over the responses.
    """
    kind = F.col("kind")
    counts = {
        "present": F.count("*"),
        "null_values": F.count_if(kind == "null"),
        "text_values": F.count_if(kind == "text"),
        "number_values": F.count_if(kind.isin("integer", "number")),
    }
    fields = F.array_append(payloads.get_entry_fields(F.col("entry")), F.lit(None))
    field_counts_df = materialize(
        entries_df.select(*group_cols, F.inline(fields).alias("field_name", "value"))
        .withColumn("kind", _infer_kind(F.col("value")))
        .groupBy(*group_cols, "field_name")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    totals_df = field_counts_df.filter(F.isnull("field_name")).select(
        *group_cols, F.col("present").alias("entries")
    )
    return (
        field_counts_df.filter(F.isnotnull("field_name"))
        .join(totals_df, list(group_cols))
        .select(*group_cols, "field_name", "entries", *counts)
    )


def infer_columns(entries_df: DataFrame) -> list[InferredColumn]:
    """Infer the narrowest type that fits each field's values, using string for mixed kinds."""
    field_rows = (
        entries_df.select(
            F.inline(payloads.get_entry_fields(F.col("entry"))).alias(
                "field_name", "value"
            )
        )
        .select("field_name", _infer_kind(F.col("value")).alias("kind"))
        .distinct()
        .groupBy("field_name")
        .agg(F.collect_list("kind"))
        .collect()
    )
    # Lowercase field names take precedence when column names collide.
    kinds_by_field = dict(
        sorted(field_rows, key=lambda row: (row[0] != row[0].lower(), row[0]))
    )
    reserved_names = entries_df.drop("entry").columns
    names = column_names(
        (
            f"entry_{field}" if field in reserved_names else field
            for field in kinds_by_field
        ),
        reserved_names,
    )
    return [
        InferredColumn(
            field, name, _infer_narrowest_type(set(kinds_by_field[field]) - {"null"})
        )
        for field, name in zip(kinds_by_field, names)
    ]


def expand_inferred_columns(
    entries_df: DataFrame, columns: list[InferredColumn]
) -> DataFrame:
    """Expand ``entry`` into one typed column per field. Nested values remain JSON strings."""
    entry = F.col("entry")
    typed_cols = {
        column.column_name: entry[column.field_name].cast(column.data_type)
        for column in columns
    }
    distinct_fields_df = entries_df.withColumn(
        "entry", F.map_from_entries(payloads.get_entry_fields(entry))
    )
    return distinct_fields_df.select(
        *entries_df.drop("entry").columns,
        *(value.alias(name) for name, value in typed_cols.items()),
    )


def build_fill_report(df: DataFrame, columns: list[InferredColumn]) -> DataFrame:
    """Return total and non-null row counts per season and inferred column."""
    column_stats = [
        F.struct(
            *(F.lit(text) for text in astuple(column)),
            F.count("*"),
            F.count(F.col(f"`{column.column_name}`")),
        )
        for column in columns
    ]
    report = F.array(*column_stats).cast(ArrayType(_FILL_REPORT_SCHEMA)).alias("report")
    return df.groupBy("season").agg(report).select("season", F.inline("report"))


def _infer_kind(value: Column) -> Column:
    kind_lookup = F.create_map(
        *(F.lit(text) for pair in _KIND_BY_VARIANT_TYPE.items() for text in pair)
    )
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.coalesce(F.try_element_at(kind_lookup, variant_type), F.lit("nested"))


def _infer_narrowest_type(kinds: set[str]) -> str:
    if kinds == {"integer"}:
        return "bigint"
    if kinds == {"boolean"}:
        return "boolean"
    return "double" if kinds and kinds <= {"integer", "number"} else "string"
