"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite document key. ``variant`` distinguishes different texts with the same id or a null id.
DOC_KEY = ("doc_id", "variant")


def document_key_columns() -> dict[str, Column]:
    """Return the column expressions that compute ``DOC_KEY`` for a document row."""
    return {"doc_id": F.col("doc_id").cast("long"), "variant": F.xxhash64("text")}


def select_with_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only the document key and ``columns``, to avoid column name collisions."""
    return docs.select(
        *(expr.alias(name) for name, expr in (document_key_columns() | columns).items())
    )


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def with_derived_columns(
    docs: DataFrame, expr: Column, columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate ``expr`` once per row and add the ``columns`` derived from it."""
    temp_col = _temp_column_name()
    return (
        docs.withColumn(temp_col, expr)
        .withColumns(dict(columns(F.col(temp_col))))
        .drop(temp_col)
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
    on: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add ``columns`` derived from the matching row.

    ``columns`` receives that row as a struct, which is null for unmatched documents. ``on`` maps
    join keys in ``results`` to expressions over ``docs`` and defaults to the document key. The join
    is null-safe. The text column is pruned from the join unless it is used downstream.
    """
    on = on or document_key_columns()
    result_col = _temp_column_name()
    key_aliases = {name: _temp_column_name() for name in on}
    return (
        docs.withColumns({key_aliases[name]: expr for name, expr in on.items()})
        .join(
            results.select(F.struct("*").alias(result_col)),
            [
                F.col(key_aliases[name]).eqNullSafe(F.col(result_col)[name])
                for name in on
            ],
            "left",
        )
        .withColumns(dict(columns(F.col(result_col))))
        .drop(result_col, *key_aliases.values())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside a lambda, Spark would otherwise re-evaluate it for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().int}"
