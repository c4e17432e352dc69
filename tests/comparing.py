"""Helpers for running queries and comparing their results against DuckDB."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pressbox.queries.index import Query
from pressbox.schemas import INPUT_SCHEMAS


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Query], data_dir: str
) -> dict[str, Future]:
    """Run the queries in a thread pool, since query planning dominates runtime on small data."""

    def run(query: Query) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run, query) for name, query in queries.items()}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).to_view(name)
    return connection


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and rounding error."""
    connection = create_duckdb_connection(data_dir)
    actual_rel = connection.from_arrow(result)
    expected_rel = connection.sql(sql)
    assert list(zip(actual_rel.columns, actual_rel.types)) == list(
        zip(expected_rel.columns, expected_rel.types)
    )
    actual = _sort_rows(actual_rel)
    expected = _sort_rows(expected_rel)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-12, 1.5e-6, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n found {actual_row}\nwanted {expected_row}"
            )


def _sort_rows(relation: duckdb.DuckDBPyRelation) -> pa.Table:
    dtypes = dict(zip(relation.columns, map(str, relation.types)))
    exact_keys = [f'"{name}"' for name, dtype in dtypes.items() if dtype != "DOUBLE"]
    float_keys = [
        f'"{name}"::FLOAT' for name, dtype in dtypes.items() if dtype == "DOUBLE"
    ]
    return relation.order(", ".join(exact_keys + float_keys)).to_arrow_table()
