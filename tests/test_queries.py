"""Validate each built-in query against its SQL definition or a brute-force check."""

from __future__ import annotations

import pytest

from pressbox.queries import sql
from pressbox.queries.index import get_all_queries
from tests import criteria
from tests.comparing import (
    assert_matches_sql,
    create_duckdb_connection,
    run_queries_concurrently,
)

QUERIES = get_all_queries()
SQL_DEFINITIONS = sql.load_definitions()
# These queries have no single correct result on arbitrary data, so they use dedicated test data.
SEPARATELY_TESTED_QUERIES = {
    "fuzzy_name_linkage",
    "inferred_schema_ingest",
    "player_archetypes",
}
EMPTY_INPUT_ROW_COUNTS = {"metric_stability": 16}


@pytest.fixture(scope="module", params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, selected_names):
    return run_queries_concurrently(
        spark, {name: QUERIES[name] for name in selected_names}, data_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_rows(name, results, data_dir, empty_data):
    result = results[name].result()
    if name in SQL_DEFINITIONS:
        assert_matches_sql(result, SQL_DEFINITIONS[name], data_dir)
    if data_dir == empty_data:
        assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        return
    assert result.num_rows > 0
    if name not in SQL_DEFINITIONS and name not in SEPARATELY_TESTED_QUERIES:
        getattr(criteria, name)(result.to_pandas(), create_duckdb_connection(data_dir))


def test_every_sql_definition_has_a_query():
    assert set(SQL_DEFINITIONS) <= set(QUERIES)
