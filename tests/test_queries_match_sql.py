"""Test that each query with DuckDB reference SQL returns the same results as that SQL."""

import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.plans.expected import expected_sql, expected_sql_files
from tests.support import assert_same_rows, warehouse_database

QUERIES = discover_queries()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & expected_sql_files().keys()))
def test_query_matches_reference_sql(spark, warehouse, name):
    actual = QUERIES[name](spark, warehouse)
    expected = warehouse_database(warehouse).sql(expected_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
