"""Test that every query with a reference SQL implementation matches its rows and schema."""

from importlib import import_module

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.plans.catalog import all_queries
from tests.comparing import assert_same_rows, run_sql

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    actual = query(spark, data_dir)
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
