"""Check every query expressible in plain SQL against its SQL definition."""

import pytest

from tests.support import assert_same_rows, run_sql_definition
from wagemill.definitions import definition_files
from wagemill.registry import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definition_files()]

JSON_COLUMNS = {
    "json_encode": ["payload"],
    "batch_predict": ["reply"],
}


def assert_query_matches_sql(spark, data_dir, name):
    expected = run_sql_definition(data_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(
        QUERIES[name](spark, data_dir), expected, JSON_COLUMNS.get(name, ())
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, sample_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_dir, as_if_large, name
):
    assert_query_matches_sql(spark, awkward_dir, name)
