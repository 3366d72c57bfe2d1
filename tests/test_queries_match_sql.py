"""Compare every query that has a reference SQL implementation against DuckDB on the input tables."""

import pytest

from tests.helpers import QUERIES, assert_matches_sql, running_ahead, get_reference_sql

SQL_QUERY_NAMES = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    with running_ahead(
        spark, data_dir, [QUERIES[name] for name in SQL_QUERY_NAMES]
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql(result_of, data_dir, name):
    assert_matches_sql(result_of(QUERIES[name]), get_reference_sql(name), data_dir)
