"""Test that every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

from shelfwise.queries import all_queries, sql
from tests.support.exports import assert_same_rows, parametrize_queries


@parametrize_queries(
    *(query for name, query in all_queries().items() if sql.build_statement(name))
)
def test_query_matches_reference_sql(query, result, export):
    assert_same_rows(result, export.sql(query.__name__))
