"""Test the catalog queries against their reference SQL statements."""

import pytest

from tagtide.plans import sql
from tagtide.plans.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == (
        3 if name == "sentiment_dashboard_end_to_end" else 0
    )
