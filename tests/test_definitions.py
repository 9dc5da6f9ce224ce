"""Check that every query with a SQL definition returns the same rows as that SQL, including edge cases."""

import pytest

from seqferry.cli import get_named_queries
from seqferry.plans.definitions import has_sql_definition
from tests.checks import assert_matches_reference

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if has_sql_definition(name)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(spark, data_dir, name):
    assert_matches_reference(QUERIES[name](spark, data_dir), data_dir, name)
