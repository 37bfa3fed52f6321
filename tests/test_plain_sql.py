"""Test each query against its plain SQL equivalent on sample, edge-case and empty datasets."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from wickhouse.plain_sql import plain_sql
from wickhouse.registry import QUERIES

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, dataset):
    query = QUERIES[name]
    data_dir = request.getfixturevalue(dataset)
    assert_same_rows(query(spark, data_dir), run_sql(plain_sql(query), data_dir))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(QUERIES_WITH_SQL)))
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
