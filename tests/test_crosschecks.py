"""Tests that every job with an equivalent SQL query returns the same rows as DuckDB."""

import pytest

from tests.support.compare import assert_same_rows, query_duckdb
from wagemill.crosscheck import load_crosscheck_queries

QUERIES = load_crosscheck_queries()


@pytest.fixture(scope="module")
def runs(start_jobs, source):
    return start_jobs(source)


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_duckdb_query(source, runs, name):
    expected = query_duckdb(source, QUERIES[name])
    assert expected, "the tables should give the job something to find"
    assert_same_rows(runs[name].result(), expected)
