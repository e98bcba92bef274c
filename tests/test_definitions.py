"""Test that each query with a SQL definition returns the same results as that SQL."""

import pytest
from doortime.queries.catalogue import all_queries
from doortime.queries.definitions import definition, has_definition
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]
QUERIES_REJECTING_EMPTY_INPUT = {
    "ingest_ed_extracts",
    "standardize_landing_extracts",
    "standardize_hospitals",
    "standardize_measures",
    "full_refresh_to_mart",
    "multi_condition_fact",
    "multi_condition_star",
}


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), definition(name), sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert (
        assert_matches_sql(QUERIES[name](spark, odd_dir), definition(name), odd_dir) > 0
    )
