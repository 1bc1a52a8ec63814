"""Check every named query that has reference SQL against its DuckDB result."""

import pytest

from tallyhouse.plans.catalogue import get_queries_by_name
from tests.helpers import (
    assert_results_equal,
    run_duckdb_sql,
    settings,
    get_reference_sql,
)

QUERIES = {
    name: query
    for name, query in get_queries_by_name().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    query = QUERIES[name]
    expected = run_duckdb_sql(data_dir, get_reference_sql(query))
    assert_results_equal(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "name_frequency_report",
        "report_statement_apply_stream",
        "report_snapshot_overwrite_stream",
        "report_direct_upsert_stream",
    ],
)
def test_query_matches_sql_with_jdbc_backend(spark, sample_dir, database, name):
    query = QUERIES[name]
    with settings(spark, {"spark.tallyhouse.jdbc.url": database.url}):
        actual_df = query(spark, sample_dir)
    assert actual_df.inputFiles() == []
    assert_results_equal(
        actual_df, run_duckdb_sql(sample_dir, get_reference_sql(query))
    )
