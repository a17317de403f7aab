"""Test that corpus queries expressible in SQL exactly match their reference SQL results."""

import duckdb
import pytest

from tests.support import assert_rows, run_sql_spec
from touchline.llm import queries


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.repeated_passages]
)
def test_query_matches_sql_spec(spark, sample_feeds, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_feeds}/documents.parquet").create_view(
        "documents"
    )
    result_df = query(spark, sample_feeds)
    expected = run_sql_spec(connection, query.__name__)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())
