"""Tests that every query expressible in SQL returns the same result as its SQL spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    QUERIES,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    run_sql_spec,
)
from touchline import specs
from touchline.sources.schemas import NoFilesError

QUERIES_WITH_SPECS = sorted(QUERIES.keys() & specs.names())

QUERIES_REQUIRING_FILES = {
    "bootstrap_warehouse",
    "build_gated_by_checks",
    "build_warehouse",
    "catalog_warehouse",
    "clean_warehouse",
    "read_match_documents",
    "stg_dynamic_events",
    "stg_events_inferred_schema",
    "stg_phases_of_play",
}

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected case to a future of (dtypes, rows). These small jobs mostly wait, so they run concurrently."""

    def run_query(name, feed_dir):
        result_df = QUERIES[name](spark, feed_dir)
        return result_df.dtypes, collect_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["feeds"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["feeds"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def assert_matches_sql_spec(future, name, feed_dir):
    (dtypes, rows), expected = future.result(), run_sql_spec(
        connect_duckdb(feed_dir), name
    )
    expected_types = [
        SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in expected.types
    ]
    assert dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(rows, expected.fetchall())
    return rows


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
@pytest.mark.parametrize("feeds", ["awkward_feeds", "sample_feeds"])
def test_query_matches_sql_spec(results, request, name, feeds):
    assert assert_matches_sql_spec(
        results[name, feeds], name, request.getfixturevalue(feeds)
    ), "two empty results prove nothing"


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("feeds", ["empty_feeds"])
def test_query_handles_empty_input(results, request, name, feeds):
    future = results[name, feeds]
    if name in QUERIES_REQUIRING_FILES:
        assert isinstance(future.exception(), NoFilesError)
    elif name in QUERIES_WITH_SPECS:
        assert_matches_sql_spec(future, name, request.getfixturevalue(feeds))
    else:
        assert future.result()[1] == (
            [("all", 0, 0, 0, 0)] if name == "approx_event_cardinalities" else []
        )
