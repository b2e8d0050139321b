"""Test registered queries against their reference SQL."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from eventmart.operators.joins import ROWS_PER_SLICE_SETTING
from eventmart.registry import discover_queries
from tests.support import (
    assert_matches_sql,
    run_sql,
    settings,
    get_dataset_path,
    get_reference_sql,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

SKEW_AND_DST_CONFIG = {
    ROWS_PER_SLICE_SETTING: 100,
    "spark.sql.session.timeZone": "America/New_York",
}


def check(spark, name, dataset):
    assert_matches_sql(
        QUERIES[name](spark, dataset), get_reference_sql(QUERIES[name]), dataset
    )


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def checked(request, spark, awkward, empty):
    """Check each selected query on one dataset and return the futures by query name.

    A single query leaves most cores idle, so six run concurrently.
    """
    dataset = {"awkward": awkward, "empty": empty}.get(
        request.param
    ) or get_dataset_path("sf0.01")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checked" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["checked"] == request.param
    ]
    with settings(
        spark, SKEW_AND_DST_CONFIG if dataset == awkward else {}
    ), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, spark, name, dataset)
            for name in reversed(query_names)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(checked, name):
    checked[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_data(awkward, name):
    assert run_sql(get_reference_sql(QUERIES[name]), awkward).num_rows > 0


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_reference_sql_have_stable_schema(spark, awkward, empty, name):
    edge_case_result, empty_result = (
        QUERIES[name](spark, dataset).toArrow() for dataset in (awkward, empty)
    )
    assert edge_case_result.num_rows > 0
    assert (edge_case_result.schema.names, edge_case_result.schema.types) == (
        empty_result.schema.names,
        empty_result.schema.types,
    )


@pytest.mark.parametrize(
    "name", ["user_activity", "top_users", "events_by_platform", "related_content"]
)
def test_query_handles_duplicate_dimension_rows_and_many_hot_users(spark, name):
    if not os.path.isdir(get_dataset_path("odd")):
        pytest.skip("the test data has no odd copy")
    with settings(spark, {ROWS_PER_SLICE_SETTING: 20}):
        check(spark, name, get_dataset_path("odd"))


def test_assert_matches_sql_detects_value_mismatch(spark, awkward):
    result_df = QUERIES["events_by_type"](spark, awkward)
    with pytest.raises(AssertionError):
        assert_matches_sql(
            result_df.replace("like", "Like"),
            get_reference_sql(QUERIES["events_by_type"]),
            awkward,
        )
