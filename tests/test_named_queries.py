"""Test each named query against its reference SQL on sample, edge-case and nearly empty data."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from armgauge.plans import get_reference_sql, get_named_queries
from tests.comparing import assert_same_table, run_sql

QUERIES = get_named_queries()
DATASETS = ("awkward_dir", "quiet_dir", "sample_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since scheduler latency dominates small queries."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
        if case["dataset"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_reference_sql(QUERIES[name])]
)
@pytest.mark.parametrize("dataset", DATASETS)
def test_query_matches_reference_sql(request, results, name, dataset):
    expected = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(dataset)
    )
    assert_same_table(results[name, dataset].result(), expected)
    assert expected.num_rows > 0 or dataset == "quiet_dir"
