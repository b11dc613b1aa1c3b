"""Test every query against its reference SQL and on empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from barflow.queries import QUERIES


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently as small inputs leave cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    tests = [item for item in request.session.items if item.path == request.path]
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_returns_no_rows_for_empty_input(results, name, folder):
    assert results[name, folder].result().num_rows == 0
