"""Run the queries under test concurrently, since a single query would leave most cores idle."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quirelake.sources.scratch import materialize

MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session")
def outcomes(request, spark, data_dir):
    """Map each selected test's `query` parameter to a completed future holding its result."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    queries = dict.fromkeys(
        params["query"] for params in test_params if "query" in params
    )

    def run_query(query):
        return materialize(query(spark, data_dir))

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.fixture
def result(outcomes, query):
    """Return the result of this test's query. A query failure affects only the tests using it."""
    return outcomes[query].result()
