"""Tests that each query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerscope.queries import discover_queries
from ledgerscope.sql import sql_for
from tests.compare import assert_matches_sql

QUERIES = {name: query for name, query in discover_queries().items() if sql_for(query)}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "sf0.001": str(data_root / "sf0.001")}

    def compare_with_sql(name: str, dataset: str) -> int:
        query = QUERIES[name]
        data_dir = data_dirs[dataset]
        return assert_matches_sql(query(spark, data_dir), sql_for(query), data_dir)

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["dataset"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["awkward", "sf0.001"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, dataset):
    row_count = comparisons[name, dataset].result()
    assert (
        row_count > 0 or dataset != "awkward"
    ), "the awkward dataset should exercise every query"
