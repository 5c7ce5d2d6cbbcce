"""Compare each exact-result query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from kerbstone.cli import available_queries
from tests.support import TEST_CONCURRENCY, assert_matches_sql

QUERIES = available_queries()


def get_reference_sql(name: str) -> str | None:
    """Return the SQL constant named after the query from its sibling ``_sql`` module, if any."""
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run all selected comparisons concurrently and yield their futures by (name, folder)."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
        )

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(TEST_CONCURRENCY)
    yield {
        (name, folder): pool.submit(compare, name, request.getfixturevalue(folder))
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql(comparisons, name, folder):
    comparisons[name, folder].result()
