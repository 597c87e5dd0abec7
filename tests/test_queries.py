"""Tests that every built-in query matches its reference SQL and handles empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from seatrack.cli import QUERIES
from tests.compare import assert_same_rows, query, records


def _get_query_sql(name: str) -> str | None:
    module = QUERIES[name].__module__
    return (
        None
        if module.endswith("learning")
        else getattr(import_module(f"{module}_sql"), f"{name.upper()}_SQL", None)
    )


WITH_SQL = [name for name in QUERIES if _get_query_sql(name)]
END_TO_END_QUERIES = [
    name
    for name, query_fn in QUERIES.items()
    if not query_fn.__module__.endswith("steps")
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently because a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name: str, data_dir: str) -> list[dict]:
        return records(QUERIES[name](spark, data_dir))

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward"])
def test_query_matches_reference_sql(results, awkward, name, tables):
    expected = query(awkward, _get_query_sql(name))
    assert expected, "the test tables must give the query something to find"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_tables(results, empty, name, tables):
    expected = query(empty, _get_query_sql(name)) if name in WITH_SQL else []
    assert_same_rows(results[name, tables].result(), expected)
