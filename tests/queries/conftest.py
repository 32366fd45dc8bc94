"""Fixtures that run every query against sample, edge-case (``awkward``) and empty extracts.

The edge-case extract is run again as ``large`` to cover the query plans for large, skewed tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_extract import generate_edge_case_tables
from tests.support import read_extract, rows_of, write_extract
from tests.tiny_extract import build_tiny_tables

EXTRACTS = ("sample", "awkward", "large", "empty")


@pytest.fixture(scope="session")
def folders(data_dir, tmp_path_factory):
    edge_case_folder = write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": edge_case_folder,
        "large": edge_case_folder,
        "tiny": write_extract(tmp_path_factory.mktemp("tiny"), build_tiny_tables()),
        "empty": write_extract(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def contents(folders):
    return {name: read_extract(folder) for name, folder in folders.items()}


@pytest.fixture(scope="session")
def started(request, spark, large_spark, folders):
    """Submit all selected tests' queries to a thread pool, as small queries are latency-bound."""

    def run_query(query, extract):
        return rows_of(
            query(large_spark if extract == "large" else spark, folders[extract])
        )

    tests = (item for item in request.session.items if "result" in item.fixturenames)
    cases = (
        (test.callspec.params["query"], test.callspec.params["extract"])
        for test in tests
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=EXTRACTS)
def extract(request):
    return request.param


@pytest.fixture
def tables(contents, extract):
    """Return the extract's rows, keyed by table name."""
    return contents[extract]


@pytest.fixture
def result(started, query, extract):
    """Wait for the test's ``query`` to finish on the extract and return its rows."""
    return started[query, extract].result()
