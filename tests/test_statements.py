"""Tests comparing each query with its SQL run in DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filingdesk.catalog import find_queries
from filingdesk.statements import load_statement, statement_files
from tests.support.sessions import FORCE_SHUFFLE_SETTINGS

QUERIES = find_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_files()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates at this data size."""
    shuffle_session = spark.newSession()
    for key, value in FORCE_SHUFFLE_SETTINGS.items():
        shuffle_session.conf.set(key, value)

    def run_query(name, tables, data_dir):
        return QUERIES[name](
            shuffle_session if tables == "awkward_dir" else spark, data_dir
        ).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_return_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
