"""Every query whose result can be stated exactly is compared with its SQL, run by DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardrecon.queries.catalog import QUERIES, has_sql, get_sql
from tests.comparing import assert_same_rows, get_query_plan, collect_dicts, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """The selected queries, started together since each is too small to keep Spark busy."""
    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.originalname == test_query_returns_what_its_sql_states.__name__
    }

    def run(name: str) -> tuple[list[dict], str]:
        result = QUERIES[name](spark, data_dir)
        return collect_dicts(result), get_query_plan(result)

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run, name) for name in QUERIES_WITH_SQL if name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_returns_what_its_sql_states(data_dir, results, name):
    rows, plan = results[name].result()
    assert_same_rows(rows, run_sql(data_dir, get_sql(name)))
    for unscalable in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert unscalable not in plan


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_returns_nothing_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
