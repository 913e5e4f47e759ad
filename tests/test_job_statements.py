"""Every job that has a SQL statement returns exactly what DuckDB makes of that statement."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal, connect_duckdb
from voltscope.plans.index import JOBS, get_job_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(
    scope="module", params=["small_data", "odd_data", "constant_data", "empty_data"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def connection(data_dir):
    with connect_duckdb(data_dir) as opened:
        yield opened


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Starts the selected jobs a few at a time, since one alone leaves most cores idle."""

    def run(name):
        result = JOBS[name](spark, data_dir)
        result.collect()
        return result

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_job_matches_its_statement.__name__
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run, name) for name in JOBS_WITH_SQL if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_statement(runs, connection, name, capsys):
    result = runs[name].result()

    assert_matches_sql(result, connection, get_job_sql(JOBS[name]))
    result.explain()
    assert not UNSCALABLE_OPERATORS.search(capsys.readouterr().out)


@pytest.mark.parametrize(
    "name", ["clean_text_upload", "location_audit", "correlation_report"]
)
def test_results_are_the_same_without_ansi_mode(spark, odd_data, configure, name):
    configure("spark.sql.ansi.enabled", "false")

    assert_matches_sql(
        JOBS[name](spark, odd_data), connect_duckdb(odd_data), get_job_sql(JOBS[name])
    )


@pytest.mark.parametrize(
    "wrong", [[("a", 1.00001)], [("a", None)], [("A", 1.0)], [("a", 1.0)] * 2]
)
def test_the_comparison_notices_a_difference(table, wrong):
    with pytest.raises(AssertionError):
        assert_rows_equal(table([("a", 1.0)], "key string, value double"), wrong)
