"""Every job with a reference SQL query must match that query's result."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.plans import executed_plan
from tests.support.tables import (
    assert_same_rows,
    normalize_column_types,
    query_with_columns,
    collect_rows,
)
from tillroll.catalog import jobs, plain_sql

JOBS = {name: job for name, job in jobs().items() if plain_sql(job)}

# Maps each input directory fixture to the Spark session fixture that reads it.
SETUPS = {"sample_dir": "spark", "awkward_dir": "spread_spark", "empty_dir": "spark"}


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected case. Cases run concurrently because each is too small to use all cores."""

    def run_job(job, spark, input_dir):
        df = job(spark, input_dir)
        return normalize_column_types(df.dtypes), collect_rows(df), executed_plan(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job,
            JOBS[case["name"]],
            *map(request.getfixturevalue, (SETUPS[case["folder"]], case["folder"]))
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SETUPS)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(request, results, name, folder):
    sql = plain_sql(JOBS[name])
    columns, rows, plan = results[name, folder].result()
    expected_columns, expected = query_with_columns(
        request.getfixturevalue(folder), sql
    )

    assert columns == expected_columns
    assert_same_rows(rows, expected)
    assert rows or folder == "empty_dir"
    if "\nORDER BY" in sql:
        assert rows == expected
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
