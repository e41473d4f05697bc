"""Compare each job that has reference SQL against the result of running that SQL in DuckDB."""

import re
from functools import partial

import pytest

from claimtrail.plans.catalogue import JOBS, get_reference_sql
from claimtrail.session import run_concurrently
from tests.support import (
    query_duckdb,
    assert_tables_equal,
    get_physical_plan,
    collect_rows,
)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, small, dirty, empty, capsys, name):
    def run_and_compare(folder):
        result = JOBS[name](spark, folder)
        assert_tables_equal(result, query_duckdb(folder, get_reference_sql(name)))
        return result

    assert query_duckdb(
        dirty, get_reference_sql(name)
    ).num_rows, "The dirty claims must give the job work to do"
    results = run_concurrently(
        spark, *(partial(run_and_compare, folder) for folder in (small, dirty, empty))
    )
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", get_physical_plan(results[0], capsys)
    )


@pytest.mark.parametrize(
    "name",
    [
        "yearly_patients",
        "yearly_new_patients",
        "yearly_new_patients_by_code",
        "index_procedures",
        "index_procedures_by_year",
    ],
)
def test_report_row_order_matches_reference_sql(spark, small, name):
    assert collect_rows(JOBS[name](spark, small)) == collect_rows(
        query_duckdb(small, get_reference_sql(name))
    )
