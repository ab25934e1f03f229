"""Check that every job with a SQL definition matches it on realistic, edge-case and empty tables.

The edge-case runs force the jobs to use their large-table plans.
"""

from __future__ import annotations

import re
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import (
    DEFINITIONS,
    assert_matches_definition,
    get_physical_plan,
    capture_writes,
    force_large_table_plans,
)
from tillwise.catalog import JOBS


class Runs(NamedTuple):
    comparisons: dict[str, Future]
    computed: list[DataFrame]


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def runs(request: pytest.FixtureRequest, spark: SparkSession) -> Runs:
    """Run the jobs for the selected tests concurrently, since one small job leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        case["name"]
        for case in cases
        if "name" in case and case["runs"] == request.param
    ]

    def run_and_compare(name: str) -> None:
        result_df = JOBS[name](spark, data_dir)
        captured_dfs.append(result_df)
        assert_matches_definition(result_df, name, data_dir)

    plan_context = (
        force_large_table_plans(spark) if request.param == "awkward" else nullcontext()
    )
    with plan_context, capture_writes() as captured_dfs, ThreadPoolExecutor(4) as pool:
        return Runs(
            {name: pool.submit(run_and_compare, name) for name in job_names},
            captured_dfs,
        )


@pytest.mark.parametrize("name", [name for name in JOBS if name in DEFINITIONS])
def test_result_matches_sql_definition(runs, name):
    runs.comparisons[name].result()


def test_plans_avoid_cartesian_joins_and_row_wise_python_udfs(runs):
    for df in runs.computed:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
        )
