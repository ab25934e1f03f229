"""Check that the sketch-based reports stay within their error bounds."""

import numpy as np
import pytest

from tests.support import DEFINITIONS, assert_same_rows, collect_sorted_rows, run_sql
from tillwise.quality import approx_revenue_fences
from tillwise.sales import approx_distinct_activity
from tillwise.sources.tables import open_tables


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_approx_quartiles_are_within_rank_error_and_outlier_counts_are_exact(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    enriched_sales_sql = DEFINITIONS["enriched_sales"]
    sql = f"SELECT category, revenue::DOUBLE AS revenue FROM ({enriched_sales_sql}) WHERE revenue IS NOT NULL"
    sales = run_sql(data_dir, sql).to_pandas()
    revenues_by_group = {
        ("category", category): revenues
        for category, revenues in sales.groupby("category").revenue
    }
    if len(sales):
        revenues_by_group["all", None] = sales.revenue

    for row in approx_revenue_fences(spark, data_dir).collect():
        revenues = np.sort(revenues_by_group.pop((row.scope, row.category)))
        assert row.sales_rows == len(revenues)
        for quartile, probability in [(row.q1, 0.25), (row.q3, 0.75)]:
            ranks = np.flatnonzero(revenues == quartile) + 1
            assert (
                np.abs(ranks - probability * len(revenues)).min()
                <= 0.001 * len(revenues) + 1
            )
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_bound, row.upper_bound) == pytest.approx(
            (row.q1 - iqr_margin, row.q3 + iqr_margin)
        )
        assert (
            row.outlier_rows
            == ((revenues < row.lower_bound) | (revenues > row.upper_bound)).sum()
        )
    assert not revenues_by_group


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    approx_rows = collect_sorted_rows(approx_distinct_activity(spark, data_dir))
    exact_rows = collect_sorted_rows(
        run_sql(data_dir, DEFINITIONS["exact_distinct_activity"])
    )
    assert [row[:4] for row in approx_rows] == [row[:4] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[4:] == pytest.approx(exact_row[4:], rel=0.03)


def test_approx_distinct_counts_ignore_row_order_and_duplicates(spark, medium):
    tables = open_tables(spark, medium)
    shuffled_tables = tables.replacing(
        fact_sales=tables.sales.union(tables.sales).repartition(5)
    )
    assert_same_rows(
        *(
            approx_distinct_activity(spark, source).drop("sales_rows")
            for source in (shuffled_tables, tables)
        )
    )
