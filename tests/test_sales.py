"""Tests for the sales reports against hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.samples import date_range, make_product, make_sale, make_store
from tests.support import collect_as_dict, collect_sorted_rows
from tillwise import sales


def make_sales_with_revenues(*revenues: float | None) -> list[dict]:
    return [
        make_sale(product_id=product_id, revenue=revenue)
        for product_id, revenue in enumerate(revenues, start=1)
    ]


def test_tied_products_share_rank_and_null_revenue_ranks_last(spark, make_tables):
    ranks_df = sales.product_rank_in_store(
        spark, make_tables(fact_sales=make_sales_with_revenues(None, 30, 30, -5))
    )
    assert collect_as_dict(ranks_df, "product_id", "revenue_rank") == {
        2: 1,
        3: 1,
        4: 3,
        1: 4,
    }
    assert collect_as_dict(ranks_df, "product_id", "dense_revenue_rank") == {
        2: 1,
        3: 1,
        4: 2,
        1: 3,
    }


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [
        ((70, 20, 10), "ABC"),
        ((700.01, 200, 99.99), "BCC"),
        ((40, 40, 20), "BBC"),
        ((5, -5), "CC"),
    ],
)
def test_abc_thresholds_are_inclusive_and_unrounded(
    spark, make_tables, revenues, classes
):
    result_df = sales.abc_classification(
        spark, make_tables(fact_sales=make_sales_with_revenues(*revenues))
    )
    assert collect_as_dict(result_df, "product_id", "abc_class") == dict(
        enumerate(classes, start=1)
    )


def test_remainder_rows_are_assigned_to_first_quartiles(spark, make_tables):
    data_dir = make_tables(
        fact_sales=[
            make_sale(store_id=store_id, revenue=100 - store_id)
            for store_id in range(6)
        ]
    )
    quartiles = collect_as_dict(
        sales.store_revenue_quartiles(spark, data_dir),
        "store_id",
        "performance_quartile",
    )
    assert quartiles == dict(enumerate([1, 1, 2, 2, 3, 4]))


def test_top_products_include_ties_at_cutoff(spark, make_tables):
    data_dir = make_tables(
        dim_product=[make_product(product_id) for product_id in range(5)],
        fact_sales=make_sales_with_revenues(9, 5, 5, 1),
    )
    top_products_df = sales.top_products_by_category_region(spark, data_dir, places=2)
    assert collect_as_dict(top_products_df, "product_name", "rnk") == {
        "TOYS-1": 1,
        "TOYS-2": 2,
        "TOYS-3": 2,
    }


def test_moving_average_skips_days_without_sales(spark, make_tables):
    revenues = {date(2024, 1, 1): 10, date(2024, 1, 2): 20, date(2024, 3, 1): 0.01}
    data_dir = make_tables(
        fact_sales=[
            make_sale(date_id=day, revenue=revenue) for day, revenue in revenues.items()
        ]
    )
    averages = [
        row[2]
        for row in collect_sorted_rows(
            sales.moving_avg_daily_revenue(spark, data_dir, days=2)
        )
    ]
    assert averages == [10, 15, Decimal("10.01")]


def test_growth_is_null_for_first_month_and_after_zero_revenue(spark, make_tables):
    revenues = {1: 80, 3: 100, 4: 0, 5: 7}
    data_dir = make_tables(
        fact_sales=[
            make_sale(date_id=date(2024, month, 9), revenue=revenues[month])
            for month in revenues
        ]
    )
    growth = collect_as_dict(
        sales.month_over_month_growth(spark, data_dir), "month", "mom_growth_pct"
    )
    assert growth == {1: None, 3: 25, 4: -100, 5: None}


def test_new_store_counts_toward_total_but_not_like_for_like_growth(spark, make_tables):
    prior_date = date(2023, 5, 1)
    current_date = date(2024, 5, 31)
    rows = [
        make_sale(date_id=prior_date, revenue=100),
        make_sale(date_id=current_date, revenue=110),
        make_sale(date_id=current_date, store_id=2),
    ]
    assert collect_sorted_rows(
        sales.like_for_like_growth(spark, make_tables(fact_sales=rows))
    ) == [("North", 100, 120, 20, 1, 10)]


def test_like_for_like_growth_excludes_store_opening_and_closing_months(
    spark, make_tables
):
    new_store_dates = date_range(date(2023, 11, 30), 398)
    closed_store_dates = date_range(date(2023, 1, 1), 400)
    rows = [make_sale(date_id=day) for day in new_store_dates] + [
        make_sale(date_id=day, store_id=2) for day in closed_store_dates
    ]
    growth = sales.like_for_like_growth(spark, make_tables(fact_sales=rows)).first()
    assert (growth.comparable_store_months, growth.like_for_like_pct) == (2, 0)


def test_tied_products_are_split_into_equal_sized_quartiles(spark, make_tables):
    rows = [
        make_sale(product_id=10**12 + offset, revenue=amount)
        for offset, amount in enumerate([9] * 6 + [2, 1])
    ]
    quartiles = collect_sorted_rows(
        sales.product_revenue_quartiles(spark, make_tables(fact_sales=rows))
    )
    assert [quartile for _, _, quartile in quartiles] == [1, 1, 2, 2, 3, 3, 4, 4]


def test_date_range_is_inclusive_and_regions_without_sales_are_omitted(
    spark, make_tables
):
    days = date_range(date(2024, 1, 1), 4)
    data_dir = make_tables(
        dim_store=[make_store(1), make_store(2, region="South")],
        fact_sales=[make_sale(date_id=day) for day in days],
    )
    assert collect_sorted_rows(
        sales.region_sales_between(spark, data_dir, days[1], days[2], "North")
    ) == [("North", 2, 20)]
    assert (
        collect_sorted_rows(
            sales.region_sales_between(spark, data_dir, days[1], days[2], "South")
        )
        == []
    )


def test_days_and_stores_without_sales_are_zero_filled(spark, make_tables):
    first_day, second_day = date_range(date(2024, 2, 28), 2)
    revenue_df = sales.date_sequence_revenue(
        spark,
        make_tables(fact_sales=[make_sale(date_id=second_day)]),
        first_day,
        days=2,
    )
    assert collect_sorted_rows(revenue_df) == [
        (1, first_day, 0, 0),
        (1, second_day, 1, 10),
        (2, first_day, 0, 0),
        (2, second_day, 0, 0),
    ]


def test_reports_filter_by_store_or_product(spark, make_tables):
    rows = [
        make_sale(
            store_id=store_id, product_id=product_id, revenue=store_id * product_id
        )
        for store_id in (1, 2)
        for product_id in (1, 3)
    ]
    data_dir = make_tables(fact_sales=rows)
    assert collect_sorted_rows(
        sales.store_pair_revenue(spark, data_dir, product_id=3)
    ) == [(3, 1, 2, 3, 6, -3)]
    assert collect_as_dict(
        sales.store_running_revenue(spark, data_dir, store_id=2),
        "store_id",
        "cumulative_revenue",
    ) == {2: 8}
