"""Tests of reports against hand-calculated results, using small inputs that cover nulls, ties and boundary values.

Unless overridden, a sale is 1 unit at a price of 10 and a cost of 8 on Friday, 15 November 2024,
and a stock count has 2 units on hand, a reorder level of 7 and a supplier lead time of 14 days.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.samples import (
    DAY,
    make_product,
    make_sale,
    make_stock_count,
    make_store,
    make_supplier,
)
from tests.support import collect_sorted_rows
from tillwise.catalog import JOBS

SATURDAY = date(2024, 11, 16)
BEFORE_CALENDAR = date(2022, 12, 31)
IN_WINDOW = DAY - timedelta(30)
BEFORE_WINDOW = DAY - timedelta(31)


def example(expected: list[tuple], **tables: list[dict]) -> tuple[dict, list[tuple]]:
    return tables, expected


EXAMPLES = {
    "category_bridge": example(
        [("A & B", 2, "A_and_B"), ("A & B ", 1, "A_and_B_")],
        dim_product=[
            make_product(key, category=name)
            for key, name in enumerate(["A & B", "A & B", "A & B ", None])
        ],
    ),
    "category_profitability": example(
        [("Toys", 20, 8, 12, 0.6, 4, 5), (None, 0, 8, -8, 0, 0, 0)],
        dim_product=[make_product(1), make_product(2, category=None)],
        fact_sales=[
            make_sale(date_id=date(2024, 10, 1), quantity_sold=3),
            make_sale(date_id=date(2024, 12, 31), cost=None),
            make_sale(date_id=date(2024, 9, 30)),
            make_sale(product_id=2, revenue=None, quantity_sold=0),
        ],
    ),
    "dashboard_kpi_rollup": example(
        [
            ("category", "Toys", 20, 12, 2, 2, 100, 1),
            ("month", "2024-11", 20, 12, 2, 2, 100, 1),
            ("region", "North", 10, 2, 1, 1, 50, 1),
            ("region", None, 10, 10, 1, 1, 50, 1),
            ("store", "1", 10, 2, 1, 1, 50, 1),
            ("store", "2", 10, 10, 1, 1, 50, 1),
            ("total", "all", 20, 12, 2, 2, 100, 1),
        ],
        dim_store=[make_store(1), make_store(2, region=None)],
        fact_sales=[
            make_sale(),
            make_sale(store_id=2, cost=None),
            make_sale(store_id=404),
        ],
    ),
    "days_of_cover": example(
        [(1, 1, DAY, 14, 31, 14, 1, 14, False), (404, 1, DAY, 13, 31, 14, 1, 13, True)],
        fact_sales=[
            make_sale(quantity_sold=30),
            make_sale(date_id=IN_WINDOW),
            make_sale(date_id=BEFORE_WINDOW),
            make_sale(store_id=404, quantity_sold=31),
            make_sale(product_id=2, quantity_sold=0),
        ],
        fact_inventory=[
            make_stock_count(1, stock_on_hand=14),
            make_stock_count(2, store_id=404, stock_on_hand=13),
            make_stock_count(3, product_id=2),
        ],
    ),
    "dead_stock_threshold": example(
        [
            ("all", None, 4, 2, 10, 15, 11, 3),
            ("category", "Idle", 1, 0, None, None, None, 0),
            ("category", "Toys", 3, 2, 10, 15, 11, 2),
        ],
        dim_product=[
            make_product(1),
            make_product(2),
            make_product(3),
            make_product(4, category="Idle"),
        ],
        fact_sales=[
            make_sale(product_id=key, quantity_sold=units)
            for key, units in ((1, 10), (2, 20), (3, None))
        ],
    ),
    "discount_effect_model": example(
        [("Toys", 4, 1, 1, 10, 0)],
        fact_sales=[
            make_sale(quantity_sold=10_000_000),
            make_sale(quantity_sold=10_000_001, discount_pct=0.1),
        ]
        * 2,
    ),
    "discount_impact": example(
        [("Discounted", 1, None, 10), ("Full Price", 3, 1.33, -0.01)],
        fact_sales=[
            make_sale(discount_pct=0.001, quantity_sold=None),
            make_sale(discount_pct=None, revenue=-0.01),
            make_sale(discount_pct=-0.1, revenue=0),
            make_sale(revenue=None, quantity_sold=2),
        ],
    ),
    "discount_margin_erosion": example(
        [
            ("Toys", "Discounted", 1, 20, 16, 4, 50, 60),
            ("Toys", "Full Price", 1, 10, 0, 10, None, 20),
        ],
        fact_sales=[
            make_sale(quantity_sold=2, discount_pct=0.2, revenue=16),
            make_sale(discount_pct=None, revenue=0),
            make_sale(cost=None),
        ],
    ),
    "festive_season_lift": example(
        [(0, None, 1, None), (1, 0.01, 2, 0.01)],
        fact_sales=[
            make_sale(revenue=0.01),
            make_sale(revenue=None),
            make_sale(date_id=date(2024, 12, 1), revenue=None),
            make_sale(date_id=BEFORE_CALENDAR),
        ],
    ),
    "forecast_baseline_accuracy": example(
        [("Toys", 3, 12, 2, 60, 60)],
        fact_sales=[
            make_sale(date_id=DAY - timedelta(days), revenue=amount)
            for days, amount in ((0, 10), (1, 0), (89, -10), (90, 99), (364, 8))
        ],
    ),
    "inventory_health": example(
        [
            (DAY, "North", "Toys", 2, 1, 8, 6 / 14, 48),
            (SATURDAY, "North", "Toys", 1, 0, 0, None, 16),
        ],
        fact_inventory=[
            make_stock_count(1, stock_on_hand=-1),
            make_stock_count(2, stock_on_hand=7),
            make_stock_count(3, stock_on_hand=None),
            make_stock_count(4, date_id=SATURDAY, reorder_level=0),
        ],
    ),
    "lead_time_stockout_correlation": example(
        [("Toys", 2, 9, 50, 1, None)],
        dim_supplier=[
            make_supplier(1),
            make_supplier(2, lead_time_days=4),
            make_supplier(3, lead_time_days=None),
        ],
        fact_inventory=[
            make_stock_count(1),
            make_stock_count(2, supplier_id=2, stock_on_hand=7),
            make_stock_count(3, supplier_id=3),
        ],
    ),
    "member_activity": example(
        [
            ("dim_product", 1, "TOYS-1", 0, 2, 10),
            ("dim_store", 1, "Store 1", 1, 2, 10),
            ("dim_store", 2, "Store 2", 0, 0, 0),
            ("dim_supplier", 1, "Supplier 1", 1, None, None),
        ],
        dim_product=[make_product(1)],
        fact_sales=[make_sale(), make_sale(revenue=None)],
        fact_inventory=[make_stock_count(product_id=None)],
    ),
    "month_end_stock_value": example(
        [
            (date(2023, 1, 31), 1, "Toys", 2, 1, 1, 8),
            (date(2023, 2, 28), 1, "Toys", 1, 1, -1, -8),
        ],
        fact_inventory=[
            make_stock_count(1, date_id=BEFORE_CALENDAR),
            make_stock_count(2, date_id=date(2023, 2, 1), stock_on_hand=None),
            make_stock_count(
                3, date_id=date(2023, 1, 31), product_id=2, stock_on_hand=50
            ),
            make_stock_count(
                4, date_id=date(2023, 1, 31), product_id=2, stock_on_hand=-1
            ),
        ],
    ),
    "never_sold_in_region": example(
        [(2, "TOYS-2", "Toys"), (3, "TOYS-3", "Toys")],
        dim_store=[make_store(1, region="Central"), make_store(2, region="central")],
        fact_sales=[
            make_sale(date_id=None, quantity_sold=0),
            make_sale(product_id=2, store_id=2),
            make_sale(product_id=None),
        ],
    ),
    "outliers_by_category": example(
        [("Dear", 1, 1, 100, 100, 100, 0), ("Toys", 5, 0, 0, -1, 7, 0)],
        dim_product=[make_product(1), make_product(2, category="Dear")],
        fact_sales=[
            *(make_sale(revenue=amount) for amount in (1, 2, 3, 4, 7, None)),
            make_sale(product_id=2, revenue=100),
        ],
    ),
    "price_variance": example(
        [
            (1, 200, 200.01, 0.01, 0.01),
            (404, 0, 10, 10, None),
            (None, None, None, None, None),
        ],
        fact_sales=[
            make_sale(product_id=key, unit_price=price)
            for key, price in ((1, 200), (1, 200.01), (404, 0), (404, 10), (None, None))
        ],
    ),
    "product_profitability_view": example(
        [
            (1, "TOYS-1", "Toys", 2, 30, 22, 0.001, 73.33),
            (2, "TOYS-2", "Toys", None, 10, None, None, None),
        ],
        fact_sales=[
            make_sale(discount_pct=0.001),
            make_sale(revenue=20, cost=None),
            make_sale(product_id=2, cost=None, quantity_sold=None, discount_pct=None),
            make_sale(product_id=404),
        ],
    ),
    "product_sales_slowdown": example(
        [(1, 31, 2, 62, 50), (404, 0, 1, -31, None)],
        fact_sales=[
            make_sale(quantity_sold=30),
            make_sale(date_id=IN_WINDOW),
            make_sale(date_id=BEFORE_WINDOW - timedelta(1), quantity_sold=4),
            make_sale(date_id=BEFORE_WINDOW, product_id=404, quantity_sold=-1),
            make_sale(product_id=2),
        ],
    ),
    "profit_change_drivers": example(
        [(1, 0.04, 4, -0.02, 9.97, -7.99, 2)],
        fact_sales=[
            make_sale(
                date_id=date(2023, 1, 1), quantity_sold=2, revenue=0.05, cost=0.01
            ),
            make_sale(),
            make_sale(product_id=404),
            make_sale(cost=None),
            make_sale(date_id=date(2025, 1, 1)),
        ],
    ),
    "quarter_extract": example(
        [("Twin", None, "Mall", "Toys", "November", 11, 10, 16, 2, 2)],
        dim_store=[make_store(key, store_name="Twin", region=None) for key in (1, 2)],
        fact_sales=[
            make_sale(),
            make_sale(store_id=2, revenue=None),
            make_sale(date_id=date(2025, 1, 1)),
            make_sale(product_id=None),
        ],
    ),
    "region_annual_revenue": example(
        [("North", 2023, 10), (None, 2024, None)],
        dim_store=[make_store(1), make_store(2, region=None)],
        fact_sales=[
            make_sale(date_id=date(2023, 1, 1)),
            make_sale(date_id=date(2025, 1, 1)),
            make_sale(store_id=2, revenue=None),
        ],
    ),
    "regional_price_index": example(
        [("North", "Toys", 4, 46, 40, 115)],
        dim_product=[make_product(1), make_product(2, unit_price=0)],
        fact_sales=[
            make_sale(),
            make_sale(quantity_sold=3, unit_price=12),
            make_sale(quantity_sold=-1),
            make_sale(product_id=2),
        ],
    ),
    "reorder_calculator": example(
        [
            (1, 1, DAY, "TOYS-1", "Toys", 7, 7, "Supplier 1", 14, 1, 8, "OK"),
            (1, 2, DAY, "TOYS-2", "Toys", 2, None, "Supplier 1", 14, None, None, "OK"),
            (
                404,
                1,
                DAY,
                "TOYS-1",
                "Toys",
                2,
                7,
                "Supplier 1",
                14,
                1,
                13,
                "Reorder Now",
            ),
        ],
        fact_inventory=[
            make_stock_count(1),
            make_stock_count(2, stock_on_hand=7),
            make_stock_count(3, product_id=2, reorder_level=None),
            make_stock_count(4, store_id=404),
            make_stock_count(5, product_id=3),
            make_stock_count(6, product_id=3, supplier_id=None),
        ],
    ),
    "revenue_at_risk": example(
        [(1, 3, 2, 100, 1, 16)],
        fact_sales=[
            make_sale(quantity_sold=70),
            make_sale(product_id=2, quantity_sold=69),
        ],
        fact_inventory=[
            make_stock_count(1),
            make_stock_count(2, product_id=2),
            make_stock_count(3, product_id=3, stock_on_hand=None),
        ],
    ),
    "seasonal_demand": example(
        [(11, "November", "Toys", 4), (11, "November", None, None)],
        dim_product=[make_product(1), make_product(2, category=None)],
        fact_sales=[
            make_sale(quantity_sold=5, store_id=None),
            make_sale(date_id=date(2023, 11, 1), quantity_sold=-1),
            make_sale(product_id=2, quantity_sold=None),
        ],
    ),
    "stock_movement_ledger": example(
        [
            (1, 1, BEFORE_WINDOW, DAY, 10, 2, 3, 0, 5, 40),
            (1, 1, DAY, SATURDAY, 2, 9, 0, 7, 0, 0),
        ],
        fact_sales=[
            make_sale(date_id=BEFORE_WINDOW),
            make_sale(date_id=IN_WINDOW),
            make_sale(),
            make_sale(),
        ],
        fact_inventory=[
            make_stock_count(1, date_id=BEFORE_WINDOW, stock_on_hand=10),
            make_stock_count(2, date_id=IN_WINDOW, stock_on_hand=99),
            make_stock_count(3, date_id=IN_WINDOW, stock_on_hand=None),
            make_stock_count(4),
            make_stock_count(5, date_id=SATURDAY, stock_on_hand=9),
        ],
    ),
    "stockout_risk": example(
        [
            (1, None, "Store 1", "TOYS-1", -1, 8, 10, -0.13),
            (2, DAY, "Store 1", "TOYS-1", -1, 0, 10, None),
        ],
        dim_supplier=[
            make_supplier(1, lead_time_days=10),
            make_supplier(2, lead_time_days=9),
        ],
        fact_inventory=[
            make_stock_count(1, date_id=None, stock_on_hand=-1, reorder_level=8),
            make_stock_count(2, stock_on_hand=-1, reorder_level=0),
            make_stock_count(3, stock_on_hand=7),
            make_stock_count(4, supplier_id=2),
        ],
    ),
    "store_cohort_activity": example(
        [(1, BEFORE_CALENDAR, 2024, 11, 2)],
        fact_sales=[
            make_sale(),
            make_sale(),
            make_sale(date_id=SATURDAY),
            make_sale(date_id=BEFORE_CALENDAR),
            make_sale(store_id=None),
        ],
    ),
    "store_type_profitability": example(
        [("Mall", 1, 30, 14, 46.67), (None, 1, 0, -8, None)],
        dim_store=[make_store(1), make_store(2, store_type=None), make_store(3)],
        fact_sales=[
            make_sale(),
            make_sale(revenue=20),
            make_sale(store_id=2, revenue=0),
        ],
    ),
    "supplier_dependence": example(
        [("Toys", 1000, 1, 1, 1, "Supplier 1", 10, 10, 90)],
        dim_product=[
            make_product(1),
            make_product(2, supplier_id=None),
            make_product(3, supplier_id=404),
        ],
        fact_sales=[
            make_sale(revenue=100),
            make_sale(product_id=2, revenue=400),
            make_sale(product_id=3, revenue=500),
        ],
    ),
    "supplier_order_plan": example(
        [(1, 1, "Supplier 1", 14, 2, 26, 104, 1)],
        dim_product=[make_product(1), make_product(2, unit_cost=None), make_product(3)],
        fact_inventory=[
            make_stock_count(1),
            make_stock_count(2, product_id=2),
            make_stock_count(3, product_id=3, stock_on_hand=7),
        ],
    ),
    "supplier_stockouts": example(
        [(None, 0.9, 14, 1, 3, 33.33)],
        dim_supplier=[make_supplier(key, supplier_name=None) for key in (1, 2)],
        fact_inventory=[
            make_stock_count(1),
            make_stock_count(2, supplier_id=2, stock_on_hand=7),
            make_stock_count(3, reorder_level=None),
            make_stock_count(4, supplier_id=404),
        ],
    ),
    "top_margin_products": example(
        [(key, "Same", "Toys", 0.2) for key in range(1, 10)]
        + [(12, "TOYS-12", "Toys", 0.3)],
        dim_product=[
            make_product(0, margin_pct=None),
            *(make_product(key, product_name="Same") for key in range(11, 0, -1)),
            make_product(12, margin_pct=0.3),
        ],
    ),
    "weekend_performance": example(
        [(0, 3, 0.01, 0.01), (1, 1, None, None)],
        fact_sales=[
            *(make_sale(revenue=amount) for amount in (0.01, 0, None)),
            make_sale(date_id=SATURDAY, revenue=None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, make_tables) -> dict[str, Future]:
    """Run the reports concurrently, since a single small job leaves most cores idle."""
    folders = {name: make_tables(**tables) for name, (tables, _) in EXAMPLES.items()}
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda name: collect_sorted_rows(JOBS[name](spark, folders[name])), name
            )
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(results, name):
    def with_tolerance(value: object) -> object:
        return (
            pytest.approx(float(value), abs=1e-9)
            if isinstance(value, Decimal | float)
            else value
        )

    assert [
        tuple(map(with_tolerance, row)) for row in results[name].result()
    ] == EXAMPLES[name][1]


def test_null_profile_counts_only_nulls_and_includes_empty_tables(spark, make_tables):
    folder = make_tables(
        dim_store=[make_store(city="")],
        fact_sales=[make_sale(revenue=0, cost=None)] * 2,
    )
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(JOBS["null_profile"](spark, folder))
    }
    columns = [
        ("dim_store", "city"),
        ("fact_sales", "revenue"),
        ("fact_sales", "cost"),
        ("fact_inventory", "date_id"),
    ]
    assert len(profile) == 46 and [profile[column] for column in columns] == [
        (1, 0),
        (2, 0),
        (2, 2),
        (0, 0),
    ]
