"""Inventory report tests with hand-calculated expected results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.samples import (
    DAY,
    date_range,
    make_product,
    make_sale,
    make_stock_count,
    make_store,
    make_supplier,
)
from tests.support import collect_as_dict, collect_sorted_rows
from tillwise import inventory


def test_slow_movers_lookback_window_spans_31_days(spark, make_tables):
    rows = [
        make_sale(date_id=DAY - timedelta(days_ago), quantity_sold=units)
        for days_ago, units in {0: 1, 30: 2, 31: 400}.items()
    ]
    assert collect_as_dict(
        inventory.slow_movers(spark, make_tables(fact_sales=rows)),
        "product_id",
        "units_sold_30d",
    ) == {1: 3}


def test_alerts_exclude_stock_at_reorder_level_and_respect_latest_only(
    spark, make_tables
):
    folder = make_tables(
        fact_inventory=[
            make_stock_count(1, stock_on_hand=6),
            make_stock_count(2, stock_on_hand=7),
        ]
    )
    assert collect_as_dict(
        inventory.reorder_alerts_view(spark, folder), "stock_on_hand", "units_short"
    ) == {6: 1}
    assert inventory.reorder_alerts_view(spark, folder, latest_only=True).isEmpty()


def test_reorder_quantity_covers_lead_time_demand_and_safety_stock(spark, make_tables):
    folder = make_tables(
        fact_inventory=[
            make_stock_count(1, reorder_level=35),
            make_stock_count(2, store_id=2),
        ]
    )
    for safety_rate, expected_units in {0.2: 70 + 7 - 2, 1.0: 70 + 35 - 2}.items():
        orders = inventory.reorder_quantities(spark, folder, safety_rate, store_id=1)
        assert collect_as_dict(orders, "inventory_id", "suggested_reorder_qty") == {
            1: expected_units
        }


def test_repeated_stock_counts_do_not_inflate_turnover(spark, make_tables):
    counts = [
        make_stock_count(inventory_id, stock_on_hand=2) for inventory_id in range(9)
    ]
    folder = make_tables(
        fact_sales=[
            make_sale(quantity_sold=10),
            make_sale(quantity_sold=10),
            make_sale(product_id=2, quantity_sold=10),
        ],
        fact_inventory=[*counts, make_stock_count(9, product_id=2, stock_on_hand=10)],
    )
    assert collect_sorted_rows(inventory.inventory_turnover(spark, folder)) == [
        ("Toys", 30, 6, 5)
    ]


def test_null_product_id_does_not_hide_discrepancies(spark, make_tables):
    folder = make_tables(
        fact_sales=[make_sale(product_id=product_id) for product_id in (1, 2, None)],
        fact_inventory=[
            make_stock_count(product_id or 0, product_id=product_id)
            for product_id in (2, 3, None)
        ],
    )
    assert collect_sorted_rows(
        inventory.sales_inventory_discrepancies(spark, folder)
    ) == [
        (1, "in_sales_not_inventory"),
        (3, "in_inventory_not_sales"),
    ]


def test_dead_stock_includes_products_without_sales(spark, make_tables):
    folder = make_tables(
        fact_sales=[
            make_sale(product_id=1, quantity_sold=70),
            make_sale(product_id=2, quantity_sold=69),
        ],
        fact_inventory=[
            make_stock_count(i, product_id=i, stock_on_hand=i) for i in (1, 2, 3)
        ],
    )
    assert collect_as_dict(
        inventory.dead_stock_value(spark, folder), "inventory_id", "dead_stock_value"
    ) == {2: 16, 3: 24}


def test_stockout_episode_spans_first_low_stock_count_to_restock(spark, make_tables):
    weeks = date_range(DAY, 35)[::7]
    snapshots = zip([*weeks, weeks[1]], [5, 9, None, 7, 0, 1])
    counts = [
        make_stock_count(inventory_id, date_id=day, stock_on_hand=stock)
        for inventory_id, (day, stock) in enumerate(snapshots)
    ]
    assert collect_sorted_rows(
        inventory.stockout_episodes(spark, make_tables(fact_inventory=counts))
    ) == [
        (1, 1, weeks[3], weeks[0], weeks[1], 2, 6, 21),
        (1, 1, None, weeks[4], weeks[4], 1, 7, None),
    ]


def test_demand_variability_increases_required_reorder_level(spark, make_tables):
    days = date_range(DAY, 4)
    folder = make_tables(
        dim_supplier=[make_supplier(lead_time_days=9)],
        fact_sales=[
            *(make_sale(date_id=day, quantity_sold=2) for day in days),
            *(
                make_sale(date_id=day, quantity_sold=4, product_id=2)
                for day in days[::2]
            ),
        ],
        fact_inventory=[
            make_stock_count(product_id, product_id=product_id)
            for product_id in (1, 2, 3)
        ],
    )
    required_levels = collect_as_dict(
        inventory.reorder_level_review(spark, folder, demand_days=4),
        "product_id",
        "needed_level",
    )
    assert required_levels == pytest.approx(
        {1: 18, 2: 18 + 1.645 * 2 * 3, 3: 0}, abs=0.01
    )


def test_transfers_stay_within_region_and_do_not_exceed_surplus(spark, make_tables):
    stock_by_store = {1: 25, 2: 23, 3: 4, 4: 6, 5: 15, 6: 900}
    folder = make_tables(
        dim_store=[
            *(make_store(store_id) for store_id in range(1, 6)),
            make_store(6, region="South"),
        ],
        fact_inventory=[
            make_stock_count(
                store_id, store_id=store_id, stock_on_hand=stock, reorder_level=10
            )
            for store_id, stock in stock_by_store.items()
        ],
    )
    transfers = inventory.stock_transfer_plan(spark, folder).select(
        "from_store_id", "to_store_id", "units"
    )
    assert collect_sorted_rows(transfers) == [(1, 3, 5), (2, 3, 1), (2, 4, 2)]


def test_supplier_dependence_reports_top_and_slow_supplier_shares(spark, make_tables):
    folder = make_tables(
        dim_supplier=[
            make_supplier(1, lead_time_days=10),
            make_supplier(2, lead_time_days=9),
        ],
        dim_product=[make_product(1), make_product(2, supplier_id=2)],
        fact_sales=[make_sale(revenue=25), make_sale(product_id=2, revenue=75)],
    )
    assert collect_sorted_rows(inventory.supplier_dependence(spark, folder)) == [
        ("Toys", 100, 2, 1.6, 2, "Supplier 2", 75, 25, 0)
    ]
