"""Tests for the profitability reports against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.samples import make_sale, make_store
from tests.support import collect_as_dict, collect_sorted_rows
from tillwise import profitability


def test_margin_is_null_for_zero_revenue_or_null_cost(spark, make_tables):
    data_dir = make_tables(
        dim_store=[make_store(store_id) for store_id in (1, 2, 3)],
        fact_sales=[
            make_sale(revenue=3, cost=1),
            make_sale(store_id=2, revenue=0),
            make_sale(store_id=3, cost=None),
        ],
    )
    margins = collect_as_dict(
        profitability.store_performance_view(spark, data_dir),
        "store_id",
        "gross_margin_pct",
    )
    assert margins == {1: Decimal("66.67"), 2: None, 3: None}


def test_margin_at_threshold_is_not_flagged_as_low(spark, make_tables):
    data_dir = make_tables(
        dim_store=[make_store(1), make_store(2, region="South")],
        fact_sales=[
            make_sale(revenue=100, cost=85),
            make_sale(store_id=2, revenue=100, cost=85.01),
        ],
    )
    summary_df = profitability.regional_summary(spark, data_dir).select(
        "region", "total_revenue", "low_margin"
    )
    assert collect_sorted_rows(summary_df) == [
        ("North", 100, False),
        ("South", 100, True),
        ("TOTAL", 200, None),
    ]


@pytest.mark.parametrize(
    ("revenues", "flagged"),
    [([1, 2, 3], [2]), ([1, 2, 3, 4], [2, 3]), ([1, 2, 2, 3], [3])],
)
def test_high_revenue_flag_requires_revenue_above_median(
    spark, make_tables, revenues, flagged
):
    data_dir = make_tables(
        dim_store=[make_store(store_id) for store_id in range(4)],
        fact_sales=[
            make_sale(store_id=store_id, revenue=amount, cost=amount)
            for store_id, amount in enumerate(revenues)
        ],
    )
    scorecard_df = profitability.store_scorecard(spark, data_dir).where(
        "high_revenue_low_margin"
    )
    assert [row[0] for row in collect_sorted_rows(scorecard_df)] == flagged


def test_reconciliation_reports_revenue_gap_from_unmatched_product(spark, make_tables):
    data_dir = make_tables(
        fact_sales=[make_sale(), make_sale(product_id=404, revenue=3)]
    )
    assert collect_sorted_rows(
        profitability.totals_reconciliation(spark, data_dir)
    ) == [
        ("category", "Toys", 10, 10, 0, True),
        ("region", "North", 13, 10, 3, False),
    ]


def test_discount_effect_model_controls_for_product(spark, make_tables):
    cases = [(1, 0.0, 1), (1, 0.1, 1), (2, 0.2, 50), (2, 0.3, 50)]
    rows = [
        make_sale(product_id=product_id, discount_pct=discount, quantity_sold=units)
        for product_id, discount, units in cases
    ]
    model = profitability.discount_effect_model(
        spark, make_tables(fact_sales=rows)
    ).first()
    assert model.correlation > 0.8 and model.slope == 0


def test_discount_depth_response_uses_per_product_full_price_baseline(
    spark, make_tables
):
    rows = [
        make_sale(quantity_sold=1),
        make_sale(quantity_sold=3, revenue=30, cost=24),
        make_sale(quantity_sold=2, discount_pct=0.1, revenue=18, cost=16),
        make_sale(quantity_sold=5, discount_pct=0.101, revenue=45, cost=40),
        make_sale(quantity_sold=900, discount_pct=0.1, product_id=2),
    ]
    assert collect_sorted_rows(
        profitability.discount_depth_response(spark, make_tables(fact_sales=rows))
    ) == [
        ("Toys", 10, 1, 100, 2, 4),
        ("Toys", 15, 1, 250, 5, 4),
    ]
