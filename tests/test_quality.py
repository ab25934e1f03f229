"""Tests for the data quality checks against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

from tests.samples import make_product, make_sale
from tests.support import collect_as_dict, collect_sorted_rows
from tillwise import quality
from tillwise.quality.keys import QUARANTINED_SALES, VALIDATED_SALES


def test_revenue_at_iqr_bound_is_not_an_outlier(spark, make_tables):
    revenues = [-5.01, -5, 10, 10, 15, 20, 20, 35, 35.01]
    data_dir = make_tables(
        fact_sales=[
            make_sale(transaction_id, revenue=revenue)
            for transaction_id, revenue in enumerate(revenues)
        ]
    )
    outliers_df = quality.revenue_outliers(spark, data_dir).select(
        "transaction_id", "side", "lower_bound", "upper_bound"
    )
    assert collect_sorted_rows(outliers_df) == [(0, "low", -5, 35), (8, "high", -5, 35)]


def test_primary_key_audit_distinguishes_exact_duplicates_from_conflicts(
    spark, make_tables
):
    rows = [
        make_sale(1),
        *[make_sale(2, cost=None)] * 3,
        make_sale(3),
        make_sale(3, cost=None),
    ]
    audit = (
        quality.primary_key_audit(spark, make_tables(fact_sales=rows))
        .where("table_name = 'fact_sales'")
        .first()
    )
    assert (
        audit.row_count,
        audit.duplicate_rows,
        audit.repeated_keys,
        audit.conflicting_keys,
    ) == (6, 3, 2, 1)


def test_null_foreign_key_is_not_counted_as_orphan(spark, make_tables):
    data_dir = make_tables(
        fact_sales=[
            make_sale(store_id=store_id) for store_id in (1, None, 404, 404, 405)
        ]
    )
    audit_df = quality.foreign_key_audit(spark, data_dir).where(
        "null_rows + orphan_rows > 0"
    )
    assert collect_sorted_rows(audit_df) == [
        ("fact_sales", "store_id", "dim_store", 5, 1, 3, 2)
    ]


def test_every_sale_is_validated_or_quarantined(spark, make_tables, warehouse):
    rows = [
        make_sale(1, store_id=None),
        make_sale(2),
        make_sale(2),
        make_sale(3),
        make_sale(3, store_id=404),
        make_sale(4, product_id=404),
    ]
    quality.enforce_sales_keys(spark, make_tables(fact_sales=rows), warehouse.root)
    assert collect_as_dict(
        warehouse.read(VALIDATED_SALES), "transaction_id", "copies"
    ) == {1: 1, 2: 2}
    quarantined_df = warehouse.read(QUARANTINED_SALES).select(
        "transaction_id", "status"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (3, "conflicting_id"),
        (3, "conflicting_id"),
        (4, "unknown_product"),
    ]


def test_half_cent_rounds_away_from_zero(spark, make_tables):
    half_price = {"unit_price": 0.05, "discount_pct": 0.5}
    rows = [
        make_sale(1, revenue=0.03, **half_price),
        make_sale(2, quantity_sold=-1, revenue=-0.02, cost=-8, **half_price),
    ]
    audit_df = quality.sales_measure_audit(spark, make_tables(fact_sales=rows))
    assert collect_as_dict(audit_df, "transaction_id", "expected_revenue") == {
        2: Decimal("-0.03")
    }


def test_name_prefix_check_handles_unicode_uppercase_expansion(spark, make_tables):
    products = [
        make_product(1, category="Größen", product_name="GRÖSS-Box"),
        make_product(2, category="Tea"),
    ]
    audit_df = quality.product_catalog_audit(spark, make_tables(dim_product=products))
    assert collect_as_dict(audit_df, "product_id", "expected_prefix") == {2: "TEA-"}
