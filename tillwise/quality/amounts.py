"""Validation of stored amounts and product names against their derived values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    equal_null,
    lit,
    startswith,
    substring,
    upper,
)

from tillwise.functions.columns import all_not_null
from tillwise.functions.money import derived_revenue, derived_unit_cost, extended_amount
from tillwise.operators.joins import join_dimension
from tillwise.sources.tables import Source, open_tables

# Product names start with this many letters of the category in uppercase, followed by a hyphen.
NAME_PREFIX_LETTERS = 4


def sales_measure_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales whose revenue or cost is null or inconsistent with quantity, price and discount."""
    tables = open_tables(spark, source)
    audited = with_expected_amounts(tables.sales, tables.products).select(
        "transaction_id",
        "product_id",
        "revenue",
        "expected_revenue",
        _is_mismatch("revenue", "expected_revenue").alias("revenue_wrong"),
        "cost",
        "expected_cost",
        _is_mismatch("cost", "expected_cost").alias("cost_wrong"),
    )
    return audited.where(col("revenue_wrong") | col("cost_wrong"))


def with_expected_amounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``expected_revenue`` and ``expected_cost`` to sales. Each is null if any of its inputs is null."""
    return join_dimension(sales, products, "unit_cost", how="left").withColumns(
        {
            "expected_revenue": derived_revenue(
                "quantity_sold", "unit_price", "discount_pct"
            ),
            "expected_cost": extended_amount("quantity_sold", "unit_cost"),
        }
    )


def product_catalog_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return products whose cost is inconsistent with price and margin, or whose name lacks the category prefix."""
    products = open_tables(spark, source).products.withColumns(
        {
            "expected_prefix": concat(
                upper(substring("category", 1, NAME_PREFIX_LETTERS)), lit("-")
            ),
            "expected_unit_cost": derived_unit_cost("unit_price", "margin_pct"),
        }
    )
    has_prefix = startswith("product_name", "expected_prefix").eqNullSafe(True)
    audited = products.select(
        "product_id",
        "product_name",
        "expected_prefix",
        (all_not_null("expected_prefix") & ~has_prefix).alias("name_wrong"),
        "unit_cost",
        "expected_unit_cost",
        _is_mismatch("unit_cost", "expected_unit_cost").alias("cost_wrong"),
    )
    return audited.where(col("name_wrong") | col("cost_wrong"))


def _is_mismatch(actual_col: str, expected_col: str) -> Column:
    return all_not_null(expected_col) & ~equal_null(actual_col, expected_col)
