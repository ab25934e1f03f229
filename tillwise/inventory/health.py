"""Reports on overall inventory health and how stock relates to sales.

The two fact tables are never joined directly: each is first reduced to one row per product or
position. Otherwise the join would fan out, duplicating each sale for every stock count of its product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    when,
)

from tillwise.functions.columns import all_not_null
from tillwise.functions.money import (
    money_sum_or_zero,
    safe_divide,
    rounded_double,
    integer_sum_or_zero,
)
from tillwise.functions.stock import is_below_reorder_level, stock_at_cost, units_short
from tillwise.inventory.positions import (
    DEAD_STOCK_UNITS,
    RECENT_DAYS,
    is_dead_stock,
    latest_counts,
    get_products_with_recent_units,
)
from tillwise.operators.joins import join_dimension
from tillwise.sources.tables import Source, open_tables


def inventory_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each category's turnover ratio: units sold divided by the average stock of its products.

    Only products with both sales and stock counts are included, and they are weighted equally in the average.
    """
    tables = open_tables(spark, source)
    units_sold = tables.sales.groupBy("product_id").agg(
        F.sum("quantity_sold").alias("units")
    )
    avg_stock = tables.inventory.groupBy("product_id").agg(
        avg("stock_on_hand").alias("stock")
    )
    return (
        units_sold.join(avg_stock, "product_id")
        .join(tables.products, "product_id")
        .groupBy("category")
        .agg(
            F.sum("units").alias("units_sold"), avg("stock").alias("avg_stock_on_hand")
        )
        .withColumn(
            "turnover_ratio",
            rounded_double(safe_divide("units_sold", "avg_stock_on_hand")),
        )
    )


def sales_inventory_discrepancies(spark: SparkSession, source: Source) -> DataFrame:
    """Find products that appear in sales but not in inventory, or vice versa."""
    tables = open_tables(spark, source)
    sales_products = tables.sales.select("product_id", lit(True).alias("is_sale"))
    inventory_products = tables.inventory.select(
        "product_id", lit(False).alias("is_sale")
    )
    discrepancy = when(bool_and("is_sale"), "in_sales_not_inventory").when(
        ~bool_or("is_sale"), "in_inventory_not_sales"
    )
    return (
        sales_products.unionByName(inventory_products)
        .where(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(discrepancy.alias("discrepancy_type"))
        .where(all_not_null("discrepancy_type"))
    )


def inventory_health(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize reorder alerts, unit shortfall, coverage and stock value by count date, region and category."""
    tables = open_tables(spark, source)
    stock_counts = tables.inventory.where(
        all_not_null("date_id", "stock_on_hand", "reorder_level")
    )
    return (
        join_dimension(stock_counts, tables.products, "category", "unit_cost")
        .join(tables.stores, "store_id")
        .groupBy("date_id", "region", "category")
        .agg(
            count("*").alias("snapshots"),
            count_if(is_below_reorder_level()).alias("alerts"),
            integer_sum_or_zero(when(is_below_reorder_level(), units_short())).alias(
                "units_short"
            ),
            safe_divide(F.sum("stock_on_hand"), F.sum("reorder_level")).alias(
                "stock_coverage"
            ),
            money_sum_or_zero(stock_at_cost()).alias("stock_value"),
        )
    )


def revenue_at_risk(
    spark: SparkSession,
    source: Source,
    dead_below: int = DEAD_STOCK_UNITS,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Value each store's current shortages at list price and its dead stock at cost."""
    tables = open_tables(spark, source)
    products = get_products_with_recent_units(tables, recent_days).drop("supplier_id")
    has_dead_stock = is_dead_stock(dead_below) & (col("stock_on_hand") > 0)
    return (
        latest_counts(tables.inventory)
        .join(products, "product_id")
        .groupBy("store_id")
        .agg(
            count("*").alias("positions"),
            count_if(is_below_reorder_level()).alias("short_positions"),
            money_sum_or_zero(
                when(is_below_reorder_level(), units_short() * col("unit_price"))
            ).alias("revenue_at_risk"),
            count_if(has_dead_stock).alias("dead_positions"),
            money_sum_or_zero(when(has_dead_stock, stock_at_cost())).alias(
                "dead_stock_value"
            ),
        )
    )
