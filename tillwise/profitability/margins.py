"""All-time profit and margin metrics by store and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, desc_nulls_last, rank

from tillwise.functions.columns import sum_columns
from tillwise.functions.money import (
    compare_ratio,
    to_money,
    money_or_zero,
    safe_percent,
    rounded_percent,
    rounded_ratio,
)
from tillwise.functions.stock import is_below_reorder_level
from tillwise.sales.totals import (
    profit,
    profit_or_zero,
    aggregate_sales,
    totals_per_store,
)
from tillwise.sources.tables import Source, open_tables

STORE_PERFORMANCE_VIEW = "vw_store_performance"
PRODUCT_PROFITABILITY_VIEW = "vw_product_profitability"

# Margins below this fraction of revenue are flagged.
LOW_MARGIN = 0.15


def store_performance_view(spark: SparkSession, source: Source) -> DataFrame:
    """Create the ``vw_store_performance`` temp view: volume, revenue, cost, profit and margin per store with sales."""
    performance = totals_per_store(open_tables(spark, source)).select(
        "store_id",
        "store_name",
        "region",
        "store_type",
        col("transactions").alias("total_transactions"),
        col("units").alias("total_units_sold"),
        to_money("revenue").alias("total_revenue"),
        to_money("cost").alias("total_cost"),
        profit().alias("gross_profit"),
        rounded_percent(profit(), "revenue").alias("gross_margin_pct"),
    )
    performance.createOrReplaceTempView(STORE_PERFORMANCE_VIEW)
    return performance


def product_profitability_view(spark: SparkSession, source: Source) -> DataFrame:
    """Create the ``vw_product_profitability`` temp view.

    Contains units, revenue, profit, average discount and margin for each product with sales.
    """
    tables = open_tables(spark, source)
    profitability = (
        aggregate_sales(tables.sales, "product_id")
        .join(tables.products, "product_id")
        .select(
            "product_id",
            "product_name",
            "category",
            col("units").alias("total_units_sold"),
            to_money("revenue").alias("total_revenue"),
            profit().alias("gross_profit"),
            rounded_ratio("discount", "discount_rows", places=3).alias(
                "avg_discount_pct"
            ),
            rounded_percent(profit(), "revenue").alias("margin_pct"),
        )
    )
    profitability.createOrReplaceTempView(PRODUCT_PROFITABILITY_VIEW)
    return profitability


def store_type_profitability(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, profit, margin and the number of stores with sales for each store type."""
    return build_store_type_table(totals_per_store(open_tables(spark, source)))


def store_scorecard(
    spark: SparkSession, source: Source, low_margin: float = LOW_MARGIN
) -> DataFrame:
    """Score each store on revenue, margin and stockout rate, and flag high-revenue, low-margin stores.

    High revenue means above the median across stores.
    """
    tables = open_tables(spark, source)
    return build_scorecard_table(totals_per_store(tables), tables.inventory, low_margin)


def top_margin_products(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` catalog products by planned margin, breaking ties by lowest product ID."""
    products = open_tables(spark, source).products.select(
        "product_id", "product_name", "category", "margin_pct"
    )
    return products.orderBy(desc_nulls_last("margin_pct"), "product_id").limit(top_n)


def build_store_type_table(store_totals: DataFrame) -> DataFrame:
    """Aggregate per-store totals into profitability metrics by store type."""
    by_type = store_totals.groupBy("store_type").agg(
        count("*").alias("num_stores"), *sum_columns("revenue", "cost")
    )
    return by_type.select(
        "store_type",
        "num_stores",
        to_money("revenue").alias("total_revenue"),
        profit().alias("total_profit"),
        rounded_percent(profit(), "revenue").alias("margin_pct"),
    )


def build_scorecard_table(
    store_totals: DataFrame, inventory: DataFrame, low_margin: float = LOW_MARGIN
) -> DataFrame:
    """Build the scorecard from store totals and attributes. The window functions process only one row per store."""
    stockouts = inventory.groupBy("store_id").agg(
        safe_percent(count_if(is_below_reorder_level()), count("*")).alias(
            "stockout_rate_pct"
        )
    )
    revenue = money_or_zero("revenue")
    gross_profit = profit_or_zero()
    revenue_window = Window.orderBy(revenue)
    store_count = count("*").over(
        revenue_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_above_median = (rank().over(revenue_window) - 1) * 2 >= store_count
    is_low_margin = compare_ratio(gross_profit, revenue, low_margin).eqNullSafe(-1)
    return store_totals.join(stockouts, "store_id", "left").select(
        "store_id",
        "store_name",
        "region",
        revenue.alias("total_revenue"),
        safe_percent(gross_profit, revenue).alias("margin_pct"),
        rank()
        .over(Window.partitionBy("region").orderBy(revenue.desc()))
        .alias("rank_in_region"),
        "stockout_rate_pct",
        (is_above_median & is_low_margin).alias("high_revenue_low_margin"),
    )
