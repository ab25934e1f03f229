"""Slow-moving and dead stock reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from tillwise.functions.calendar import date_literal
from tillwise.functions.columns import all_not_null
from tillwise.functions.money import (
    safe_percent,
    safe_divide,
    extended_amount,
    integer_sum_or_zero,
)
from tillwise.inventory.positions import (
    DEAD_STOCK_UNITS,
    POSITION_KEY,
    RECENT_DAYS,
    is_dead_stock,
    get_products_with_recent_units,
    get_recent_window_start,
    get_recent_units,
    get_stock_counts,
)
from tillwise.operators.execution import materialize
from tillwise.operators.joins import null_safe_join, lookup_join
from tillwise.operators.ordered import histogram, quantiles
from tillwise.operators.scopes import OVERALL, SCOPE, expand_scopes
from tillwise.sources.tables import Source, open_tables


def slow_movers(
    spark: SparkSession,
    source: Source,
    slow_below: int = 20,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Find each store's products that have sales in the recent window but sold fewer than ``slow_below`` units."""
    tables = open_tables(spark, source)
    return (
        get_recent_units(tables, recent_days, *POSITION_KEY)
        .where(col("recent_units") < slow_below)
        .join(tables.stores, "store_id")
        .join(tables.products, "product_id")
        .select(
            "store_id",
            "product_id",
            "store_name",
            "product_name",
            "category",
            col("recent_units").alias(f"units_sold_{recent_days}d"),
        )
    )


def never_sold_in_region(
    spark: SparkSession, source: Source, region: str = "Central"
) -> DataFrame:
    """List the catalog products never sold in a region, as candidates for delisting there."""
    tables = open_tables(spark, source)
    stores = tables.stores.where(col("region") == region)
    sold_products = (
        tables.sales.join(stores, "store_id", "semi").select("product_id").distinct()
    )
    return tables.products.join(sold_products, "product_id", "anti").select(
        "product_id", "product_name", "category"
    )


def dead_stock_value(
    spark: SparkSession,
    source: Source,
    dead_below: int = DEAD_STOCK_UNITS,
    recent_days: int = RECENT_DAYS,
    latest_only: bool = False,
) -> DataFrame:
    """Value each stock count at cost for products that recently sold fewer than ``dead_below`` units."""
    tables = open_tables(spark, source)
    dead_stock_products = get_products_with_recent_units(tables, recent_days).where(
        is_dead_stock(dead_below)
    )
    dead_stock_products = materialize(
        dead_stock_products.select(
            "product_id", "product_name", "category", "unit_cost"
        )
    )
    return lookup_join(
        get_stock_counts(tables, latest_only), dead_stock_products, "product_id"
    ).select(
        "inventory_id",
        "date_id",
        "store_id",
        "product_name",
        "category",
        "stock_on_hand",
        "unit_cost",
        extended_amount("stock_on_hand", "unit_cost").alias("dead_stock_value"),
    )


def dead_stock_threshold(
    spark: SparkSession, source: Source, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Suggest a dead stock threshold: the 10th percentile of recent units sold, overall and per category.

    Products without recent sales are excluded from the percentile but treated as 0 when compared with it.
    """
    units = col("recent_units")
    frequency = col("frequency")
    products = get_products_with_recent_units(open_tables(spark, source), recent_days)
    frequencies = materialize(histogram(expand_scopes(products), SCOPE, "recent_units"))
    thresholds = quantiles(frequencies, SCOPE, "recent_units", {"threshold": 0.1})
    overall_placeholder = spark.range(1).select(lit(OVERALL).alias("scope"))
    selling_count = integer_sum_or_zero(when(units.isNotNull(), frequency))
    return (
        null_safe_join(frequencies, thresholds, SCOPE, "left")
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy(*SCOPE)
        .agg(
            integer_sum_or_zero(frequency).alias("products"),
            selling_count.alias("selling_products"),
            F.min(units).alias("min_units"),
            safe_divide(F.sum(units * frequency), selling_count).alias("avg_units"),
            F.max("threshold").cast("double").alias("p10_units"),
            integer_sum_or_zero(
                when(coalesce(units, lit(0)) < col("threshold"), frequency)
            ).alias("below_threshold"),
        )
    )


def product_sales_slowdown(
    spark: SparkSession, source: Source, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Compare each product's recent units with its historical average per window to detect emerging dead stock."""
    tables = open_tables(spark, source)
    window_start = date_literal(get_recent_window_start(tables, recent_days))
    is_before_window = col("date_id") < window_start
    quantity = col("quantity_sold")
    by_product = (
        tables.sales.where(all_not_null("date_id", "product_id"))
        .groupBy("product_id")
        .agg(
            integer_sum_or_zero(when(~is_before_window, quantity)).alias(
                "recent_units"
            ),
            integer_sum_or_zero(when(is_before_window, quantity)).alias(
                "earlier_units"
            ),
            datediff(window_start, F.min("date_id")).alias("history_days"),
        )
    )
    baseline_units = safe_divide(
        col("earlier_units") * (recent_days + 1), "history_days"
    )
    return by_product.where(col("history_days") > 0).select(
        "product_id",
        col("recent_units").alias(f"units_sold_{recent_days}d"),
        "history_days",
        baseline_units.alias("usual_units"),
        when(baseline_units > 0, safe_percent("recent_units", baseline_units)).alias(
            "pct_of_usual"
        ),
    )
