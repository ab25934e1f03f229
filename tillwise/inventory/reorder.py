"""Reorder alerts and suggested order quantities for low-stock inventory.

Each inventory snapshot is joined to the supplier recorded on it, which may differ from the current catalog supplier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from tillwise.functions.columns import all_not_null, optional_filter
from tillwise.functions.money import money_sum_or_zero, safe_divide, rounded_ratio
from tillwise.functions.stock import (
    SAFETY_STOCK_RATE,
    SLOW_LEAD_DAYS,
    is_below_reorder_level,
    order_quantity,
    planned_daily_demand,
    units_short,
)
from tillwise.inventory.positions import (
    POSITION_KEY,
    RECENT_DAYS,
    latest_counts,
    get_recent_units,
    get_stock_counts,
)
from tillwise.operators.joins import join_dimension
from tillwise.sources.tables import Source, Tables, open_tables

REORDER_ALERTS_VIEW = "vw_reorder_alerts"
REORDER_NOW = "Reorder Now"


def reorder_alerts_view(
    spark: SparkSession, source: Source, latest_only: bool = False
) -> DataFrame:
    """Register ``vw_reorder_alerts``: snapshots below their reorder level, with store, product and supplier details."""
    alerts = reorder_alerts(open_tables(spark, source), latest_only)
    alerts.createOrReplaceTempView(REORDER_ALERTS_VIEW)
    return alerts


def stockout_risk(
    spark: SparkSession,
    source: Source,
    min_lead_days: int = SLOW_LEAD_DAYS,
    latest_only: bool = False,
) -> DataFrame:
    """Return low-stock snapshots with a long supplier lead time, including the ratio of stock to reorder level."""
    tables = open_tables(spark, source)
    return (
        _get_shortages(tables, latest_only)
        .where(col("lead_time_days") >= min_lead_days)
        .join(tables.stores, "store_id")
        .select(
            "inventory_id",
            "date_id",
            "store_name",
            "product_name",
            "stock_on_hand",
            "reorder_level",
            "lead_time_days",
            rounded_ratio("stock_on_hand", "reorder_level").alias(
                "stock_coverage_ratio"
            ),
        )
    )


def reorder_quantities(
    spark: SparkSession,
    source: Source,
    safety_rate: float = SAFETY_STOCK_RATE,
    latest_only: bool = False,
    store_id: int | None = None,
) -> DataFrame:
    """Suggest an order covering lead time and safety stock for each low-stock snapshot, optionally for one store."""
    shortages = _get_shortages(open_tables(spark, source), latest_only).where(
        optional_filter("store_id", store_id)
    )
    return shortages.select(
        "inventory_id",
        "date_id",
        "store_id",
        "product_id",
        "product_name",
        "stock_on_hand",
        "reorder_level",
        "lead_time_days",
        order_quantity(safety_rate).alias("suggested_reorder_qty"),
    )


def reorder_calculator(
    spark: SparkSession, source: Source, safety_rate: float = SAFETY_STOCK_RATE
) -> DataFrame:
    """Return the reorder action and suggested quantity for each store and product, based on current stock."""
    return _get_current_stock(open_tables(spark, source)).select(
        "store_id",
        "product_id",
        "date_id",
        "product_name",
        "category",
        "stock_on_hand",
        "reorder_level",
        "supplier_name",
        "lead_time_days",
        planned_daily_demand().alias("avg_daily_demand"),
        order_quantity(safety_rate).alias("suggested_reorder_qty"),
        when(is_below_reorder_level(), REORDER_NOW).otherwise("OK").alias("action"),
    )


def supplier_order_plan(
    spark: SparkSession, source: Source, safety_rate: float = SAFETY_STOCK_RATE
) -> DataFrame:
    """Aggregate current shortages into one proposed order per supplier and store.

    ``uncosted_lines`` counts the lines excluded from ``order_cost`` because their unit cost is null.
    """
    order_lines = (
        _get_current_stock(open_tables(spark, source))
        .withColumn("quantity", order_quantity(safety_rate))
        .where(is_below_reorder_level() & (col("quantity") > 0))
    )
    return order_lines.groupBy(
        "supplier_id", "store_id", "supplier_name", "lead_time_days"
    ).agg(
        count("*").alias("order_lines"),
        F.sum("quantity").alias("order_units"),
        money_sum_or_zero(col("quantity") * col("unit_cost")).alias("order_cost"),
        count_if(isnull("unit_cost")).alias("uncosted_lines"),
    )


def days_of_cover(
    spark: SparkSession, source: Source, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Compute days of cover at the recent sales velocity, and flag stock that runs out within the lead time."""
    tables = open_tables(spark, source)
    days_in_window = recent_days + 1
    units = col("recent_units")
    stock_days = col("stock_on_hand").cast("long") * days_in_window
    return (
        latest_counts(tables.inventory)
        .join(
            get_recent_units(tables, recent_days, *POSITION_KEY).where(units > 0),
            list(POSITION_KEY),
        )
        .join(tables.suppliers, "supplier_id")
        .where(all_not_null("stock_on_hand", "lead_time_days"))
        .select(
            "store_id",
            "product_id",
            "date_id",
            "stock_on_hand",
            units.alias(f"units_sold_{recent_days}d"),
            "lead_time_days",
            (units / days_in_window).alias("daily_velocity"),
            safe_divide(stock_days, units).alias("days_of_cover"),
            (stock_days < units * col("lead_time_days")).alias("at_risk"),
        )
    )


def reorder_alerts(tables: Tables, latest_only: bool = False) -> DataFrame:
    """Build the DataFrame for `reorder_alerts_view` without registering the view."""
    return (
        _get_shortages(tables, latest_only)
        .join(tables.stores, "store_id")
        .select(
            "date_id",
            "store_name",
            "region",
            "product_name",
            "category",
            "stock_on_hand",
            "reorder_level",
            units_short().alias("units_short"),
            "supplier_name",
            "lead_time_days",
        )
    )


def get_open_alerts(tables: Tables, latest_counts: DataFrame) -> DataFrame:
    """Filter the output of `latest_counts` to low-stock positions and add store, product and supplier details."""
    return (
        latest_counts.where(is_below_reorder_level())
        .join(tables.products.select("product_id", "product_name"), "product_id")
        .join(tables.stores, "store_id")
        .join(tables.suppliers, "supplier_id")
        .select(
            "store_id",
            "product_id",
            "date_id",
            "store_name",
            "product_name",
            "stock_on_hand",
            "reorder_level",
            units_short().alias("units_short"),
            "supplier_name",
            "lead_time_days",
        )
    )


def _get_shortages(tables: Tables, latest_only: bool) -> DataFrame:
    shortages = get_stock_counts(tables, latest_only).where(is_below_reorder_level())
    return join_dimension(shortages, tables.products, "product_name", "category").join(
        tables.suppliers, "supplier_id"
    )


def _get_current_stock(tables: Tables) -> DataFrame:
    """Join the latest snapshots to products and suppliers.

    Each product has at most one row per store, so the product join has no hot keys.
    """
    products = tables.products.drop("supplier_id")
    return (
        latest_counts(tables.inventory)
        .join(products, "product_id")
        .join(tables.suppliers, "supplier_id")
    )
