"""Column expressions for stock shortages, planned demand and order quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, floor, lit, when

from tillwise.functions.money import decimal_literal

# Days of planned demand covered by the reorder level.
DAYS_IN_REORDER_LEVEL = 7
# Safety stock added to an order, as a fraction of the reorder level.
SAFETY_STOCK_RATE = 0.2
# Suppliers with a lead time of at least this many days are classified as slow.
SLOW_LEAD_DAYS = 10


def is_below_reorder_level() -> Column:
    """Return whether stock is strictly below its reorder level, or null if either is null."""
    return col("stock_on_hand") < col("reorder_level")


def units_short() -> Column:
    """Return the reorder level minus stock on hand."""
    return col("reorder_level").cast("long") - col("stock_on_hand")


def stock_at_cost() -> Column:
    """Return the value of stock on hand at the catalog's unit cost."""
    return col("stock_on_hand") * col("unit_cost")


def planned_daily_demand() -> Column:
    """Return the daily demand implied by the reorder level."""
    return col("reorder_level") / DAYS_IN_REORDER_LEVEL


def order_quantity(safety_rate: float = SAFETY_STOCK_RATE) -> Column:
    """Return lead-time demand plus safety stock minus stock on hand, rounded and clamped to at least 0.

    The terms are summed in sevenths of a unit, so a single integer division gives exact half-up rounding.
    """
    reorder_level = col("reorder_level")
    cover_days = DAYS_IN_REORDER_LEVEL
    net_demand = (
        reorder_level.cast("long") * col("lead_time_days")
        - col("stock_on_hand").cast("long") * cover_days
    )
    safety_and_rounding = floor(
        (reorder_level * decimal_literal(safety_rate) + decimal_literal(0.5))
        * cover_days
    ).cast("long")
    scaled_quantity = net_demand + safety_and_rounding
    return when(scaled_quantity < 0, 0).otherwise(
        call_function("div", scaled_quantity, lit(cover_days))
    )
