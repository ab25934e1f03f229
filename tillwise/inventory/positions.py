"""Shared helpers for inventory reports: current stock per store and product, and recent sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillwise.functions.calendar import days_before
from tillwise.functions.columns import all_not_null
from tillwise.operators.versions import get_latest_records
from tillwise.sources.tables import Tables

# A position is one product in one store.
POSITION_KEY = ("product_id", "store_id")

# The recent window covers the last sales date and this many days before it.
RECENT_DAYS = 30

# A product is dead stock if it sells fewer units than this across all stores in the recent window.
DEAD_STOCK_UNITS = 70


def latest_counts(inventory: DataFrame) -> DataFrame:
    """Return the latest dated stock count for each position, breaking ties by highest ``inventory_id``."""
    return get_latest_records(
        inventory.where(all_not_null(*POSITION_KEY, "date_id")),
        POSITION_KEY,
        ["date_id", "inventory_id"],
    )


def get_stock_counts(tables: Tables, latest_only: bool) -> DataFrame:
    """Return all stock counts, or only the latest per position if ``latest_only`` is set."""
    return latest_counts(tables.inventory) if latest_only else tables.inventory


def get_recent_window_start(tables: Tables, recent_days: int) -> date | None:
    """Return the first date of the recent window."""
    return days_before(tables.last_sale_date, recent_days)


def get_recent_units(
    tables: Tables, recent_days: int, *group_columns: str
) -> DataFrame:
    """Return ``recent_units`` sold per group in the recent window, net of returns; null if all quantities are null."""
    sales = tables.sales_between(
        get_recent_window_start(tables, recent_days), tables.last_sale_date
    )
    return sales.groupBy(*group_columns).agg(
        F.sum("quantity_sold").alias("recent_units")
    )


def get_products_with_recent_units(tables: Tables, recent_days: int) -> DataFrame:
    """Return the catalog with each product's ``recent_units``, which is null for products without recent sales."""
    return tables.products.join(
        get_recent_units(tables, recent_days, "product_id"), "product_id", "left"
    )


def is_dead_stock(threshold: int) -> Column:
    """Return whether a row from `get_products_with_recent_units` is dead stock."""
    return coalesce("recent_units", lit(0)) < threshold
