"""Jobs that ingest source files and feeds into the warehouse."""

from tillwise.ingest.csv_load import load_csv_drop, load_sales_csv, quarantine_csv_lines
from tillwise.ingest.daily_mart import incremental_daily_sales_mart
from tillwise.ingest.history import product_history
from tillwise.ingest.merges import (
    extend_calendar,
    merge_inventory_counts,
    merge_product_catalog,
)
from tillwise.ingest.sales_feed import upsert_sales_feed

__all__ = [
    "extend_calendar",
    "incremental_daily_sales_mart",
    "load_csv_drop",
    "load_sales_csv",
    "merge_inventory_counts",
    "merge_product_catalog",
    "product_history",
    "quarantine_csv_lines",
    "upsert_sales_feed",
]
