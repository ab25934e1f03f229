"""Structured Streaming jobs that incrementally update tables as new files arrive."""

from tillwise.streaming.sales_feed import (
    stream_quality_monitor,
    stream_store_daily_revenue,
)
from tillwise.streaming.sales_files import stream_sales_ingest
from tillwise.streaming.stock_counts import stream_reorder_alerts

__all__ = [
    "stream_quality_monitor",
    "stream_reorder_alerts",
    "stream_sales_ingest",
    "stream_store_daily_revenue",
]
