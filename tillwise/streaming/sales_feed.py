"""Incrementally maintain daily store totals and data quality metrics from the sales feed.

Corrections can arrive arbitrarily late, so transaction state can never expire and would outgrow
a state store. Transaction changes are appended to a change log table instead. Each micro-batch looks up
only its own transaction IDs there and writes the resulting deltas, which are summed to produce the totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, to_date

from tillwise.functions.columns import all_not_null, alias_columns, sum_columns
from tillwise.functions.money import money_sum_or_zero, integer_sum_or_zero
from tillwise.operators.execution import union_all
from tillwise.operators.versions import (
    VersionSelector,
    to_signed_deltas,
    compute_changes,
)
from tillwise.sources.schemas import DELIVERY_ORDER, SALES_COLUMNS
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.runner import Batch, read_table_stream, run_stream

STORE_DAILY_REVENUE = "store_daily_revenue"
STORE_DAILY_CHANGES = "store_daily_revenue_changes"
TRANSACTION_VERSIONS = "transaction_versions"
FEED_QUALITY = "feed_quality"
FEED_QUALITY_CHANGES = "feed_quality_changes"
FIRST_ARRIVALS = "transaction_first_arrivals"
SEEN_FILES = "feed_files"

# Sales records are expected to arrive the night after the sale.
DUE_AFTER_DAYS = 1

_KEY = "transaction_id"


def stream_store_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``store_daily_revenue``: daily totals per store, using only the latest version of each transaction.

    A correction retracts the previous version's amounts, even if they belong to a different day or store.
    """
    versions_df = read_table_stream(
        spark, source, "sales_feed", files_per_batch
    ).select(
        _KEY, *DELIVERY_ORDER, "store_id", "date_id", "revenue", "quantity_sold", "cost"
    )
    return run_stream(
        STORE_DAILY_REVENUE, versions_df, Warehouse(spark, target), _update_totals
    )


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``feed_quality``: counts of files and duplicate, late, incomplete and non-positive rows by arrival date.

    Every row after the first for a transaction, across the entire feed, counts as a duplicate.
    """
    feed_df = read_table_stream(
        spark, source, "sales_feed", files_per_batch
    ).withColumn("arrival_date", to_date("arrived_at"))
    return run_stream(FEED_QUALITY, feed_df, Warehouse(spark, target), _update_quality)


def _update_totals(batch: Batch) -> None:
    changes_df = _log_changes(
        batch, TRANSACTION_VERSIONS, batch.rows, DELIVERY_ORDER, F.max
    )
    sign = col("sign").cast("long")
    deltas_df = to_signed_deltas(changes_df).select(
        "store_id",
        "date_id",
        (sign * col("revenue")).alias("total_revenue"),
        (sign * col("quantity_sold")).alias("total_units"),
        (sign * col("cost")).alias("total_cost"),
        sign.alias("transactions"),
    )
    batch.log(
        STORE_DAILY_CHANGES,
        _aggregate_by_store_and_day(
            deltas_df.where(all_not_null("store_id", "date_id"))
        ),
    )
    totals_df = _aggregate_by_store_and_day(batch.warehouse.read(STORE_DAILY_CHANGES))
    batch.warehouse.replace(
        STORE_DAILY_REVENUE, totals_df.where(col("transactions") > 0)
    )


def _aggregate_by_store_and_day(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy("store_id", "date_id").agg(
        money_sum_or_zero("total_revenue").alias("total_revenue"),
        integer_sum_or_zero("total_units").alias("total_units"),
        money_sum_or_zero("total_cost").alias("total_cost"),
        integer_sum_or_zero("transactions").alias("transactions"),
    )


def _update_quality(batch: Batch) -> None:
    first_arrival_changes_df = _log_changes(
        batch,
        FIRST_ARRIVALS,
        batch.rows.select(_KEY, "arrival_date"),
        ["arrival_date"],
        F.min,
    )
    files_df = batch.rows.select("arrival_date", "file_name").distinct()
    seen_files_df = batch.logged_before(SEEN_FILES)
    new_files_df = batch.log(
        SEEN_FILES,
        files_df if seen_files_df is None else files_df.subtract(seen_files_df),
    )

    # Count every row as a duplicate, then subtract one per transaction on its first arrival date.
    row_checks = {
        "delivered_rows": count("*"),
        "repeated_id_rows": count("*"),
        "late_rows": count_if(datediff("arrival_date", "date_id") > DUE_AFTER_DAYS),
        "rows_with_nulls": count_if(~all_not_null(*SALES_COLUMNS)),
        "non_positive_quantity": count_if(col("quantity_sold") <= 0),
        "non_positive_revenue": count_if(col("revenue") <= 0),
    }
    metric_dfs = [
        batch.rows.groupBy("arrival_date").agg(*alias_columns(**row_checks)),
        to_signed_deltas(first_arrival_changes_df).select(
            "arrival_date", (-col("sign")).alias("repeated_id_rows")
        ),
        new_files_df.select("arrival_date", lit(1).alias("files")),
    ]
    sum_exprs = sum_columns("files", *row_checks)
    batch.log(
        FEED_QUALITY_CHANGES,
        union_all(metric_dfs, fill_missing=True)
        .groupBy("arrival_date")
        .agg(*sum_exprs),
    )
    batch.warehouse.replace(
        FEED_QUALITY,
        batch.warehouse.read(FEED_QUALITY_CHANGES)
        .groupBy("arrival_date")
        .agg(*sum_exprs),
    )


def _log_changes(
    batch: Batch,
    log_table: str,
    updates_df: DataFrame,
    order_by: Sequence[str],
    selector: VersionSelector,
) -> DataFrame:
    """Write this batch's `compute_changes` output to the change log and return the stored changes."""
    history_df = batch.logged_before(log_table)
    existing_df = (
        updates_df.where("false")
        if history_df is None
        else history_df.select(_KEY, "after.*")
    )
    return batch.log(
        log_table, compute_changes(existing_df, updates_df, _KEY, order_by, selector)
    )
