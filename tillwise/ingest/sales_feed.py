"""Incrementally apply the feed of new, late-arriving and corrected sales.

Each feed row is a complete version of its transaction. The latest version by arrival replaces
every row with that transaction id in the sales table.

Deliveries are first logged in numbered batches, along with the dates of the rows they replace.
The sales table and the marts then consume that log independently. Applying a batch is idempotent,
so any of these jobs can be interrupted and rerun, and they can run in any order.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    now,
    size,
    struct,
    to_date,
    trunc,
    when,
)

from tillwise.functions.calendar import date_literal, to_month_starts
from tillwise.functions.columns import null_safe_isin, all_not_null
from tillwise.operators.execution import scratch_scope, materialize, small_splits
from tillwise.operators.joins import lookup_join_by_date
from tillwise.operators.versions import (
    prune_by_key_ranges,
    get_latest_records,
    semi_join_batch,
    anti_join_batch,
)
from tillwise.sources.schemas import (
    DELIVERY_ORDER,
    MONTH_PARTITION,
    SALES_COLUMNS,
    SALES_LOG_SCHEMA,
)
from tillwise.sources.tables import (
    Source,
    Tables,
    prepare_monthly_partitions,
    open_tables,
    tracking_table_name,
)
from tillwise.sources.warehouse import Warehouse

DELIVERY_LOG = tracking_table_name("fact_sales", "deliveries")
MERGED_BATCHES = tracking_table_name("fact_sales", "merges")
MERGE_STAGING = tracking_table_name("fact_sales", "merging")

_MERGE_KEY = "transaction_id"


def upsert_sales_feed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the feed into the target's ``fact_sales``, rewriting only the affected month partitions.

    A target without a sales table is seeded from the source. A feed can be applied in parts, in any
    order, or replayed. Returns the full table, with each row marked ``inserted``, ``updated`` or
    ``kept`` relative to the last full load.
    """
    warehouse = Warehouse(spark, target)
    finish_merge(warehouse)
    tables = open_tables(spark, source).delivered_to(warehouse)
    log_deliveries(
        tables, warehouse, find_new_deliveries(tables["sales_feed"], warehouse)
    )
    merge_logged_sales(tables, warehouse)
    return _read_sales_with_actions(warehouse)


def read_delivery_log(warehouse: Warehouse) -> DataFrame:
    """Read all deliveries logged since the last full load of the sales table."""
    return warehouse.read_or_empty(
        DELIVERY_LOG, warehouse.spark.read.schema(SALES_LOG_SCHEMA).parquet()
    )


def get_last_logged_batch(warehouse: Warehouse) -> int:
    """Return the latest logged batch number, or 0 if there is none. Batch numbers start at 1."""
    return (
        max(map(int, warehouse.partitions(DELIVERY_LOG)), default=0)
        if warehouse.has(DELIVERY_LOG)
        else 0
    )


def find_new_deliveries(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the deliveries in ``feed`` that have not been logged yet."""
    if not get_last_logged_batch(warehouse):
        return feed
    return feed.join(
        prune_by_key_ranges(read_delivery_log(warehouse), feed, "delivery_id"),
        "delivery_id",
        "anti",
    )


def split_by_arrival_date(deliveries: DataFrame, max_batches: int) -> Iterator[Column]:
    """Yield ``arrived_at`` filters that split deliveries into at most ``max_batches`` date ranges, earliest first."""
    arrival_date = to_date("arrived_at")
    dates = sorted(collect_distinct_dates(deliveries.select(arrival_date)))
    days_per_batch = max(1, ceil(len(dates) / max_batches))
    for start in range(0, len(dates), days_per_batch):
        yield arrival_date.between(
            date_literal(dates[start]),
            date_literal(dates[: start + days_per_batch][-1]),
        )


@scratch_scope()
def log_deliveries(tables: Tables, warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Append new deliveries to the log as a single batch.

    ``action`` and ``vacated_dates`` are set only on deliveries that become their transaction's current version.
    """
    if deliveries.isEmpty():
        return
    version = struct(*DELIVERY_ORDER, "date_id", "action")
    history = tables.sales.select(
        _MERGE_KEY, struct("date_id").alias("stored")
    ).unionByName(
        read_delivery_log(warehouse)
        .where(all_not_null("action"))
        .select(_MERGE_KEY, version.alias("logged")),
        allowMissingColumns=True,
    )
    incoming = deliveries.select(_MERGE_KEY, struct(*DELIVERY_ORDER).alias("offered"))
    versions_by_key = (
        semi_join_batch(history, deliveries, _MERGE_KEY)
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(_MERGE_KEY)
    )
    versions_by_key = versions_by_key.agg(
        collect_set("stored").alias("stored"),
        *(F.max(name).alias(name) for name in ("logged", "offered")),
    )

    is_first_delivery = isnull("logged")
    upserts = versions_by_key.where(
        is_first_delivery
        | (col("offered") > col("logged").dropFields("date_id", "action"))
    ).select(
        "offered.delivery_id",
        coalesce(
            "logged.action", when(size("stored") > 0, "updated").otherwise("inserted")
        ).alias("action"),
        when(is_first_delivery, col("stored.date_id"))
        .otherwise(array("logged.date_id"))
        .alias("vacated_dates"),
    )
    batch_number = get_last_logged_batch(warehouse) + 1
    batch = deliveries.join(upserts, "delivery_id", "left").withColumn(
        "batch", lit(batch_number)
    )
    warehouse.replace_partitions(
        DELIVERY_LOG, batch.select(*SALES_LOG_SCHEMA.names), "batch", [batch_number]
    )


@scratch_scope()
def merge_logged_sales(tables: Tables, warehouse: Warehouse) -> None:
    """Merge all pending batches from the log into the warehouse's ``fact_sales``."""
    last_merged = _get_last_merged_batch(warehouse)
    last_logged = get_last_logged_batch(warehouse)
    if not warehouse.has("fact_sales"):
        _write_by_month("fact_sales", get_current_sales(tables, warehouse), warehouse)
    elif last_merged < last_logged and (
        months := to_month_starts(get_dates_changed_after(last_merged, warehouse))
    ):
        _write_by_month(
            MERGE_STAGING, get_current_sales(tables, warehouse, months), warehouse
        )
        finish_merge(warehouse)
        return
    if last_merged < last_logged:
        _mark_merged(last_logged, warehouse)


def finish_merge(warehouse: Warehouse) -> None:
    """Commit any staged month partitions to ``fact_sales``.

    Spark deletes a partition's old files before moving the new ones in, so an interruption can leave
    that month missing. Every job that applies the feed therefore calls this first to recover.
    """
    if (
        not warehouse.has(MERGE_STAGING)
        or not (staged_sales := warehouse.read(MERGE_STAGING)).inputFiles()
    ):
        return
    last_merged = _get_last_merged_batch(warehouse)
    last_logged = get_last_logged_batch(warehouse)
    if last_merged < last_logged:
        months = to_month_starts(get_dates_changed_after(last_merged, warehouse))
        with small_splits(warehouse.spark):
            warehouse.replace_partitions(
                "fact_sales",
                prepare_monthly_partitions(staged_sales),
                MONTH_PARTITION,
                months,
            )
        _mark_merged(last_logged, warehouse)
    warehouse.clear(MERGE_STAGING)


def get_current_sales(
    tables: Tables, warehouse: Warehouse, months: Collection[date | None] | None = None
) -> DataFrame:
    """Return the sales with all unmerged log batches applied, optionally filtered to ``months``."""
    sales = tables.sales if months is None else tables.sales_in(months)
    last_merged = _get_last_merged_batch(warehouse)
    if last_merged == get_last_logged_batch(warehouse):
        return sales
    upserts = materialize(
        get_latest_records(
            _get_upserts_after(last_merged, warehouse), [_MERGE_KEY], DELIVERY_ORDER
        ).select(*SALES_COLUMNS)
    )
    filtered_upserts = (
        upserts
        if months is None
        else upserts.where(null_safe_isin(trunc("date_id", "month"), months))
    )
    return anti_join_batch(sales, upserts, _MERGE_KEY, "date_id").unionByName(
        filtered_upserts
    )


def get_dates_changed_after(
    batch_number: int, warehouse: Warehouse
) -> set[date | None]:
    """Return the dates on which later batches add or remove a sale, ignoring deliveries that were stale when logged."""
    dates = explode(array_append("vacated_dates", col("date_id")))
    return collect_distinct_dates(
        _get_upserts_after(batch_number, warehouse).select(dates)
    )


def collect_distinct_dates(dates: DataFrame) -> set[date | None]:
    """Collect the distinct values of a single date column. The calendar bounds the result size on the driver."""
    return {day for (day,) in dates.distinct().collect()}


def _write_by_month(table: str, sales: DataFrame, warehouse: Warehouse) -> None:
    with small_splits(warehouse.spark):
        warehouse.replace(table, prepare_monthly_partitions(sales), MONTH_PARTITION)


def _read_sales_with_actions(warehouse: Warehouse) -> DataFrame:
    """Read ``fact_sales`` and add each row's ``action``. The log must already be fully merged.

    Every logged id is stored once, so a date with as many logged ids as sales has no ``kept`` rows.
    Rows default to ``inserted`` on those dates and ``kept`` on all others; only exceptions are looked up.
    """
    sales = warehouse.read("fact_sales")
    upserts = _get_upserts_after(0, warehouse).select(
        _MERGE_KEY, *DELIVERY_ORDER, "date_id", "action"
    )
    actions = materialize(
        get_latest_records(upserts, [_MERGE_KEY], DELIVERY_ORDER).drop(*DELIVERY_ORDER)
    )
    stored_counts, logged_counts = (
        df.groupBy("date_id").count() for df in (sales, actions)
    )
    fully_logged_dates = collect_distinct_dates(
        stored_counts.intersect(logged_counts).select("date_id")
    )
    default_action = when(
        null_safe_isin("date_id", fully_logged_dates), "inserted"
    ).otherwise("kept")
    sales_with_actions = lookup_join_by_date(
        sales,
        actions.where(col("action") != default_action),
        _MERGE_KEY,
        "date_id",
        "left",
    )
    return sales_with_actions.select(
        *SALES_COLUMNS, coalesce("action", default_action).alias("action")
    )


def _get_upserts_after(batch_number: int, warehouse: Warehouse) -> DataFrame:
    return read_delivery_log(warehouse).where(
        (col("batch") > batch_number) & all_not_null("action")
    )


def _get_last_merged_batch(warehouse: Warehouse) -> int:
    if not warehouse.has(MERGED_BATCHES):
        return 0
    return warehouse.read(MERGED_BATCHES).agg(F.max("batch")).first()[0] or 0


def _mark_merged(batch_number: int, warehouse: Warehouse) -> None:
    merge_record = warehouse.spark.range(1, numPartitions=1).select(
        lit(batch_number).alias("batch"), now().alias("merged_at")
    )
    warehouse.append(MERGED_BATCHES, merge_record)
