"""Nightly incremental load between full refreshes: merge new deliveries and update the marts and alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit

from tillwise.functions.money import money_sum_or_zero, integer_sum_or_zero
from tillwise.ingest import sales_feed
from tillwise.ingest.daily_mart import refresh_daily_table
from tillwise.ingest.merges import merge_inventory_records, merge_products
from tillwise.ingest.records import select_accepted, load_source_records
from tillwise.inventory.positions import latest_counts
from tillwise.inventory.reorder import get_open_alerts
from tillwise.operators.execution import run_concurrently, scratch_scope, union_all
from tillwise.operators.versions import semi_join_batch
from tillwise.plans.exploration import MARTS
from tillwise.plans.run_log import Run
from tillwise.sales.marts import DAILY_SALES, build_mart_tables
from tillwise.sales.totals import daily_totals, match_daily_dimensions, with_catalog
from tillwise.sources.schemas import SCHEMAS, STAR_SCHEMAS
from tillwise.sources.tables import (
    Source,
    Tables,
    load_star_tables,
    open_tables,
    tracking_table_name,
    open_warehouse_tables,
)
from tillwise.sources.warehouse import Table, Warehouse

CURRENT_ALERTS = "nightly_reorder_alerts"
DAILY_TOTALS = "daily_totals"
LATEST_COUNTS = tracking_table_name("fact_inventory", "latest")

_FILE_SOURCED_TABLES = ("dim_product", "fact_inventory")
_FILE_KEY = ["file_name", "arrived_at"]


@scratch_scope()
def nightly_warehouse_update(
    spark: SparkSession, source: Source, target: str | None = None, runs: int = 2
) -> DataFrame:
    """Merge catalog changes, inventory counts and sales into a warehouse. The resulting marts match a full rebuild.

    Tables missing from the target are first copied from the source. Pending deliveries are then
    processed by arrival date in up to ``runs`` batches, each logged as a run in ``run_log``. The job
    is idempotent and safe to rerun after an interruption. Returns the daily mart and the open
    alerts (``nightly_reorder_alerts``), aggregated by store and category.
    """
    source_tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    sales_feed.finish_merge(warehouse)
    load_star_tables(
        source_tables,
        warehouse,
        [name for name in STAR_SCHEMAS if not warehouse.has(name)],
    )
    feed = (
        source_tables["sales_feed"]
        if "sales_feed" in source_tables
        else spark.read.schema(SCHEMAS["sales_feed"]).parquet()
    )
    pending_dfs = run_concurrently(
        spark,
        [
            partial(_pending_records, source, warehouse, name)
            for name in _FILE_SOURCED_TABLES
        ],
    )
    pending_dfs.append(sales_feed.find_new_deliveries(feed, warehouse))

    batch_filters = list(
        sales_feed.split_by_arrival_date(
            union_all(df.select("arrived_at") for df in pending_dfs), runs
        )
    )
    # If nothing is pending, run one empty batch to complete any work left by an interrupted run.
    for batch_filter in batch_filters or [lit(False)]:
        _run_steps(warehouse, *(df.where(batch_filter) for df in pending_dfs))
    return _build_overview(warehouse)


def _pending_records(source: Source, warehouse: Warehouse, table: str) -> DataFrame:
    records = load_source_records(warehouse.spark, source, table)
    processed_files_table = tracking_table_name(table, "files")
    return (
        records.join(warehouse.read(processed_files_table), _FILE_KEY, "anti")
        if warehouse.has(processed_files_table)
        else records
    )


@scratch_scope()
def _run_steps(
    warehouse: Warehouse, products: DataFrame, counts: DataFrame, feed: DataFrame
) -> None:
    run = Run("nightly_warehouse_update", warehouse)
    with run.step("merge", ["dim_product", "fact_inventory", "fact_sales"]):
        merges = (
            (_merge_catalog, products),
            (_merge_inventory, counts),
            (_merge_sales, feed),
        )
        run_concurrently(
            warehouse.spark,
            [partial(merge_fn, df, warehouse) for merge_fn, df in merges],
        )
    with run.step("marts", [*MARTS, CURRENT_ALERTS]):
        tables = open_warehouse_tables(warehouse)
        refresh_daily_table(DAILY_TOTALS, _compute_daily_totals, tables, warehouse)
        alerts = Table(
            CURRENT_ALERTS, get_open_alerts(tables, warehouse.read(LATEST_COUNTS))
        )
        warehouse.replace_all(
            *build_mart_tables(
                tables, match_daily_dimensions(tables, warehouse.read(DAILY_TOTALS))
            ),
            alerts,
        )


def _merge_catalog(records: DataFrame, warehouse: Warehouse) -> None:
    merge_products(records, open_warehouse_tables(warehouse), warehouse)
    warehouse.append(
        tracking_table_name("dim_product", "files"),
        records.select(*_FILE_KEY).distinct(),
    )


def _merge_inventory(records: DataFrame, warehouse: Warehouse) -> None:
    """Merge inventory records and track the latest count per position, so alerts avoid a full history scan."""
    merge_inventory_records(records, open_warehouse_tables(warehouse), warehouse)
    counts = open_warehouse_tables(warehouse).inventory
    if not (
        existing_counts := warehouse.read_or_empty(LATEST_COUNTS, counts)
    ).isEmpty():
        counts = existing_counts.unionByName(
            semi_join_batch(
                counts, select_accepted(records, "fact_inventory"), "inventory_id"
            )
        )
    warehouse.replace(LATEST_COUNTS, latest_counts(counts))
    warehouse.append(
        tracking_table_name("fact_inventory", "files"),
        records.select(*_FILE_KEY).distinct(),
    )


def _merge_sales(feed: DataFrame, warehouse: Warehouse) -> None:
    tables = open_warehouse_tables(warehouse)
    sales_feed.log_deliveries(tables, warehouse, feed)
    sales_feed.merge_logged_sales(tables, warehouse)


def _compute_daily_totals(tables: Tables, sales: DataFrame) -> DataFrame:
    return daily_totals(
        with_catalog(tables.replacing(fact_sales=sales.where(isnotnull("date_id"))))
    )


def _build_overview(warehouse: Warehouse) -> DataFrame:
    categories = (
        open_warehouse_tables(warehouse)
        .products.select("product_id", "category")
        .dropna()
    )
    alerts = (
        warehouse.read(CURRENT_ALERTS)
        .join(categories, "product_id")
        .select("store_id", "category", "units_short")
    )
    return (
        union_all([warehouse.read(DAILY_SALES), alerts], fill_missing=True)
        .groupBy("store_id", "category")
        .agg(
            count("date_id").alias("mart_days"),
            money_sum_or_zero("total_revenue").alias("total_revenue"),
            integer_sum_or_zero("total_units").alias("total_units"),
            money_sum_or_zero("total_cost").alias("total_cost"),
            integer_sum_or_zero("transactions").alias("transactions"),
            count("units_short").alias("open_alerts"),
            integer_sum_or_zero("units_short").alias("units_short"),
        )
    )
