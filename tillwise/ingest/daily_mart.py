"""Incremental refresh of daily aggregate tables. Recomputes only changed dates, and matches a full rebuild.

Each table has a dependency snapshot (``basis_of_<name>``) of the categories, regions and calendar dates it
was built from, and the last feed batch applied. Diffing it against the current state gives the dates to rebuild.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    trunc,
    unix_date,
    uuid,
    when,
)

from tillwise.functions.calendar import to_month_starts
from tillwise.functions.columns import null_safe_isin
from tillwise.ingest import sales_feed
from tillwise.operators.execution import scratch_scope, materialize, union_all
from tillwise.operators.joins import lookup_join
from tillwise.sales.marts import build_daily_sales_from_facts
from tillwise.sources.schemas import MONTH_PARTITION
from tillwise.sources.tables import Source, Tables, open_tables, tracking_table_name
from tillwise.sources.warehouse import Warehouse

CURRENT_DAILY_SALES = "daily_sales_current"
REFRESH_AUDIT = "daily_sales_refreshes"

SummaryFn = Callable[[Tables, DataFrame], DataFrame]


def incremental_daily_sales_mart(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = 2,
    rebuild: bool = False,
) -> DataFrame:
    """Apply the sales feed to the ``daily_sales_current`` mart, rebuilding only the affected dates.

    The first run builds the mart from the sales table. Deliveries not yet logged are then processed
    in up to ``batches`` batches, each recorded in ``daily_sales_refreshes``. Sales and dimensions
    are read from the target if they exist there, and their merges and reloads are detected. Pass
    ``rebuild`` only if sales stored outside the target have changed.
    """
    warehouse = Warehouse(spark, target)
    sales_feed.finish_merge(warehouse)
    tables = open_tables(spark, source).delivered_to(warehouse)
    pending = sales_feed.find_new_deliveries(tables["sales_feed"], warehouse)
    batch_filters = list(sales_feed.split_by_arrival_date(pending, batches))
    if rebuild or not batch_filters or not warehouse.has(CURRENT_DAILY_SALES):
        refresh_daily_table(
            CURRENT_DAILY_SALES,
            build_daily_sales_from_facts,
            tables,
            warehouse,
            rebuild,
        )
    for batch_filter in batch_filters:
        sales_feed.log_deliveries(tables, warehouse, pending.where(batch_filter))
        refresh_daily_table(
            CURRENT_DAILY_SALES, build_daily_sales_from_facts, tables, warehouse
        )
    return warehouse.read(CURRENT_DAILY_SALES).drop(MONTH_PARTITION)


@scratch_scope()
def refresh_daily_table(
    name: str,
    summary: SummaryFn,
    tables: Tables,
    warehouse: Warehouse,
    rebuild: bool = False,
) -> None:
    """Refresh a table from current sales. ``summary`` must group by date and use only snapshotted dependencies.

    Only month partitions with changed dates are read and written. The snapshot is overwritten last,
    so after an interrupted run the next run reprocesses the same dates.
    """
    snapshot_table = tracking_table_name("fact_sales", f"basis_of_{name}")
    snapshot = _snapshot_dependencies(
        tables, sales_feed.get_last_logged_batch(warehouse)
    )
    changes = _diff_snapshots(
        warehouse.read_or_empty(snapshot_table, snapshot), snapshot
    )
    is_incremental = not rebuild and warehouse.has(name)
    old_id = F.min(when(col("is_old"), col("id")))
    old_ids = (
        dict(changes.groupBy("key").agg(old_id).collect()) if is_incremental else {}
    )

    # A snapshot with no batch row was cleared by a reload or never fully written.
    if not is_incremental or old_ids.get("batch", 0) is None:
        dates, last_applied_batch = None, 0
        warehouse.replace(
            name,
            _repartition_by_month(
                summary(tables, sales_feed.get_current_sales(tables, warehouse))
            ),
            MONTH_PARTITION,
        )
    elif old_ids:
        last_applied_batch = old_ids.pop(
            "batch", sales_feed.get_last_logged_batch(warehouse)
        )
        dates = sales_feed.get_dates_changed_after(last_applied_batch, warehouse)
        if old_ids:
            changed_members = materialize(
                changes.where(col("key") != "batch").select("key", "id").distinct()
            )
            # Mark these members dirty so they still differ if this run is interrupted and the dimensions are reverted.
            warehouse.append(
                snapshot_table, changed_members.withColumn("value", uuid())
            )
            dates |= _find_affected_dates(
                changed_members,
                list(old_ids),
                sales_feed.get_current_sales(tables, warehouse),
            )
        dates -= {None}
        _rebuild_dates(name, summary, tables, warehouse, dates)
    else:
        return
    warehouse.replace(snapshot_table, snapshot)
    warehouse.append(
        REFRESH_AUDIT,
        _build_audit_record(
            name,
            sales_feed.read_delivery_log(warehouse).where(
                col("batch") > last_applied_batch
            ),
            dates,
        ),
    )


def _snapshot_dependencies(tables: Tables, batch: int) -> DataFrame:
    """Snapshot the tracked dimensions and the batch number as rows of ``key``, ``id`` and ``value``."""
    null_value = lit(None).cast("string")
    dependencies = {
        "product_id": (tables.products, col("category")),
        "store_id": (tables["dim_store"], col("region")),
        "date_id": (tables["dim_date"], null_value),
        "batch": (
            tables.products.sparkSession.range(batch, batch + 1, numPartitions=1).toDF(
                "batch"
            ),
            null_value,
        ),
    }
    return union_all(
        df.select(lit(key).alias("key"), _as_id(key), value.alias("value"))
        for key, (df, value) in dependencies.items()
    )


def _diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of two snapshots, with ``is_old`` flagging rows from ``old``."""
    combined = old.withColumn("is_old", lit(True)).unionByName(
        new.withColumn("is_old", lit(False))
    )
    flagged = combined.groupBy(*new.columns).agg(
        F.max("is_old").alias("is_old"), F.min("is_old").alias("only_old")
    )
    return flagged.where(col("is_old") == col("only_old"))


def _as_id(key: str) -> Column:
    return (unix_date(key) if key == "date_id" else col(key)).cast("long").alias("id")


def _find_affected_dates(
    changed_members: DataFrame, keys: list[str], sales: DataFrame
) -> set[date | None]:
    affected_sales = (
        lookup_join(
            sales.select(_as_id(key), "date_id"),
            changed_members.where(col("key") == key),
            "id",
            "semi",
        )
        for key in keys
    )
    return sales_feed.collect_distinct_dates(
        union_all(affected_sales).select("date_id")
    )


def _rebuild_dates(
    name: str,
    summary: SummaryFn,
    tables: Tables,
    warehouse: Warehouse,
    dates: set[date],
) -> None:
    if months := to_month_starts(dates):
        is_affected = null_safe_isin("date_id", dates)
        rebuilt = summary(
            tables,
            sales_feed.get_current_sales(tables, warehouse, months).where(is_affected),
        )
        unchanged = (
            warehouse.read(name)
            .where(null_safe_isin(MONTH_PARTITION, months) & ~is_affected)
            .drop(MONTH_PARTITION)
        )
        warehouse.replace_partitions(
            name,
            _repartition_by_month(rebuilt.unionByName(unchanged)),
            MONTH_PARTITION,
            months,
        )


def _repartition_by_month(daily_totals: DataFrame) -> DataFrame:
    """Repartition to write one file per month, with one row per day, store and category regardless of sales volume."""
    num_partitions = daily_totals.sparkSession.sparkContext.defaultParallelism
    return daily_totals.withColumn(
        MONTH_PARTITION, trunc("date_id", "month")
    ).repartition(num_partitions, MONTH_PARTITION)


def _build_audit_record(
    name: str, deliveries: DataFrame, dates: set[date] | None
) -> DataFrame:
    """Build the audit row for a completed refresh. ``dates_rebuilt`` is null for a full rebuild."""
    return deliveries.select(
        lit(name).alias("table_name"),
        current_timestamp().alias("refreshed_at"),
        count("*").alias("delivered_rows"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        lit(None if dates is None else len(dates)).cast("int").alias("dates_rebuilt"),
    )
