"""Open and close reorder alerts as stock counts arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.inventory.positions import POSITION_KEY, latest_counts
from tillwise.inventory.reorder import get_open_alerts
from tillwise.sources.tables import Tables, open_tables
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.runner import Batch, read_table_stream, run_stream

OPEN_ALERTS = "open_reorder_alerts"


def stream_reorder_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``open_reorder_alerts``: products whose latest stock count in a store is below the reorder level.

    The streaming state holds the latest count per store and product, so late-arriving older counts have
    no effect. The table is partitioned by store, and each micro-batch overwrites only the affected partitions.
    """
    warehouse = Warehouse(spark, target)
    latest_counts_df = latest_counts(
        read_table_stream(spark, source, "fact_inventory", files_per_batch)
    )
    update_alerts = partial(
        _update_alerts, open_tables(spark, source).delivered_to(warehouse)
    )
    return run_stream(
        OPEN_ALERTS, latest_counts_df, warehouse, update_alerts, output_mode="update"
    )


def _update_alerts(tables: Tables, batch: Batch) -> None:
    store_ids = [
        store_id
        for (store_id,) in batch.rows.join(tables.stores, "store_id")
        .select("store_id")
        .distinct()
        .collect()
    ]
    new_alerts_df = get_open_alerts(tables, batch.rows)
    existing_alerts_df = batch.warehouse.read_or_empty(
        OPEN_ALERTS, new_alerts_df
    ).where(col("store_id").isin(store_ids))
    alerts_df = new_alerts_df.unionByName(
        existing_alerts_df.join(batch.rows, list(POSITION_KEY), "anti")
    )
    batch.warehouse.replace_partitions(
        OPEN_ALERTS, alerts_df.hint("rebalance", "store_id"), "store_id", store_ids
    )
