"""Shortage durations, reorder level reviews and stock transfers between stores."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    greatest,
    last,
    lead,
    lit,
    sqrt,
    when,
)

from tillwise.functions.calendar import days_before
from tillwise.functions.columns import all_not_null
from tillwise.functions.stock import is_below_reorder_level, units_short
from tillwise.inventory.positions import POSITION_KEY, latest_counts
from tillwise.operators.versions import get_latest_records
from tillwise.sources.tables import Source, Tables, open_tables


def stockout_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group consecutive low-stock snapshots per store and product into episodes to measure shortage duration.

    An episode ends at the first snapshot that is not below the reorder level; ``restocked_date`` and
    ``days_short`` are null while it is open. Incomplete snapshots are dropped, and the rest are
    deduplicated to the latest per position and day, so the number of dates bounds each window partition.
    """
    snapshots = open_tables(spark, source).inventory.where(
        all_not_null(*POSITION_KEY, "date_id", "stock_on_hand", "reorder_level")
    )
    date_desc_window = Window.partitionBy(*POSITION_KEY).orderBy(desc("date_id"))
    return (
        get_latest_records(
            snapshots.drop("supplier_id"), [*POSITION_KEY, "date_id"], ["inventory_id"]
        )
        .withColumn(
            "restocked_date",
            F.min(when(~is_below_reorder_level(), col("date_id"))).over(
                date_desc_window
            ),
        )
        .where(is_below_reorder_level())
        .groupBy("store_id", "product_id", "restocked_date")
        .agg(
            F.min("date_id").alias("first_short_date"),
            F.max("date_id").alias("last_short_date"),
            count("*").alias("short_counts"),
            F.max(units_short()).alias("max_units_short"),
        )
        .withColumn("days_short", datediff("restocked_date", "first_short_date"))
    )


def reorder_level_review(
    spark: SparkSession,
    source: Source,
    demand_days: int = 90,
    service_level: float = 0.95,
) -> DataFrame:
    """Check whether each position's current reorder level covers demand during its supplier's lead time.

    ``needed_level`` is the ``service_level`` quantile of lead-time demand, estimated from the mean and
    standard deviation of daily units over the last ``demand_days`` days. Days without sales count
    as 0. A positive ``level_gap`` means that orders are placed too late.
    """
    tables = open_tables(spark, source)
    lead_time = col("lead_time_days")
    safety_stock = (
        col("daily_std_dev") * sqrt(lead_time) * NormalDist().inv_cdf(service_level)
    )
    needed_level = greatest(col("daily_demand") * lead_time + safety_stock, lit(0.0))
    return (
        latest_counts(tables.inventory)
        .join(tables.suppliers, "supplier_id")
        .where(all_not_null("reorder_level") & (lead_time >= 0))
        .join(
            _compute_daily_demand_stats(tables, demand_days), list(POSITION_KEY), "left"
        )
        .fillna(0.0, ["daily_demand", "daily_std_dev"])
        .select(
            "store_id",
            "product_id",
            "reorder_level",
            "lead_time_days",
            "daily_demand",
            "daily_std_dev",
            needed_level.alias("needed_level"),
            (needed_level - col("reorder_level")).alias("level_gap"),
        )
    )


def stock_transfer_plan(
    spark: SparkSession, source: Source, reserve_multiplier: int = 2
) -> DataFrame:
    """Plan transfers that cover current shortages with surplus stock from other stores in the same region.

    Surplus is stock above ``reserve_multiplier`` times the store's reorder level. The largest
    shortage is filled first, from the largest surplus; ties are broken by the lowest store id.
    """
    if reserve_multiplier < 1:
        raise ValueError("A store must keep at least its reorder level")
    tables = open_tables(spark, source)
    surplus = (
        col("stock_on_hand") - col("reorder_level").cast("long") * reserve_multiplier
    )
    imbalances = (
        latest_counts(tables.inventory)
        .where(col("reorder_level") >= 0)
        .join(tables.stores.where(all_not_null("region")), "store_id")
        .withColumns(
            {
                "gives": ~is_below_reorder_level(),
                "units": when(is_below_reorder_level(), units_short()).otherwise(
                    surplus
                ),
            }
        )
        .where(col("units") > 0)
    )
    return _match_transfers(imbalances, ["product_id", "region"])


def _compute_daily_demand_stats(tables: Tables, days: int) -> DataFrame:
    """Compute the mean and standard deviation of daily units for each position with sales."""
    sales = tables.sales_between(
        days_before(tables.last_sale_date, days - 1), tables.last_sale_date
    )
    units = col("units").cast("double")
    scaled_variance = greatest(
        F.sum(units * units) * days - F.sum(units) * F.sum(units), lit(0.0)
    )
    return (
        sales.groupBy(*POSITION_KEY, "date_id")
        .agg(F.sum("quantity_sold").alias("units"))
        .groupBy(*POSITION_KEY)
        .agg(
            (F.sum(units) / days).alias("daily_demand"),
            (sqrt(scaled_variance) / days).alias("daily_std_dev"),
        )
    )


def _match_transfers(imbalances: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Match source stores to destination stores without a cross join.

    Running totals on each side assign every store an interval of units. The intervals are split at
    every boundary, and each segment covered by both a source and a destination becomes a transfer.
    Each window partition holds at most one row per store.
    """
    running_total_window = Window.partitionBy(*partition_cols, "gives").orderBy(
        desc("units"), "store_id"
    )
    boundary_desc_window = Window.partitionBy(*partition_cols).orderBy(desc("cut"))
    is_source = col("gives")
    store_id = col("store_id")
    return (
        imbalances.repartition(*partition_cols)
        .withColumn("cut", F.sum("units").over(running_total_window))
        .groupBy(*partition_cols, "cut")
        .agg(
            F.max(when(is_source, store_id)).alias("giver"),
            F.max(when(~is_source, store_id)).alias("taker"),
        )
        .select(
            *partition_cols,
            last("giver", ignorenulls=True)
            .over(boundary_desc_window)
            .alias("from_store_id"),
            last("taker", ignorenulls=True)
            .over(boundary_desc_window)
            .alias("to_store_id"),
            (col("cut") - lead("cut", default=0).over(boundary_desc_window)).alias(
                "units"
            ),
        )
        .where(all_not_null("from_store_id", "to_store_id"))
    )
