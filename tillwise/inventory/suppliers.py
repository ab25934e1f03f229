"""Supplier stockout rates, their correlation with lead time and reliability, and revenue concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tillwise.functions.columns import all_not_null, sum_columns
from tillwise.functions.money import money_sum_or_zero, safe_percent, rounded_percent
from tillwise.functions.statistics import Moments, to_scaled_rate
from tillwise.functions.stock import SLOW_LEAD_DAYS, is_below_reorder_level
from tillwise.operators.joins import aggregate_with_dimension
from tillwise.sources.tables import Source, open_tables


def supplier_stockouts(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often each supplier's inventory snapshots were below their reorder level.

    Suppliers with the same name, reliability score and lead time are grouped together.
    """
    tables = open_tables(spark, source)
    return (
        tables.inventory.groupBy("supplier_id")
        .agg(
            count_if(is_below_reorder_level()).alias("stockout_events"),
            count("*").alias("total_snapshots"),
        )
        .join(tables.suppliers, "supplier_id")
        .groupBy("supplier_name", "reliability_score", "lead_time_days")
        .agg(*sum_columns("stockout_events", "total_snapshots"))
        .withColumn(
            "stockout_rate_pct", rounded_percent("stockout_events", "total_snapshots")
        )
    )


def lead_time_stockout_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate the low-stock indicator with supplier lead time and reliability, per category."""
    tables = open_tables(spark, source)
    snapshots = tables.inventory.join(tables.suppliers, "supplier_id").where(
        all_not_null(
            "stock_on_hand", "reorder_level", "lead_time_days", "reliability_score"
        )
    )
    lead_time = Moments("lead_time")
    reliability = Moments("reliability")
    stockout = is_below_reorder_level().cast("int")
    moment_sums = lead_time.sums("lead_time_days", stockout) | reliability.sums(
        to_scaled_rate("reliability_score"), stockout
    )
    return aggregate_with_dimension(
        snapshots,
        tables.products.where(all_not_null("category")),
        ["category"],
        **moment_sums,
    ).select(
        "category",
        lead_time["n"].alias("snapshots"),
        lead_time.mean("x").alias("avg_lead_time_days"),
        (lead_time.mean("y") * 100).alias("stockout_rate_pct"),
        lead_time.correlation().alias("lead_time_corr"),
        reliability.correlation().alias("reliability_corr"),
    )


def supplier_dependence(
    spark: SparkSession, source: Source, min_lead_days: int = SLOW_LEAD_DAYS
) -> DataFrame:
    """Report the share of each category's revenue from its top supplier and from slow suppliers.

    ``effective_suppliers`` is the number of equally sized suppliers with the same concentration (the
    inverse Herfindahl index); suppliers without positive revenue are excluded. Sales are attributed to
    the product's current supplier, and ``unassigned_pct`` is the share whose supplier is null or unknown.
    """
    tables = open_tables(spark, source)
    revenue = col("revenue")
    is_assigned = isnotnull("is_known")
    supplier_revenue = when(is_assigned & (revenue > 0), revenue)
    amount = supplier_revenue.cast("double")
    rank_key = when(supplier_revenue.isNotNull(), struct(-revenue, "supplier_id"))

    def revenue_pct_where(condition: Column) -> Column:
        return safe_percent(money_sum_or_zero(when(condition, revenue)), F.sum(revenue))

    return (
        aggregate_with_dimension(
            tables.sales,
            tables.products,
            ["category", "supplier_id"],
            revenue=F.sum(revenue),
        )
        .where(all_not_null("category"))
        .join(tables.suppliers.withColumn("is_known", lit(True)), "supplier_id", "left")
        .groupBy("category")
        .agg(
            money_sum_or_zero(revenue).alias("total_revenue"),
            count(supplier_revenue).alias("suppliers"),
            (F.sum(amount) ** 2 / F.sum(amount**2)).alias("effective_suppliers"),
            min_by("supplier_id", rank_key).alias("top_supplier_id"),
            min_by("supplier_name", rank_key).alias("top_supplier_name"),
            safe_percent(F.max(supplier_revenue), F.sum(revenue)).alias(
                "top_supplier_pct"
            ),
            revenue_pct_where(col("lead_time_days") >= min_lead_days).alias(
                "slow_supplier_pct"
            ),
            revenue_pct_where(~is_assigned).alias("unassigned_pct"),
        )
    )
