"""Data completeness profiling for the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tillwise.functions.columns import alias_columns, count_nulls
from tillwise.functions.money import money_or_zero
from tillwise.operators.execution import union_all
from tillwise.sales.totals import aggregate_sales
from tillwise.sources.schemas import STAR_SCHEMAS
from tillwise.sources.tables import Source, open_tables


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute row and null counts for every column in the star schema, in one pass per table."""
    tables = open_tables(spark, source)
    profile = union_all(
        column_profile(tables[name]).withColumn("table_name", lit(name))
        for name in STAR_SCHEMAS
    )
    return profile.select("table_name", "column_name", "row_count", "null_count")


def member_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inventory row count, sales row count and revenue for every product, store and supplier.

    Useful for finding inactive dimension members and reconciling two copies of the data.
    Sales metrics are null for suppliers.
    """
    tables = open_tables(spark, source)

    def profile_dimension(dimension: str) -> DataFrame:
        join_key = f"{dimension}_id"
        has_sales = dimension != "supplier"
        inventory_counts = tables.inventory.groupBy(join_key).agg(
            count("*").alias("stock_counts")
        )
        members = tables[f"dim_{dimension}"].join(inventory_counts, join_key, "left")
        metric_cols = [coalesce("stock_counts", lit(0)).alias("stock_counts")]
        if has_sales:
            members = members.join(
                aggregate_sales(tables.sales, join_key), join_key, "left"
            )
            metric_cols += [
                coalesce("transactions", lit(0)).alias("sales_rows"),
                money_or_zero("revenue").alias("total_revenue"),
            ]
        label_cols = alias_columns(
            table_name=lit(f"dim_{dimension}"),
            member_id=col(join_key),
            member_name=col(f"{dimension}_name"),
        )
        return members.select(*label_cols, *metric_cols)

    return union_all(
        map(profile_dimension, ("product", "store", "supplier")), fill_missing=True
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``null_count`` for each column of ``df``."""
    counts = df.agg(
        count("*").alias("row_count"),
        *(count_nulls(name).alias(name) for name in df.columns),
    )
    return counts.unpivot("row_count", df.columns, "column_name", "null_count")
