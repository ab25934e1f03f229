"""Monthly activity metrics by store and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

from tillwise.functions.columns import ColumnOrName, all_not_null
from tillwise.sources.tables import Source, open_tables

# 2^14 registers take 16 KB per sketch and give a standard error of 0.8%.
SKETCH_PRECISION = 14


def store_cohort_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's first sale date and its number of days with sales per month.

    The first sale date can precede the start of the date dimension.
    """
    tables = open_tables(spark, source)
    sales_days = (
        tables.sales.where(all_not_null("store_id", "date_id"))
        .select("store_id", "date_id")
        .distinct()
    )
    return (
        sales_days.withColumn(
            "first_sale_date", F.min("date_id").over(Window.partitionBy("store_id"))
        )
        .join(tables.calendar, "date_id")
        .groupBy("store_id", "first_sale_date", "year", "month")
        .agg(count("*").alias("active_days"))
    )


def approx_distinct_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of products, store-product pairs and transactions by region and month.

    Exact counts would shuffle every sales row three times; here each task shuffles only a few sketches.
    """
    tables = open_tables(spark, source)
    store_product_hash = when(
        all_not_null("product_id"), xxhash64("store_id", "product_id")
    )
    return (
        tables.sales.join(tables.stores, "store_id")
        .join(tables.calendar, "date_id")
        .groupBy("region", "year", "month")
        .agg(
            count("*").alias("sales_rows"),
            _approx_distinct_count("product_id").alias("active_products"),
            _approx_distinct_count(store_product_hash).alias("active_pairs"),
            _approx_distinct_count("transaction_id").alias("distinct_transactions"),
        )
    )


def _approx_distinct_count(column: ColumnOrName) -> Column:
    """Return a HyperLogLog distinct count estimate that is independent of row order and partitioning.

    The estimate of a sketch built by a single task depends on insertion order.
    Unioning the sketch with itself forces the estimate to use only the registers.
    """
    sketch = hll_sketch_agg(column, SKETCH_PRECISION)
    return hll_sketch_estimate(hll_union(sketch, sketch))
