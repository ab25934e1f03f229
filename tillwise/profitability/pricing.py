"""Variance in pre-discount selling prices, and comparison with catalog list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.functions.columns import all_not_null
from tillwise.functions.money import to_money, money_sum, safe_percent, rounded_percent
from tillwise.sources.tables import Source, open_tables


def price_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the spread between each product's minimum and maximum selling price."""
    return (
        open_tables(spark, source)
        .sales.groupBy("product_id")
        .agg(
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
        )
        .withColumn("price_spread", to_money(col("max_price") - col("min_price")))
        .withColumn("pct_variance", rounded_percent("price_spread", "min_price"))
    )


def regional_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a unit-weighted price index by region and category, where 100 is list price.

    Excludes returns, voids and products without a list price.
    """
    tables = open_tables(spark, source)
    quantity = col("quantity_sold")
    price = col("unit_price")
    by_product = (
        tables.sales.where((quantity > 0) & all_not_null("unit_price"))
        .join(tables.stores, "store_id")
        .groupBy("product_id", "region")
        .agg(
            F.sum(quantity).alias("units"), F.sum(quantity * price).alias("shelf_value")
        )
    )
    return (
        by_product.join(tables.products.where(price > 0), "product_id")
        .groupBy("region", "category")
        .agg(
            F.sum("units").alias("units"),
            money_sum("shelf_value").alias("shelf_value"),
            money_sum(col("units") * price).alias("list_value"),
        )
        .withColumn("price_index", safe_percent("shelf_value", "list_value"))
    )
