"""Denormalised sales table and data marts for reporting tools.

The marts include only sales that match the product, store and date dimensions, and treat null amounts as 0.
Each mart has a standalone job and a builder that takes pre-aggregated totals, for jobs that build several at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, replace, translate

from tillwise.functions.columns import all_not_null
from tillwise.functions.money import money_or_zero, safe_divide
from tillwise.operators.joins import join_dimension
from tillwise.sales.totals import (
    match_dimensions,
    matched_totals,
    profit_or_zero,
    roll_up,
    aggregate_sales,
    units_or_zero,
    with_store_and_day,
)
from tillwise.sources.schemas import SALES_COLUMNS
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Table, Warehouse

DAILY_SALES = "daily_sales_agg"
STORE_SUMMARY = "store_summary"
CATEGORY_SUMMARY = "category_summary"
CATEGORIES = "dim_category"

STORE_ATTRIBUTES = ("store_name", "region", "store_type")


def enriched_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich sales with product, store and date attributes, as a base table for exploratory analysis."""
    tables = open_tables(spark, source)
    return match_dimensions(tables, tables.sales, "category", "product_name").select(
        *SALES_COLUMNS,
        "category",
        "product_name",
        "region",
        "store_type",
        "store_name",
        "year",
        "month",
        "month_name",
        "is_weekend",
        "is_festive_season",
    )


def daily_sales_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite ``daily_sales_agg`` with revenue, units, cost and transactions by date, store and category."""
    tables = open_tables(spark, source)
    return Warehouse(spark, target).replace(
        DAILY_SALES, build_daily_sales_from_facts(tables, tables.sales)
    )


def store_summary_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite ``store_summary`` with revenue, profit and units per store, excluding stores with null attributes."""
    tables = open_tables(spark, source)
    summary = store_summary(
        matched_totals(tables, tables.sales, "store_id"), tables.stores
    )
    return Warehouse(spark, target).replace(STORE_SUMMARY, summary)


def category_summary_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite ``category_summary`` with revenue, units and average discount per sale for each category."""
    tables = open_tables(spark, source)
    summary = category_summary(matched_totals(tables, tables.sales, "category"))
    return Warehouse(spark, target).replace(CATEGORY_SUMMARY, summary)


def category_bridge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite ``dim_category``, the bridge table that links category forecasts to products in a BI model."""
    return Warehouse(spark, target).replace(
        CATEGORIES, build_category_dimension(open_tables(spark, source).products)
    )


def build_mart_tables(tables: Tables, daily_totals: DataFrame) -> list[Table]:
    """Build the daily, store and category marts from dimension-matched totals by date, store, region and category."""
    return [
        Table(DAILY_SALES, build_daily_sales(daily_totals)),
        Table(
            STORE_SUMMARY,
            store_summary(roll_up(daily_totals, "store_id"), tables.stores),
        ),
        Table(CATEGORY_SUMMARY, category_summary(roll_up(daily_totals, "category"))),
    ]


def build_daily_sales_from_facts(tables: Tables, sales: DataFrame) -> DataFrame:
    """Build the daily sales mart from the given sales fact rows."""
    daily_totals = aggregate_sales(
        join_dimension(sales, tables.products, "category"),
        "date_id",
        "store_id",
        "category",
    )
    return build_daily_sales(with_store_and_day(tables, daily_totals))


def build_daily_sales(daily_totals: DataFrame) -> DataFrame:
    """Build the daily sales mart from totals by date, store, region and category."""
    return daily_totals.where(all_not_null("region", "category")).select(
        "date_id",
        "store_id",
        "region",
        "category",
        money_or_zero("revenue").alias("total_revenue"),
        units_or_zero().alias("total_units"),
        money_or_zero("cost").alias("total_cost"),
        "transactions",
    )


def store_summary(store_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Build the store summary mart from per-store totals."""
    return store_totals.join(
        stores.where(all_not_null(*STORE_ATTRIBUTES)), "store_id"
    ).select(
        "store_id",
        *STORE_ATTRIBUTES,
        money_or_zero("revenue").alias("total_revenue"),
        profit_or_zero().alias("total_profit"),
        units_or_zero().alias("total_units"),
    )


def category_summary(category_totals: DataFrame) -> DataFrame:
    """Build the category summary mart from per-category totals."""
    return category_totals.where(all_not_null("category")).select(
        "category",
        money_or_zero("revenue").alias("total_revenue"),
        units_or_zero().alias("total_units"),
        safe_divide("discount", "discount_rows").alias("avg_discount"),
    )


def build_category_dimension(products: DataFrame) -> DataFrame:
    """Return one row per category, with its product count and a filename-safe label."""
    file_label = replace(translate("category", " ", "_"), lit("&"), lit("and"))
    product_counts = (
        products.where(all_not_null("category"))
        .groupBy("category")
        .agg(count("*").alias("product_count"))
    )
    return product_counts.withColumn("file_label", file_label)
