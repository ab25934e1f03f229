"""Daily time series used to train the forecasts.

A series has one row per day regardless of sales volume, so per-category windows and model fits
process at most a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, when

from tillwise.functions.columns import all_not_null
from tillwise.functions.money import money_sum_or_zero
from tillwise.operators.joins import join_dimension, aggregate_with_dimension
from tillwise.sources.tables import Source, Tables, open_tables

# Forecast horizon in days, also the length of the backtest holdout.
HORIZON_DAYS = 90
MIN_TRAINING_DAYS = 2


def category_daily_series(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each category's revenue on days with sales, split into ``train`` and a trailing ``test`` period."""
    series = with_split_date(
        get_daily_revenue(open_tables(spark, source)), horizon_days
    )
    return series.withColumn("split", when(is_holdout(), "test").otherwise("train"))


def get_categorized_sales(tables: Tables) -> DataFrame:
    """Return sales that have a non-null date and product category."""
    return join_dimension(
        tables.sales.where(all_not_null("date_id")),
        tables.products.where(all_not_null("category")),
        "category",
    )


def get_daily_revenue(tables: Tables) -> DataFrame:
    """Return ``revenue`` by category and date, for days with sales."""
    sales = tables.sales.where(all_not_null("date_id"))
    products = tables.products.where(all_not_null("category"))
    return build_revenue_series(
        aggregate_with_dimension(
            sales, products, ["category", "date_id"], revenue=F.sum("revenue")
        )
    )


def build_revenue_series(sales: DataFrame) -> DataFrame:
    """Build the same series as `get_daily_revenue` from sales or totals that already have a category."""
    grouped = sales.where(all_not_null("category", "date_id")).groupBy(
        "category", "date_id"
    )
    return grouped.agg(money_sum_or_zero("revenue").alias("revenue"))


def with_split_date(series: DataFrame, horizon_days: int) -> DataFrame:
    """Add ``split_date``, the last training day, which is ``horizon_days`` before the category's last sale."""
    return series.withColumn(
        "split_date", date_sub(over_series(F.max("date_id")), horizon_days)
    )


def filter_by_min_days(
    series: DataFrame, min_days: int = MIN_TRAINING_DAYS
) -> DataFrame:
    """Keep only the series with at least ``min_days`` rows."""
    return (
        series.withColumn("days", over_series(count("*")))
        .where(col("days") >= min_days)
        .drop("days")
    )


def is_holdout() -> Column:
    """Return whether the row's date is after its series' ``split_date``."""
    return col("date_id") > col("split_date")


def over_series(aggregate: Column) -> Column:
    """Apply an aggregate over a window partitioned by category."""
    return aggregate.over(Window.partitionBy("category"))
