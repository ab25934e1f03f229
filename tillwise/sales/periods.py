"""Sales reports by period, plus weekend and festive season comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    isnotnull,
    last_day,
    lit,
    make_date,
    when,
)

from tillwise.functions.money import (
    to_money,
    money_sum,
    money_sum_or_zero,
    safe_percent,
    rounded_ratio,
)
from tillwise.sales.totals import profit, roll_up, aggregate_sales, totals_per_day
from tillwise.sources.tables import Source, open_tables


def monthly_store_report(
    spark: SparkSession, source: Source, year: int = 2024, month: int = 11
) -> DataFrame:
    """Report one month's revenue, units and profit by store name. Stores with the same name are combined."""
    tables = open_tables(spark, source)
    in_month = (col("year") == year) & (col("month") == month)
    sales = tables.sales_spanning(in_month).join(
        tables.calendar.where(in_month), "date_id"
    )
    by_store = aggregate_sales(sales, "store_id", "year", "month").join(
        tables.stores, "store_id"
    )
    return roll_up(by_store, "store_name", "year", "month").select(
        "store_name",
        "year",
        "month",
        to_money("revenue").alias("monthly_revenue"),
        col("units").alias("monthly_units"),
        profit().alias("monthly_profit"),
    )


def region_sales_between(
    spark: SparkSession,
    source: Source,
    start_date: date = date(2024, 10, 1),
    end_date: date = date(2024, 11, 30),
    region: str = "North",
) -> DataFrame:
    """Return a region's transaction count and revenue for a date range. The result is empty if it has no sales."""
    tables = open_tables(spark, source)
    stores = tables.stores.where(col("region") == region)
    sales = tables.sales_between(start_date, end_date).join(stores, "store_id")
    return aggregate_sales(sales, "region").select(
        "region", "transactions", to_money("revenue").alias("total_revenue")
    )


def region_annual_revenue(
    spark: SparkSession, source: Source, years: Sequence[int] = (2023, 2024)
) -> DataFrame:
    """Report each region's revenue in the given years, for year-over-year comparison."""
    tables = open_tables(spark, source)
    in_years = col("year").isin(*years)
    sales = tables.sales_spanning(in_years).join(
        tables.calendar.where(in_years), "date_id"
    )
    by_store = aggregate_sales(sales, "store_id", "year").join(
        tables.stores, "store_id"
    )
    return roll_up(by_store, "region", "year").select(
        "region", "year", to_money("revenue").alias("annual_revenue")
    )


def like_for_like_growth(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Report each region's total and like-for-like year-over-year revenue growth.

    Like-for-like growth excludes the effect of openings and closures. A store-month is comparable only if
    the store had sales in that month in both years and was open from the start of the prior-year month
    to the end of the current-year month. Opening and closing dates are inferred from the store's first
    and last sale within the two years, padded by one month on either side.
    """
    tables = open_tables(spark, source)
    is_prior_year = col("year") == year - 1
    is_current_year = col("year") == year
    store_window = Window.partitionBy("store_id")
    period_start = make_date(lit(year - 1), "month", lit(1))
    period_end = last_day(add_months(period_start, 12))
    was_open = (F.min("first").over(store_window) <= period_start) & (
        F.max("last").over(store_window) >= period_end
    )
    store_months = (
        tables.sales_between(date(year - 2, 12, 1), date(year + 1, 1, 31))
        .join(tables.calendar.where(is_prior_year | is_current_year), "date_id", "left")
        .groupBy("store_id", "month")
        .agg(
            money_sum_or_zero(when(is_prior_year, col("revenue"))).alias("before"),
            money_sum_or_zero(when(is_current_year, col("revenue"))).alias("after"),
            (F.min("year") < F.max("year")).alias("in_both"),
            F.min("date_id").alias("first"),
            F.max("date_id").alias("last"),
        )
        .withColumn("in_both", col("in_both") & was_open)
        .where(isnotnull("month"))
    )
    prior_revenue = col("before")
    delta = col("after") - col("before")
    is_comparable = col("in_both")
    return (
        store_months.join(tables.stores, "store_id")
        .groupBy("region")
        .agg(
            money_sum(prior_revenue).alias("previous_revenue"),
            money_sum("after").alias("revenue"),
            safe_percent(F.sum(delta), F.sum(prior_revenue)).alias("growth_pct"),
            count_if(is_comparable).alias("comparable_store_months"),
            safe_percent(
                F.sum(when(is_comparable, delta)),
                F.sum(when(is_comparable, prior_revenue)),
            ).alias("like_for_like_pct"),
        )
    )


def weekend_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare weekend and weekday sales. The average excludes sales with null revenue."""
    return build_weekend_table(totals_per_day(open_tables(spark, source)))


def festive_season_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the festive season with the rest of the year. The average includes sales with null revenue."""
    return build_festive_table(totals_per_day(open_tables(spark, source)))


def build_weekend_table(daily_totals: DataFrame) -> DataFrame:
    """Build the weekend comparison from daily totals with date attributes."""
    return roll_up(daily_totals, "is_weekend").select(
        "is_weekend",
        "transactions",
        to_money("revenue").alias("total_revenue"),
        rounded_ratio("revenue", "revenue_rows").alias("avg_transaction_value"),
    )


def build_festive_table(daily_totals: DataFrame) -> DataFrame:
    """Build the festive season comparison from daily totals with date attributes."""
    return roll_up(daily_totals, "is_festive_season").select(
        "is_festive_season",
        to_money("revenue").alias("total_revenue"),
        "transactions",
        rounded_ratio("revenue", "transactions").alias("avg_transaction_value"),
    )
