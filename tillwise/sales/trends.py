"""Sales trends over time.

Window functions here run over daily or monthly aggregates, so their partition size is bounded
by the number of dates, regardless of sales volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit

from tillwise.functions.calendar import date_literal, explode_date_range
from tillwise.functions.columns import all_not_null, optional_filter
from tillwise.functions.money import (
    to_money,
    money_or_zero,
    rounded_percent,
    rounded_ratio,
)
from tillwise.operators.joins import aggregate_with_dimension
from tillwise.sales.totals import (
    measure_aggregates,
    roll_up,
    aggregate_sales,
    totals_per_day,
)
from tillwise.sources.tables import Source, open_tables


def moving_avg_daily_revenue(
    spark: SparkSession, source: Source, days: int = 7
) -> DataFrame:
    """Smooth the chain's daily revenue with a moving average.

    The window covers the last ``days`` dates that have sales; missing dates are not filled in.
    """
    sales = open_tables(spark, source).sales.where(all_not_null("date_id"))
    trailing_window = Window.orderBy("date_id").rowsBetween(1 - days, Window.currentRow)
    return aggregate_sales(sales, "date_id").select(
        "date_id",
        to_money("revenue").alias("daily_revenue"),
        rounded_ratio(
            F.sum("revenue").over(trailing_window),
            count("revenue").over(trailing_window),
        ).alias(f"moving_avg_{days}day"),
    )


def month_over_month_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's revenue and its growth over the most recent prior month with sales."""
    return build_growth_table(totals_per_day(open_tables(spark, source)))


def store_running_revenue(
    spark: SparkSession, source: Source, store_id: int | None = None
) -> DataFrame:
    """Compute cumulative revenue by sales date for each store, or only ``store_id``. Product returns can reduce it."""
    sales = open_tables(spark, source).sales.where(
        all_not_null("date_id") & optional_filter("store_id", store_id)
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("date_id")
    return aggregate_sales(sales, "store_id", "date_id").select(
        "store_id",
        "date_id",
        to_money("revenue").alias("daily_revenue"),
        to_money(F.sum("revenue").over(cumulative_window)).alias("cumulative_revenue"),
    )


def date_sequence_revenue(
    spark: SparkSession, source: Source, start: date = date(2025, 1, 1), days: int = 30
) -> DataFrame:
    """Return one row per store for each of ``days`` consecutive dates, zero-filling dates without sales."""
    if days < 1:
        raise ValueError("The sequence needs at least one day")
    tables = open_tables(spark, source)
    end = start + timedelta(days - 1)
    date_spine = explode_date_range(date_literal(start), date_literal(end))
    store_days = tables["dim_store"].select("store_id", date_spine.alias("date_id"))
    daily_sales = aggregate_sales(
        tables.sales_between(start, end), "store_id", "date_id"
    )
    return store_days.join(daily_sales, ["store_id", "date_id"], "left").select(
        "store_id",
        col("date_id").alias("generated_date"),
        coalesce("transactions", lit(0)).alias("transactions"),
        money_or_zero("revenue").alias("daily_revenue"),
    )


def seasonal_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold by category and month of year, summed across all years."""
    tables = open_tables(spark, source)
    sales_with_calendar = tables.sales.join(tables.calendar, "date_id")
    return build_seasonality_table(
        aggregate_with_dimension(
            sales_with_calendar,
            tables.products,
            ["month", "month_name", "category"],
            **measure_aggregates(),
        )
    )


def build_growth_table(daily_df: DataFrame) -> DataFrame:
    """Compute monthly revenue and growth from totals that include date dimension attributes."""
    monthly_df = roll_up(daily_df, "year", "month")
    lagged_df = monthly_df.withColumn(
        "previous", lag("revenue").over(Window.orderBy("year", "month"))
    )
    return lagged_df.select(
        "year",
        "month",
        to_money("revenue").alias("monthly_revenue"),
        to_money("previous").alias("prev_month_revenue"),
        rounded_percent(col("revenue") - col("previous"), "previous").alias(
            "mom_growth_pct"
        ),
    )


def build_seasonality_table(monthly_df: DataFrame) -> DataFrame:
    """Build the seasonal demand report from totals by month of year and category."""
    return monthly_df.select(
        "month", "month_name", "category", col("units").alias("total_units")
    )
