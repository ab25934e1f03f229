"""Forecast accuracy metrics for the holdout period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    unix_date,
    when,
)

from tillwise.forecasting.series import (
    HORIZON_DAYS,
    get_daily_revenue,
    is_holdout,
    with_split_date,
)
from tillwise.functions.money import (
    money_or_zero,
    money_sum_or_zero,
    safe_percent,
    rounded_double,
    rounded_ratio,
)
from tillwise.sources.tables import Source, open_tables

DAYS_IN_52_WEEKS = 364


def forecast_baseline_accuracy(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Score the seasonal naive forecast (same weekday last year) as a baseline for other models."""
    series_df = with_split_date(
        get_daily_revenue(open_tables(spark, source)), horizon_days
    )
    return compute_accuracy_scores(
        series_df.withColumn("forecast_revenue", seasonal_naive_forecast()).where(
            is_holdout()
        ),
        count("*").alias("holdout_days"),
        money_sum_or_zero(_absolute_error("forecast_revenue")).alias("absolute_error"),
    )


def seasonal_naive_forecast() -> Column:
    """Return the category's revenue 52 weeks before each row's date, or 0 if it had no sales that day."""
    date_window = Window.partitionBy("category").orderBy(unix_date("date_id"))
    return money_or_zero(
        F.max("revenue").over(
            date_window.rangeBetween(-DAYS_IN_52_WEEKS, -DAYS_IN_52_WEEKS)
        )
    )


def error_pct(forecast_col: str) -> Column:
    """Return the forecast's absolute percentage error, or null if actual revenue is 0."""
    return safe_percent(_absolute_error(forecast_col), F.abs("revenue"))


def compute_accuracy_scores(comparison_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each category's holdout mean absolute percentage error (MAPE) and the unweighted mean across categories.

    Only days with a non-null ``forecast_revenue`` and a non-null, non-zero ``revenue`` are scored.
    """
    holdout_error = when(is_holdout(), error_pct("forecast_revenue"))
    category_scores_df = comparison_df.groupBy("category").agg(
        *extra_aggs,
        count(holdout_error).alias("scored_days"),
        rounded_double(avg(holdout_error)).alias("mape"),
    )
    global_window = Window.partitionBy()
    average_mape = rounded_ratio(
        F.sum("mape").over(global_window), count("mape").over(global_window)
    )
    return category_scores_df.withColumn("average_mape", average_mape)


def format_accuracy_report(accuracy_df: DataFrame) -> DataFrame:
    """Format `compute_accuracy_scores` output for a single text file: the average, then categories by ascending MAPE."""
    average_df = accuracy_df.select(
        lit(0).alias("part"),
        lit("All categories").alias("category"),
        F.max("average_mape").alias("mape"),
    )
    lines_df = average_df.unionByName(
        accuracy_df.select(lit(1).alias("part"), "category", "mape")
    )
    mape_text = when(isnull("mape"), "no day to score").otherwise(
        format_string("off by %.2f %% a day", "mape")
    )
    sorted_df = lines_df.coalesce(1).sortWithinPartitions(
        "part", asc_nulls_last("mape"), "category"
    )
    return sorted_df.select(concat_ws(": ", "category", mape_text).alias("value"))


def _absolute_error(forecast_col: str) -> Column:
    return F.abs(col("revenue") - col(forecast_col))
