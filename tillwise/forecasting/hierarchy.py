"""Top-down forecast backtests for stores and products, whose series are too sparse to model individually.

Seasonality and trend are fitted per category. Each member of a category (a store or a product)
is assumed to keep the share of category sales it has had since its first sale.
This needs only a few aggregates per member, so it scales to any number of members.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    greatest,
    isnull,
    lit,
    when,
)

from tillwise.forecasting.model import fit_and_forecast
from tillwise.forecasting.series import HORIZON_DAYS, get_categorized_sales, over_series
from tillwise.functions.calendar import date_literal, days_before
from tillwise.functions.columns import all_not_null
from tillwise.functions.money import to_money, safe_divide, integer_sum_or_zero
from tillwise.operators.execution import materialize
from tillwise.operators.joins import join_dimension, broadcast_if_small, null_safe_join
from tillwise.sources.tables import Source, open_tables

# Half-life of the exponential decay applied to sales when computing a member's share.
HALF_LIFE_DAYS = 365
# Assumed days on sale before a member's first sale, so that a strong start does not inflate its share.
DAYS_BEFORE_FIRST_SALE = 7
# Daily probability that a product is delisted or a store closes.
DAILY_DROPOUT_RATE = 1 / 3650
# Daily probability of a temporary pause (e.g. holidays or a supply gap), and its typical length in days.
DAILY_PAUSE_RATE = 1 / 60
PAUSE_DAYS = 5


def store_category_forecast(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Allocate each category's forecast for the last ``horizon_days`` to stores, alongside actual revenue."""
    tables = open_tables(spark, source)
    sales = get_categorized_sales(tables).where(all_not_null("store_id"))
    cutoff = days_before(tables.last_sale_date, horizon_days)
    store_forecasts = forecast_members(
        sales, "store_id", "revenue", cutoff, horizon_days
    )
    category_window = Window.partitionBy("category")
    share = coalesce(
        safe_divide("forecast", F.sum("forecast").over(category_window)), lit(0.0)
    )
    return store_forecasts.select(
        "store_id",
        "category",
        to_money("after_cut").alias("actual_revenue"),
        (share * col("category_forecast")).alias("forecast_revenue"),
    ).withColumn(
        "category_forecast_revenue", F.sum("forecast_revenue").over(category_window)
    )


def product_demand_forecast(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast units per product for the last ``horizon_days``, alongside actual and prior-period units.

    Products without a category share one curve.
    """
    tables = open_tables(spark, source)
    sales = join_dimension(
        tables.sales.where(all_not_null("date_id")), tables.products, "category"
    )
    cutoff = days_before(tables.last_sale_date, horizon_days)
    return forecast_members(
        sales, "product_id", "quantity_sold", cutoff, horizon_days
    ).select(
        "product_id",
        col("after_cut").alias("actual_units"),
        col("just_before_cut").alias("previous_units"),
        col("forecast").alias("forecast_units"),
    )


def forecast_members(
    sales: DataFrame,
    member_col: str,
    measure_col: str,
    cutoff: date | None,
    horizon_days: int,
) -> DataFrame:
    """Forecast the total of ``measure_col`` over the horizon for each member with sales on or before ``cutoff``.

    The result includes ``forecast``, ``category_forecast`` and the actuals ``after_cut`` and ``just_before_cut``.
    Sales are aggregated by member and by day in a single pass, and must have a non-null member and date.
    """
    age = _age_in_days("date_id", cutoff)
    value = col(measure_col)
    is_training = age >= 0
    totals = materialize(
        sales.groupingSets(
            [["category", member_col], ["category", "date_id"]],
            "category",
            member_col,
            "date_id",
        )
        .agg(
            F.min("date_id").alias("first_sale"),
            F.min(when(is_training, age)).alias("days_silent"),
            count_if(is_training).alias("sales"),
            F.sum(when(is_training, value * _decay_weight(age))).alias("sold"),
            integer_sum_or_zero(when(is_training, value)).alias("before_cut"),
            integer_sum_or_zero(when(is_training & (age < horizon_days), value)).alias(
                "just_before_cut"
            ),
            integer_sum_or_zero(when(~is_training, value)).alias("after_cut"),
        )
        .where(col("sales") > 0)
    )
    daily_totals = totals.where(isnull(member_col)).select(
        "category", "date_id", col("before_cut").alias("actual")
    )
    member_totals = totals.where(all_not_null(member_col)).drop("date_id")
    share = greatest(safe_divide("sold", "category_since"), lit(0.0))
    forecast = (
        share
        * col("category_forecast")
        * _probability_alive(_age_in_days("first_sale", cutoff))
    )
    curves = broadcast_if_small(
        _build_category_curves(daily_totals, cutoff, horizon_days)
    ).withColumnRenamed("date_id", "first_sale")
    return null_safe_join(member_totals, curves, ["category", "first_sale"]).withColumn(
        "forecast", forecast
    )


def _build_category_curves(
    daily_totals: DataFrame, cutoff: date | None, horizon_days: int
) -> DataFrame:
    """For each category and day, return decay-weighted sales from that day to the cutoff, and the horizon forecast."""
    age = _age_in_days("date_id", cutoff)
    history = daily_totals.withColumn("origin", date_literal(cutoff))
    # The curve is fitted only on days with sales, so scale it by the fraction of such days.
    sales_day_ratio = over_series(count("actual")) / (over_series(F.max(age)) + 1)
    cumulative_sales = F.sum(col("actual") * _decay_weight(age)).over(
        Window.partitionBy("category").orderBy(desc("date_id"))
    )
    lead_in_sales = (
        sales_day_ratio * col("expected") * _decay_weight(age) * DAYS_BEFORE_FIRST_SALE
    )
    return materialize(
        fit_and_forecast(history, horizon_days).select(
            "category",
            "date_id",
            (cumulative_sales + lead_in_sales).alias("category_since"),
            (
                sales_day_ratio * over_series(F.sum(when(age < 0, col("expected"))))
            ).alias("category_forecast"),
        )
    )


def _probability_alive(days_on_sale: Column) -> Column:
    """Return the probability that a member is still active, given its sales frequency and recency.

    This is P(alive) from the Pareto/NBD model (Schmittlein, Morrison and Colombo, 1987), extended
    with a temporary pause as a third cause of inactivity in addition to chance and dropout.
    """
    days_inactive = col("days_silent")
    sales_per_day = col("sales") / (
        days_on_sale - days_inactive + DAYS_BEFORE_FIRST_SALE
    )
    prob_no_sales = exp(-sales_per_day * days_inactive)
    days_at_risk = (1 - prob_no_sales) / sales_per_day
    alive_likelihood = prob_no_sales + days_at_risk * DAILY_PAUSE_RATE * exp(
        -days_inactive / PAUSE_DAYS
    )
    return alive_likelihood / (alive_likelihood + days_at_risk * DAILY_DROPOUT_RATE)


def _age_in_days(date_col: str, cutoff: date | None) -> Column:
    return datediff(date_literal(cutoff), date_col)


def _decay_weight(age: Column) -> Column:
    return F.pow(0.5, age / HALF_LIFE_DAYS)
