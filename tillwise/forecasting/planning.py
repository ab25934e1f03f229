"""Forward revenue forecast and the purchase plan derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillwise.forecasting.model import forecast_with_intervals
from tillwise.forecasting.series import (
    HORIZON_DAYS,
    get_daily_revenue,
    filter_by_min_days,
)
from tillwise.functions.calendar import date_literal
from tillwise.functions.columns import all_not_null
from tillwise.functions.money import money_or_zero, money_sum_or_zero, safe_divide
from tillwise.functions.stock import stock_at_cost
from tillwise.inventory.positions import latest_counts
from tillwise.operators.execution import scratch_scope, materialize
from tillwise.operators.joins import join_dimension
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse

FORWARD_FORECAST = "forecast_next_quarter"


@scratch_scope()
def forecast_next_quarter(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Overwrite ``forecast_next_quarter`` with each category's daily revenue forecast after the last sale date.

    Uses the same model as the backtest, trained on the full history. Only days on which the category
    had sales are used, so for intermittent demand the forecast is the revenue of a day with sales.
    """
    tables = open_tables(spark, source)
    forecast = _build_forward_forecast(
        tables, materialize(get_daily_revenue(tables)), horizon_days
    )
    return Warehouse(spark, target).replace(FORWARD_FORECAST, forecast)


def quarterly_inventory_plan(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each category's purchase budget: the forecast cost of sales minus the value of stock on hand.

    Revenue is converted to cost using the category's historical cost-to-revenue ratio, including undated sales.
    """
    tables = open_tables(spark, source)
    has_revenue_and_cost = all_not_null("revenue", "cost")
    daily_totals = materialize(
        join_dimension(
            tables.sales, tables.products.where(all_not_null("category")), "category"
        )
        .groupBy("category", "date_id")
        .agg(
            money_sum_or_zero("revenue").alias("revenue"),
            F.sum(when(has_revenue_and_cost, col("cost"))).alias("cost"),
            F.sum(when(has_revenue_and_cost, col("revenue"))).alias("costed_revenue"),
        )
    )
    cost_ratios = daily_totals.groupBy("category").agg(
        safe_divide(F.sum("cost"), F.sum("costed_revenue")).alias("cost_ratio")
    )
    stock = (
        latest_counts(tables.inventory)
        .where(col("stock_on_hand") > 0)
        .join(tables.products, "product_id")
        .groupBy("category")
        .agg(F.sum(stock_at_cost()).alias("stock_value"))
    )
    shortfall = col("planned_cost") - col("stock_value")
    return (
        _build_forward_forecast(
            tables, daily_totals.where(all_not_null("date_id")), horizon_days
        )
        .groupBy("category")
        .agg(F.sum("forecast_revenue").alias("forecast_revenue"))
        .join(cost_ratios, "category")
        .join(stock, "category", "left")
        .withColumn("stock_value", money_or_zero("stock_value"))
        .withColumn("planned_cost", col("forecast_revenue") * col("cost_ratio"))
        .withColumn("purchase_budget", when(shortfall < 0, 0.0).otherwise(shortfall))
    )


def _build_forward_forecast(
    tables: Tables, series: DataFrame, horizon_days: int
) -> DataFrame:
    origin = date_literal(tables.last_sale_date)
    history = filter_by_min_days(series).withColumns(
        {"actual": col("revenue"), "origin": origin}
    )
    return forecast_with_intervals(history, horizon_days).where(col("date_id") > origin)
