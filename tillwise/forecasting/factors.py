"""Decomposition of historical revenue into year, month and weekday factors."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, weekday, year

from tillwise.forecasting.regression import fit_by_raking
from tillwise.forecasting.series import get_daily_revenue, filter_by_min_days
from tillwise.functions.money import safe_divide
from tillwise.sources.tables import Source, open_tables


def seasonal_factor_fit(
    spark: SparkSession, source: Source, min_days: int = 365
) -> DataFrame:
    """Estimate expected daily revenue per category to help identify anomalies.

    Expected revenue is the product of a yearly level, a month factor and a weekday factor, fitted jointly
    to match the actual total for every year, month and weekday. Only days with positive revenue
    are used, and categories with fewer than ``min_days`` such days are excluded.
    """
    period_cols = {
        "year": year("date_id"),
        "month": month("date_id"),
        "weekday": weekday("date_id"),
    }
    period_names = list(period_cols)

    def fit_category(series: pa.Table) -> pa.Table:
        series = series.sort_by("date_id")
        expected = fit_by_raking(
            series["actual"].to_numpy(),
            [series[name].to_numpy() for name in period_names],
        )
        return series.select(["category", "date_id", "revenue"]).append_column(
            "expected_revenue", [expected]
        )

    daily_revenue_df = filter_by_min_days(
        get_daily_revenue(open_tables(spark, source)).where(col("revenue") > 0),
        min_days,
    )
    return (
        daily_revenue_df.withColumns(
            period_cols | {"actual": col("revenue").cast("double")}
        )
        .groupBy("category")
        .applyInArrow(
            fit_category,
            "category string, date_id date, revenue decimal(38,2), expected_revenue double",
        )
        .withColumn("actual_to_expected", safe_divide("revenue", "expected_revenue"))
    )
