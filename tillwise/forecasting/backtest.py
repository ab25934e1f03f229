"""Category forecast backtesting, with the last days of each series held out from training for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tillwise.forecasting.accuracy import (
    format_accuracy_report,
    compute_accuracy_scores,
)
from tillwise.forecasting.model import forecast_with_intervals
from tillwise.forecasting.series import (
    HORIZON_DAYS,
    get_daily_revenue,
    is_holdout,
    filter_by_min_days,
    over_series,
    with_split_date,
)
from tillwise.operators.execution import scratch_scope, materialize
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse

FORECAST_OUTPUT = "forecast_output"
FORECAST_ACCURACY = "forecast_accuracy"
ACCURACY_REPORT = "forecast_accuracy_report"


def category_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Overwrite ``forecast_output`` and its accuracy report, and return the forecast.

    Revenue is predicted per category, with an 80% prediction interval, for every training day and the forecast horizon.
    """
    warehouse = Warehouse(spark, target)
    publish_backtest(
        get_daily_revenue(open_tables(spark, source)), warehouse, horizon_days
    )
    return warehouse.read(FORECAST_OUTPUT)


def forecast_accuracy(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Run the same job as `category_forecast`, and return each category's MAPE over the holdout period."""
    warehouse = Warehouse(spark, target)
    publish_backtest(
        get_daily_revenue(open_tables(spark, source)), warehouse, horizon_days
    )
    return warehouse.read(FORECAST_ACCURACY)


def forecast_vs_actual(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compare actual revenue with the forecast and its prediction interval, for every day with an actual or a forecast."""
    return compare_forecast_to_actuals(
        get_daily_revenue(open_tables(spark, source)), horizon_days
    )


def compare_forecast_to_actuals(
    revenue: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build the `forecast_vs_actual` comparison from daily revenue per category."""
    series_df = materialize(with_split_date(revenue, horizon_days))
    return series_df.join(
        run_backtest(series_df, horizon_days), ["category", "date_id"], "full"
    ).select(
        "category",
        "date_id",
        col("revenue").alias("actual_revenue"),
        (col("date_id") > over_series(F.max("split_date"))).alias("is_holdout"),
        isnotnull("forecast_revenue").alias("has_forecast"),
        "forecast_revenue",
        "forecast_lower",
        "forecast_upper",
        col("revenue")
        .between(col("forecast_lower"), col("forecast_upper"))
        .alias("within_band"),
    )


@scratch_scope()
def publish_backtest(
    revenue: DataFrame, warehouse: Warehouse, horizon_days: int = HORIZON_DAYS
) -> None:
    """Run the backtest on daily revenue per category and publish the forecast, accuracy scores and text report."""
    series_df = materialize(with_split_date(revenue, horizon_days))
    forecast_df = warehouse.replace(
        FORECAST_OUTPUT, run_backtest(series_df, horizon_days)
    )
    scores_df = compute_accuracy_scores(
        forecast_df.join(series_df, ["category", "date_id"])
    )
    mape_casts = {name: col(name).cast("double") for name in ("mape", "average_mape")}
    accuracy_df = warehouse.replace(
        FORECAST_ACCURACY, scores_df.withColumns(mape_casts)
    )
    warehouse.replace(
        ACCURACY_REPORT, format_accuracy_report(accuracy_df), file_format="text"
    )


def run_backtest(series_df: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast from the training period of series that already have a train/holdout split."""
    training_df = filter_by_min_days(series_df.where(~is_holdout()))
    history_df = training_df.withColumns(
        {"actual": col("revenue"), "origin": over_series(F.max("date_id"))}
    )
    return forecast_with_intervals(history_df, horizon_days)
