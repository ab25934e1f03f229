"""Rolling-origin backtest, since a single quarter can overstate or understate a model's accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, explode, lit, sequence

from tillwise.forecasting.accuracy import error_pct, seasonal_naive_forecast
from tillwise.forecasting.model import fit_and_forecast
from tillwise.forecasting.series import (
    HORIZON_DAYS,
    MIN_TRAINING_DAYS,
    get_daily_revenue,
    over_series,
)
from tillwise.functions.money import safe_percent
from tillwise.operators.execution import materialize
from tillwise.sources.tables import Source, open_tables


def rolling_forecast_accuracy(
    spark: SparkSession,
    source: Source,
    folds: int = 4,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Evaluate each category's forecast on its last ``folds`` quarters, training each fold only on earlier days.

    ``origin`` is the last training day. ``baseline_mape`` is the error of the seasonal naive (prior-year)
    forecast on the same days. ``bias_pct`` is the percentage by which the total forecast exceeds actual revenue.
    """
    revenue = get_daily_revenue(open_tables(spark, source))
    series = materialize(revenue.withColumn("year_ago", seasonal_naive_forecast()))
    return (
        fit_and_forecast(
            _build_training_folds(series, folds, horizon_days), horizon_days
        )
        .where(col("date_id") > col("origin"))
        .join(series, ["category", "date_id"])
        .groupBy("category", "origin")
        .agg(
            count(error_pct("expected")).alias("scored_days"),
            avg(error_pct("expected")).alias("mape"),
            avg(error_pct("year_ago")).alias("baseline_mape"),
            safe_percent(
                F.sum("expected") - F.sum("revenue"), F.abs(F.sum("revenue"))
            ).alias("bias_pct"),
        )
    )


def _build_training_folds(
    series: DataFrame, folds: int, horizon_days: int
) -> DataFrame:
    """Build each fold's training set, deduplicating folds that are identical because of a long gap in sales."""
    fold_window = Window.partitionBy("category", "fold")
    return (
        series.withColumn("last_day", over_series(F.max("date_id")))
        .withColumn("fold", explode(sequence(lit(1), lit(folds))))
        .where(col("date_id") <= date_sub("last_day", col("fold") * horizon_days))
        .withColumns(
            {
                "origin": F.max("date_id").over(fold_window),
                "days": count("*").over(fold_window),
            }
        )
        .where(col("days") >= MIN_TRAINING_DAYS)
        .select("category", "origin", "date_id", col("revenue").alias("actual"))
        .distinct()
    )
