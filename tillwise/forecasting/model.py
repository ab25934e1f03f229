"""Fit the demand model to any number of time series in parallel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, percentile, unix_date

from tillwise.forecasting.regression import fit_seasonal_curve
from tillwise.forecasting.series import over_series
from tillwise.functions.money import safe_divide

# Target fraction of days that fall within the prediction interval.
INTERVAL_COVERAGE = 0.8


def fit_and_forecast(history: DataFrame, horizon_days: int) -> DataFrame:
    """Fit each category's series and append a forecast for the ``horizon_days`` days after its ``origin``.

    ``history`` has the columns ``category``, ``origin``, ``date_id`` and ``actual``; a category may
    have several series, one per origin. The result adds an ``expected`` column, and ``actual`` is null
    on the forecast rows.
    """

    def fit_series(key: tuple, series: pa.Table) -> pa.Table:
        category, origin = key
        series = series.sort_by("day")
        days = series["day"].to_numpy()
        actual = series["actual"].to_numpy()
        all_days = np.concatenate(
            [days, origin.value + np.arange(1, horizon_days + 1, dtype=days.dtype)]
        )
        return pa.table(
            {
                "category": pa.repeat(category, len(all_days)),
                "origin": pa.repeat(origin, len(all_days)),
                "date_id": pa.array(all_days, pa.date32()),
                "expected": fit_seasonal_curve(days, actual, all_days),
                "actual": pa.concat_arrays(
                    [pa.array(actual), pa.nulls(horizon_days, pa.float64())]
                ),
            }
        )

    return (
        history.select(
            "category",
            "origin",
            unix_date("date_id").alias("day"),
            col("actual").cast("double"),
        )
        .groupBy("category", "origin")
        .applyInArrow(
            fit_series,
            "category string, origin date, date_id date, expected double, actual double",
        )
    )


def forecast_with_intervals(history: DataFrame, horizon_days: int) -> DataFrame:
    """Run `fit_and_forecast` and add a central prediction interval based on each series' in-sample errors."""
    tail_prob = (1 - INTERVAL_COVERAGE) / 2
    expected, one = col("expected"), lit(1.0)
    ratio_bounds = over_series(
        percentile(safe_divide("actual", expected), [tail_prob, 1 - tail_prob])
    )
    return fit_and_forecast(history, horizon_days).select(
        "date_id",
        "category",
        expected.alias("forecast_revenue"),
        (expected * least(ratio_bounds[0], one)).alias("forecast_lower"),
        (expected * greatest(ratio_bounds[1], one)).alias("forecast_upper"),
    )
