"""Demand forecasts per category, store and product, and their backtests."""

from tillwise.forecasting.accuracy import forecast_baseline_accuracy
from tillwise.forecasting.backtest import (
    category_forecast,
    forecast_accuracy,
    forecast_vs_actual,
)
from tillwise.forecasting.factors import seasonal_factor_fit
from tillwise.forecasting.hierarchy import (
    product_demand_forecast,
    store_category_forecast,
)
from tillwise.forecasting.planning import (
    forecast_next_quarter,
    quarterly_inventory_plan,
)
from tillwise.forecasting.rolling import rolling_forecast_accuracy
from tillwise.forecasting.series import category_daily_series

__all__ = [
    "category_daily_series",
    "category_forecast",
    "forecast_accuracy",
    "forecast_baseline_accuracy",
    "forecast_next_quarter",
    "forecast_vs_actual",
    "product_demand_forecast",
    "quarterly_inventory_plan",
    "rolling_forecast_accuracy",
    "seasonal_factor_fit",
    "store_category_forecast",
]
