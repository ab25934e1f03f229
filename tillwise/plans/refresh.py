"""Scheduled full refresh of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.forecasting.backtest import FORECAST_OUTPUT, publish_backtest
from tillwise.forecasting.series import build_revenue_series
from tillwise.operators.execution import scratch_scope
from tillwise.plans.exploration import MARTS, publish_exploration
from tillwise.plans.run_log import Run, run_history
from tillwise.plans.views import define_views
from tillwise.sources.schemas import STAR_SCHEMAS
from tillwise.sources.tables import (
    Source,
    load_star_tables,
    open_tables,
    open_warehouse_tables,
)
from tillwise.sources.warehouse import Warehouse

REFRESH = "refresh_warehouse"
STEPS = {"load": tuple(STAR_SCHEMAS), "eda": MARTS, "forecast": (FORECAST_OUTPUT,)}


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    max_unmatched_pct: float | None = None,
) -> DataFrame:
    """Reload the star schema, redefine the views, and rebuild the marts, the findings and the forecast.

    Each step's start and end are recorded in ``run_log``. Errors are logged and re-raised,
    so later steps do not run. The job is idempotent apart from appending to the log.
    If ``max_unmatched_pct`` is set and the percentage of sales with no matching product, store or
    date exceeds it, the job fails and the marts are left unchanged.
    Returns the main tables written, with their step and row count.
    """
    run = Run(REFRESH, Warehouse(spark, target))
    run_refresh(run, source, max_unmatched_pct)
    return run.tables_written().select("table_name", "step", "row_count", "status")


def refresh_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the step statuses of each refresh from the run log. Killed steps are reported as ``unfinished``."""
    return run_history(Warehouse(spark, source), REFRESH, STEPS)


@scratch_scope()
def run_refresh(
    run: Run, source: Source, max_unmatched_pct: float | None = None
) -> None:
    """Run the load, EDA and forecast steps of `refresh_warehouse`."""
    warehouse = run.warehouse
    with run.step("load", STEPS["load"]):
        load_star_tables(open_tables(warehouse.spark, source), warehouse)
        warehouse_tables = open_warehouse_tables(warehouse)
        define_views(warehouse.spark, warehouse_tables)
    with run.step("eda", STEPS["eda"]):
        daily_totals = publish_exploration(
            warehouse_tables, warehouse, max_unmatched_pct
        )
    with run.step("forecast", STEPS["forecast"]):
        publish_backtest(build_revenue_series(daily_totals), warehouse)
