"""Build and publish the tables for the six dashboard pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.forecasting.backtest import compare_forecast_to_actuals
from tillwise.forecasting.series import build_revenue_series
from tillwise.inventory import dead_stock_value, inventory_health
from tillwise.inventory.positions import latest_counts
from tillwise.inventory.reorder import reorder_alerts
from tillwise.operators.execution import run_concurrently, scratch_scope, materialize
from tillwise.profitability import discount_impact, price_variance
from tillwise.profitability.margins import build_scorecard_table, build_store_type_table
from tillwise.profitability.quarter import build_category_table
from tillwise.sales.marts import CATEGORIES, build_category_dimension
from tillwise.sales.periods import build_festive_table, build_weekend_table
from tillwise.sales.rankings import build_kpi_table
from tillwise.sales.totals import (
    match_daily_dimensions,
    roll_up,
    materialize_daily_totals,
)
from tillwise.sales.trends import build_growth_table, build_seasonality_table
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Table, Warehouse


@scratch_scope()
def dashboard_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish all dashboard tables together. No table is replaced until all are materialized.

    Returns each table's ``page``, ``table_name`` and ``row_count``.
    """
    pages = _build_pages(spark, open_tables(spark, source))
    warehouse = Warehouse(spark, target)
    page_by_table = {
        table: page for page, page_tables in pages.items() for table in page_tables
    }
    materialized_dfs = run_concurrently(
        spark,
        [
            partial(materialize, pages[page][table])
            for table, page in page_by_table.items()
        ],
    )
    warehouse.replace_all(*map(Table, page_by_table, materialized_dfs))
    row_counts = warehouse.row_counts(page_by_table)
    return row_counts.select(col("table_name").alias("page"), "*").replace(
        page_by_table, subset="page"
    )


def _build_pages(
    spark: SparkSession, tables: Tables
) -> dict[str, dict[str, DataFrame]]:
    """Return the dashboard DataFrames, keyed by page and table name.

    Tables that need only the date, store and category grain share a single sales scan. Alerts and dead
    stock use the latest inventory counts; their history is summarized in ``inventory_health``.
    """
    daily_df, current_stock = run_concurrently(
        spark,
        [
            lambda: materialize_daily_totals(tables),
            lambda: materialize(latest_counts(tables.inventory)),
        ],
    )
    current_tables = tables.replacing(fact_inventory=current_stock)
    by_day = roll_up(daily_df, "date_id").join(tables.calendar, "date_id")
    by_store = roll_up(daily_df, "store_id").join(tables.stores, "store_id")
    catalog_sales = daily_df.where("in_catalog")
    by_month_category = roll_up(
        catalog_sales.join(tables.calendar, "date_id"),
        "month",
        "month_name",
        "category",
    )
    return {
        "summary": {
            "dashboard_kpi_rollup": build_kpi_table(
                match_daily_dimensions(tables, daily_df)
            ),
        },
        "sales": {
            "month_over_month_growth": build_growth_table(by_day),
            "weekend_performance": build_weekend_table(by_day),
            "festive_season_lift": build_festive_table(by_day),
            "seasonal_demand": build_seasonality_table(by_month_category),
        },
        "inventory_health": {
            "current_reorder_alerts": reorder_alerts(current_tables),
            "inventory_health": inventory_health(spark, tables),
            "current_dead_stock": dead_stock_value(spark, current_tables),
        },
        "forecast": {
            "forecast_vs_actual": compare_forecast_to_actuals(
                build_revenue_series(daily_df)
            ),
            CATEGORIES: build_category_dimension(tables.products),
        },
        "store_comparison": {
            "store_scorecard": build_scorecard_table(by_store, tables.inventory),
            "store_type_profitability": build_store_type_table(by_store),
        },
        "profitability_and_pricing": {
            "category_margins": build_category_table(
                roll_up(catalog_sales, "category")
            ),
            "discount_impact": discount_impact(spark, tables),
            "price_variance": price_variance(spark, tables),
        },
    }
