"""Quarterly executive summary and its supporting tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, min_by, struct

from tillwise.functions.columns import all_not_null
from tillwise.functions.stock import SAFETY_STOCK_RATE
from tillwise.inventory.reorder import REORDER_NOW, reorder_calculator
from tillwise.profitability.quarter import (
    QUARTER,
    QUARTER_EXTRACT,
    YEAR,
    build_category_table,
    build_quarter_extract,
    build_regional_table,
)
from tillwise.sales.totals import roll_up
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Table, Warehouse

REGIONAL_SUMMARY = "regional_summary"
CATEGORY_PROFITABILITY = "category_profitability"
REORDER_CALCULATOR = "reorder_calculator"
EXECUTIVE_SUMMARY = "executive_summary"


def executive_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    year: int = YEAR,
    quarter: int = QUARTER,
    safety_rate: float = SAFETY_STOCK_RATE,
) -> DataFrame:
    """Publish the quarterly extract, regional and category tables, reorder calculator and KPI summary.

    Downstream tables are computed from the persisted upstream tables to keep them consistent. Returns
    a single row of KPIs; ``items_to_reorder`` reflects current inventory regardless of the quarter.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    extract_df, reorder_df = warehouse.replace_all(
        Table(QUARTER_EXTRACT, build_quarter_extract(tables, year, quarter)),
        Table(REORDER_CALCULATOR, reorder_calculator(spark, tables, safety_rate)),
    )
    by_region, by_category = warehouse.replace_all(
        Table(REGIONAL_SUMMARY, build_regional_table(roll_up(extract_df, "region"))),
        Table(
            CATEGORY_PROFITABILITY,
            build_category_table(roll_up(extract_df, "category")),
        ),
    )
    return warehouse.replace(
        EXECUTIVE_SUMMARY, _build_executive_summary(by_region, by_category, reorder_df)
    )


def _build_executive_summary(
    by_region: DataFrame, by_category: DataFrame, reorder_df: DataFrame
) -> DataFrame:
    is_total = col("is_total")
    return by_region.where(is_total).select(
        "total_revenue",
        "gross_profit",
        "margin",
        "total_units",
        col("transactions").alias("total_transactions"),
        _top_by_revenue(by_region.where(~is_total), "region").alias("top_region"),
        _top_by_revenue(by_category, "category").alias("top_category"),
        reorder_df.select(count_if(col("action") == REORDER_NOW))
        .scalar()
        .alias("items_to_reorder"),
    )


def _top_by_revenue(summary_df: DataFrame, column: str) -> Column:
    """Return the non-null ``column`` value with the highest revenue, breaking ties by ascending value."""
    return (
        summary_df.where(all_not_null(column))
        .select(min_by(column, struct(-col("total_revenue"), column)))
        .scalar()
    )
