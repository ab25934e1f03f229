"""Expose the star schema and the reporting views to Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillwise.inventory.reorder import reorder_alerts_view
from tillwise.profitability.margins import (
    product_profitability_view,
    store_performance_view,
)
from tillwise.sources.schemas import STAR_SCHEMAS
from tillwise.sources.tables import Source, open_tables


def _rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for the exact quotient, truncated to ``scale + 1`` decimals and then rounded half away from zero."""
    scale_factor = 10 ** (scale + 1)
    truncated_sql = f"CAST(({numerator}) * {scale_factor} DIV nullif({denominator}, 0) AS DECIMAL(20, 0))"
    return f"CAST(round({truncated_sql} / {scale_factor}, {scale}) AS DECIMAL(38, {scale}))"


_TOTALS_SQL = """count(*) AS transactions, sum(quantity_sold) AS units, sum(revenue) AS revenue, sum(cost) AS cost,
    sum(discount_pct) AS discount, count(discount_pct) AS discount_rows FROM {database}.fact_sales"""

# Persistent views must be defined in Spark SQL. These queries mirror the DataFrame-based temporary views.
VIEW_STATEMENTS = {
    "vw_store_performance": f"""
        SELECT store_id, store_name, region, store_type, transactions AS total_transactions, units AS total_units_sold,
               CAST(revenue AS DECIMAL(38, 2)) AS total_revenue, CAST(cost AS DECIMAL(38, 2)) AS total_cost,
               CAST(revenue - cost AS DECIMAL(38, 2)) AS gross_profit,
               {_rounded_ratio_sql("(revenue - cost) * 100", "revenue", 2)} AS gross_margin_pct
        FROM (SELECT store_id, {_TOTALS_SQL} GROUP BY store_id) JOIN {{database}}.dim_store USING (store_id)""",
    "vw_product_profitability": f"""
        SELECT product_id, product_name, category, units AS total_units_sold,
               CAST(revenue AS DECIMAL(38, 2)) AS total_revenue, CAST(revenue - cost AS DECIMAL(38, 2)) AS gross_profit,
               {_rounded_ratio_sql("discount", "discount_rows", 3)} AS avg_discount_pct,
               {_rounded_ratio_sql("(revenue - cost) * 100", "revenue", 2)} AS margin_pct
        FROM (SELECT product_id, {_TOTALS_SQL} GROUP BY product_id) JOIN {{database}}.dim_product USING (product_id)""",
    "vw_reorder_alerts": """
        SELECT date_id, store_name, region, product_name, category, stock_on_hand, reorder_level,
               CAST(reorder_level AS BIGINT) - stock_on_hand AS units_short, supplier_name, lead_time_days
        FROM {database}.fact_inventory
        JOIN {database}.dim_supplier USING (supplier_id)
        JOIN {database}.dim_store USING (store_id)
        JOIN {database}.dim_product USING (product_id)
        WHERE stock_on_hand < reorder_level""",
}


def define_views(spark: SparkSession, source: Source) -> None:
    """Register the six tables and three reporting views as temporary views in this session."""
    tables = open_tables(spark, source)
    for name in STAR_SCHEMAS:
        tables[name].createOrReplaceTempView(name)
    for register_view in (
        store_performance_view,
        product_profitability_view,
        reorder_alerts_view,
    ):
        register_view(spark, tables)
