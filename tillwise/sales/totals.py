"""Additive sales measures, from which most reports are derived.

Every report requests the same measures, and Spark prunes the unused ones. A job that builds
several reports can therefore compute one aggregate table and roll it up in different ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from tillwise.functions.columns import alias_columns, sum_columns
from tillwise.functions.money import to_money, money_or_zero
from tillwise.operators.execution import materialize
from tillwise.operators.joins import (
    join_dimension,
    lookup_join,
    aggregate_with_dimension,
)
from tillwise.sources.tables import Tables

# A sum is null if it has no non-null inputs. The row counts are the denominators for averages.
MEASURES = {
    "revenue": "sum(revenue)",
    "cost": "sum(cost)",
    "units": "sum(quantity_sold)",
    "discount": "sum(discount_pct)",
    "transactions": "count(*)",
    "revenue_rows": "count(revenue)",
    "discount_rows": "count(discount_pct)",
}


def measure_aggregates() -> dict[str, Column]:
    """Return the aggregate expression for each sales measure, keyed by name."""
    return {name: expr(aggregate) for name, aggregate in MEASURES.items()}


def aggregate_sales(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Group sales by the given columns and compute all measures."""
    return sales.groupBy(*group_cols).agg(*alias_columns(**measure_aggregates()))


def roll_up(totals_df: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return totals_df.groupBy(*group_cols).agg(
        *sum_columns(*(name for name in MEASURES if name in totals_df.columns))
    )


def totals_per_day(tables: Tables) -> DataFrame:
    """Aggregate sales by date and inner join the date dimension."""
    return aggregate_sales(tables.sales, "date_id").join(tables.calendar, "date_id")


def totals_per_store(tables: Tables) -> DataFrame:
    """Aggregate sales by store and inner join the store dimension."""
    return aggregate_sales(tables.sales, "store_id").join(tables.stores, "store_id")


def with_catalog(tables: Tables) -> DataFrame:
    """Left join sales to products, adding ``category`` and ``in_catalog`` (true if matched, otherwise null).

    ``product_name`` is reduced to a presence flag to keep the rows narrow.
    """
    products = tables.products.select(
        "product_id",
        "category",
        lit(True).alias("in_catalog"),
        when(isnotnull("product_name"), True).alias("product_name"),
    )
    return lookup_join(tables.sales, products, "product_id", "left")


def daily_totals(sales: DataFrame, **extra_measures: Column) -> DataFrame:
    """Aggregate `with_catalog` output by date, store and category. The result size is independent of sales volume."""
    return sales.groupBy("date_id", "store_id", "category", "in_catalog").agg(
        *alias_columns(**measure_aggregates(), **extra_measures)
    )


def materialize_daily_totals(tables: Tables) -> DataFrame:
    """Materialize `daily_totals` for all sales so that a job can reuse them across reports."""
    return materialize(daily_totals(with_catalog(tables)))


def match_dimensions(
    tables: Tables, sales: DataFrame, *product_attributes: str
) -> DataFrame:
    """Inner join sales to the product, store and date dimensions, adding only the requested product attributes."""
    return with_store_and_day(
        tables, join_dimension(sales, tables.products, *product_attributes)
    )


def match_daily_dimensions(tables: Tables, df: DataFrame) -> DataFrame:
    """Apply the equivalent of `match_dimensions` to the output of `daily_totals` or `with_catalog`."""
    return with_store_and_day(tables, df.where("in_catalog"))


def matched_totals(tables: Tables, sales: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate sales that match all dimensions. The group count must be bounded by the store and date dimensions."""
    return aggregate_with_dimension(
        with_store_and_day(tables, sales),
        tables.products,
        group_cols,
        **measure_aggregates(),
    )


def with_store_and_day(tables: Tables, df: DataFrame) -> DataFrame:
    """Inner join sales or totals to the store and date dimensions."""
    return df.join(tables.stores, "store_id").join(tables.calendar, "date_id")


def profit() -> Column:
    """Return total revenue minus total cost, or null if either is null."""
    return to_money(col("revenue") - col("cost"))


def profit_or_zero() -> Column:
    """Return total revenue minus total cost, treating a null total as 0."""
    return to_money(money_or_zero("revenue") - money_or_zero("cost"))


def units_or_zero() -> Column:
    """Return total units, or 0 if null."""
    return coalesce("units", lit(0))
