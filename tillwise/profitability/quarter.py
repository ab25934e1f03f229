"""Quarterly report tables.

Only sales that match the product, store and date dimensions are included. Null amounts are treated as 0.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillwise.functions.money import (
    compare_ratio,
    decimal_literal,
    to_money,
    money_or_zero,
    money_sum_or_zero,
    safe_divide,
)
from tillwise.operators.execution import union_all
from tillwise.operators.joins import aggregate_with_dimension
from tillwise.profitability.margins import LOW_MARGIN
from tillwise.sales.totals import (
    match_dimensions,
    matched_totals,
    profit_or_zero,
    roll_up,
    aggregate_sales,
    units_or_zero,
)
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse

QUARTER_EXTRACT = "quarter_extract"

YEAR = 2024
QUARTER = 4


def quarter_extract(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    year: int = YEAR,
    quarter: int = QUARTER,
) -> DataFrame:
    """Overwrite ``quarter_extract`` with one quarter's sales by store, category and month."""
    return Warehouse(spark, target).replace(
        QUARTER_EXTRACT,
        build_quarter_extract(open_tables(spark, source), year, quarter),
    )


def regional_summary(
    spark: SparkSession,
    source: Source,
    year: int = YEAR,
    quarter: int = QUARTER,
    low_margin: float = LOW_MARGIN,
) -> DataFrame:
    """Summarise a quarter by region, flag low-margin regions and add a grand total row."""
    tables = open_tables(spark, source)
    return build_regional_table(
        matched_totals(tables, _quarter_sales(tables, year, quarter), "region"),
        low_margin,
    )


def category_profitability(
    spark: SparkSession, source: Source, year: int = YEAR, quarter: int = QUARTER
) -> DataFrame:
    """Report a quarter's profit, margin and revenue per unit for each category."""
    tables = open_tables(spark, source)
    return build_category_table(
        matched_totals(tables, _quarter_sales(tables, year, quarter), "category")
    )


def totals_reconciliation(
    spark: SparkSession,
    source: Source,
    year: int = YEAR,
    quarter: int = QUARTER,
    tolerance: float = 1.0,
) -> DataFrame:
    """Reconcile reported revenue per region and category against totals computed directly from the sales table.

    The direct totals filter on the sale date and join only the dimension they need. A difference
    is revenue dropped from the report because of an unmatched product, store or date key.
    """
    tables = open_tables(spark, source)
    last_month = 3 * quarter
    sales = tables.sales_between(
        date(year, last_month - 2, 1),
        date(year, last_month, monthrange(year, last_month)[1]),
    )
    report_totals = matched_totals(
        tables, _quarter_sales(tables, year, quarter), "region", "category"
    )

    def unpivot_totals(label: str, totals: DataFrame, *dimensions: str) -> DataFrame:
        return totals.unpivot(
            "revenue", list(dimensions), "dimension", "member"
        ).withColumn("route", lit(label))

    def sum_revenue(label: str) -> Column:
        return money_sum_or_zero(when(col("route") == label, col("revenue")))

    unpivoted_totals = [
        unpivot_totals(
            "direct",
            aggregate_with_dimension(
                sales, tables.stores, ["region"], revenue=F.sum("revenue")
            ),
            "region",
        ),
        unpivot_totals(
            "direct",
            aggregate_with_dimension(
                sales, tables.products, ["category"], revenue=F.sum("revenue")
            ),
            "category",
        ),
        unpivot_totals("report", report_totals, "region", "category"),
    ]
    return (
        union_all(unpivoted_totals)
        .groupBy("dimension", "member")
        .agg(
            sum_revenue("direct").alias("direct_revenue"),
            sum_revenue("report").alias("report_revenue"),
        )
        .withColumn(
            "difference", to_money(col("direct_revenue") - col("report_revenue"))
        )
        .withColumn("matches", F.abs("difference") < decimal_literal(tolerance))
    )


def build_quarter_extract(tables: Tables, year: int, quarter: int) -> DataFrame:
    """Aggregate a quarter's sales by store attributes, category and month."""
    grain = ("store_name", "region", "store_type", "category", "month_name", "month")
    return aggregate_sales(
        match_dimensions(tables, _quarter_sales(tables, year, quarter), "category"),
        *grain,
    ).select(
        *grain,
        money_or_zero("revenue").alias("revenue"),
        money_or_zero("cost").alias("cost"),
        units_or_zero().alias("units"),
        "transactions",
    )


def build_regional_table(
    region_totals: DataFrame, low_margin: float = LOW_MARGIN
) -> DataFrame:
    """Build the regional summary from per-region totals. The grand total row is included even with no sales."""
    regions = region_totals.withColumn("is_total", lit(False))
    grand_total = roll_up(region_totals).withColumns(
        {"region": lit("TOTAL"), "is_total": lit(True)}
    )
    is_low_margin = coalesce(
        compare_ratio(profit_or_zero(), "revenue", low_margin) < 0, lit(low_margin > 0)
    )
    return regions.unionByName(grand_total).select(
        "is_total",
        "region",
        *_profit_columns(),
        units_or_zero().alias("total_units"),
        coalesce("transactions", lit(0)).alias("transactions"),
        when(~col("is_total"), is_low_margin).alias("low_margin"),
    )


def build_category_table(category_totals: DataFrame) -> DataFrame:
    """Build the category profitability table from per-category totals."""
    return category_totals.select(
        "category",
        *_profit_columns(),
        units_or_zero().alias("units_sold"),
        coalesce(safe_divide("revenue", "units"), lit(0.0)).alias(
            "avg_revenue_per_unit"
        ),
    )


def _profit_columns() -> list[Column]:
    gross_profit = profit_or_zero()
    return [
        money_or_zero("revenue").alias("total_revenue"),
        money_or_zero("cost").alias("total_cost"),
        gross_profit.alias("gross_profit"),
        coalesce(safe_divide(gross_profit, "revenue"), lit(0.0)).alias("margin"),
    ]


def _quarter_sales(tables: Tables, year: int, quarter: int) -> DataFrame:
    """Return the sales for a quarter, as defined by the date dimension."""
    in_quarter = (col("year") == year) & (col("quarter") == quarter)
    return tables.sales_spanning(in_quarter).join(
        tables.calendar.where(in_quarter), "date_id", "semi"
    )
