"""Exploratory data analysis (EDA) job: check sales data quality, profile the sales and export the marts.

Only sales that match the product, store and date dimensions are analyzed. All metrics include outliers.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    when,
)

from tillwise.functions.calendar import month_label
from tillwise.functions.columns import all_not_null, count_nulls, sum_columns
from tillwise.functions.money import safe_divide, integer_sum_or_zero
from tillwise.operators.execution import (
    run_concurrently,
    scratch_scope,
    materialize,
    union_all,
)
from tillwise.operators.joins import fits_broadcast
from tillwise.profitability.discounts import (
    DISCOUNT_QUANTITY_MOMENTS,
    discount_quantity_sums,
)
from tillwise.quality.outliers import find_outliers
from tillwise.sales import marts
from tillwise.sales.totals import (
    daily_totals,
    match_daily_dimensions,
    roll_up,
    with_catalog,
)
from tillwise.sources.schemas import SALES_COLUMNS
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Table, Warehouse

FINDINGS = "eda_findings"
NULL_COUNTS = "eda_null_counts"
OUTLIERS = "eda_outliers"
SUMMARY = "eda_summary"
MARTS = (marts.DAILY_SALES, marts.STORE_SUMMARY, marts.CATEGORY_SUMMARY)

NULL_CHECK_COLUMNS = (
    *SALES_COLUMNS,
    "category",
    "product_name",
    *marts.STORE_ATTRIBUTES,
)
# These columns are constant within each daily totals group, so their nulls can be counted after aggregation.
_DAILY_TOTALS_DIMENSIONS = ("date_id", "store_id", "category", *marts.STORE_ATTRIBUTES)

HEADINGS = {
    "quality": "Data quality",
    "nulls": "Missing values by column",
    "category": "Revenue by category",
    "region": "Revenue by region",
    "month": "Revenue by month",
    "festive": "Revenue outside (0) and in (1) the festive season",
    "weekend": "Mean revenue of a sale on weekdays (0) and weekends (1)",
    "correlation": "Correlation",
}


class QualityError(Exception):
    """Raised when sales data quality is too low to publish the marts."""


@scratch_scope()
def eda_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    max_unmatched_pct: float | None = None,
) -> DataFrame:
    """Check sales data quality, then publish the three marts, the findings and a text summary.

    Outliers are written to ``eda_outliers``. If more than ``max_unmatched_pct`` percent of sales
    have no matching product, store or date, the job fails and the existing marts are left unchanged.
    Returns the findings, one ``value`` per ``section`` and ``item``.
    """
    warehouse = Warehouse(spark, target)
    publish_exploration(open_tables(spark, source), warehouse, max_unmatched_pct)
    return warehouse.read(FINDINGS)


def publish_exploration(
    tables: Tables, warehouse: Warehouse, max_unmatched_pct: float | None = None
) -> DataFrame:
    """Run the EDA job and return the materialized `daily_totals` for downstream steps.

    Additive metrics share a single sales scan; distinct IDs and outliers need separate scans.
    If the catalog is too large to broadcast, the join is materialized to avoid repeating the shuffle.
    """
    spark = warehouse.spark
    joined_df = (
        with_catalog(tables)
        if fits_broadcast(tables.products)
        else materialize(with_catalog(tables))
    )
    matched_sales = match_daily_dimensions(tables, joined_df)
    (daily_df, metrics), distinct_id_count, outlier_count, inventory_row_count = (
        run_concurrently(
            spark,
            [
                lambda: _compute_totals_and_checks(tables, joined_df),
                lambda: matched_sales.select("transaction_id").distinct().count(),
                lambda: warehouse.replace(
                    OUTLIERS, find_outliers(matched_sales)
                ).count(),
                tables.inventory.count,
            ],
        )
    )
    if max_unmatched_pct is not None:
        _validate_match_rate(
            metrics.transactions, tables.sales.count(), max_unmatched_pct
        )
    null_counts = {name: metrics[f"null_{name}"] for name in NULL_CHECK_COLUMNS}
    quality_metrics = {
        "sales_rows": metrics.transactions,
        "inventory_rows": inventory_row_count,
        "null_values": sum(null_counts.values()),
        "duplicate_ids": metrics.transactions - distinct_id_count,
        "outlier_rows": outlier_count,
        "outlier_pct": (
            100 * outlier_count / metrics.transactions if metrics.transactions else None
        ),
        "non_positive_quantity": metrics.non_positive_quantity,
        "non_positive_revenue": metrics.non_positive_revenue,
    }
    matched_totals = match_daily_dimensions(tables, daily_df)
    sections = [
        _build_section(spark, "quality", quality_metrics),
        _build_section(
            spark, "correlation", {"discount_quantity": metrics.correlation}
        ),
        _build_revenue_sections(matched_totals),
    ]
    null_counts_table = pa.table(
        {"column_name": list(null_counts), "null_count": list(null_counts.values())}
    )
    findings, *_ = warehouse.replace_all(
        Table(FINDINGS, union_all(sections)),
        Table(NULL_COUNTS, spark.createDataFrame(null_counts_table).coalesce(1)),
        *marts.build_mart_tables(tables, matched_totals),
    )
    warehouse.replace(
        SUMMARY,
        _format_summary(
            findings.unionByName(_build_section(spark, "nulls", null_counts))
        ),
        file_format="text",
    )
    return daily_df


def _compute_totals_and_checks(
    tables: Tables, sales: DataFrame
) -> tuple[DataFrame, Row]:
    """Aggregate the output of `with_catalog` into daily totals and a single row of additive check results."""
    checks = {
        **{
            f"null_{name}": count_nulls(name)
            for name in NULL_CHECK_COLUMNS
            if name not in _DAILY_TOTALS_DIMENSIONS
        },
        "non_positive_quantity": count_if(col("quantity_sold") <= 0),
        "non_positive_revenue": count_if(col("revenue") <= 0),
        **discount_quantity_sums(),
    }
    daily_df = materialize(daily_totals(sales, **checks))
    dimension_null_counts = {
        f"null_{name}": when(isnull(name), col("transactions"))
        for name in _DAILY_TOTALS_DIMENSIONS
    }
    agg_exprs = (
        integer_sum_or_zero(name).alias(name)
        for name in ("transactions", *checks, *dimension_null_counts)
    )
    metrics_df = (
        match_daily_dimensions(tables, daily_df)
        .withColumns(dimension_null_counts)
        .agg(*agg_exprs)
    )
    return (
        daily_df,
        metrics_df.withColumn(
            "correlation", DISCOUNT_QUANTITY_MOMENTS.correlation()
        ).first(),
    )


def _validate_match_rate(
    matched_count: int, total_count: int, max_unmatched_pct: float
) -> None:
    unmatched_count = total_count - matched_count
    if 100 * unmatched_count > max_unmatched_pct * total_count:
        raise QualityError(
            f"{unmatched_count} of {total_count} sales lack a known product, store or day"
        )


def _build_section(
    spark: SparkSession, section: str, metrics: dict[str, float | None]
) -> DataFrame:
    values = pa.array(metrics.values(), pa.float64())
    findings = pa.table(
        {"section": [section] * len(metrics), "item": list(metrics), "value": values}
    )
    return spark.createDataFrame(findings).coalesce(1)


def _build_revenue_sections(sales: DataFrame) -> DataFrame:
    dimensions = {
        "category": col("category"),
        "region": col("region"),
        "month": month_label("year", "month"),
        "festive": col("is_festive_season").cast("string"),
        "weekend": col("is_weekend").cast("string"),
    }
    is_mean = col("section") == "weekend"
    value = when(is_mean, safe_divide("revenue", "revenue_rows")).otherwise(
        coalesce("revenue", lit(0))
    )
    return (
        roll_up(
            sales,
            "category",
            "region",
            "year",
            "month",
            "is_festive_season",
            "is_weekend",
        )
        .withColumns(dimensions)
        .unpivot(["revenue", "revenue_rows"], list(dimensions), "section", "item")
        .where(all_not_null("item"))
        .groupBy("section", "item")
        .agg(*sum_columns("revenue", "revenue_rows"))
        .select("section", "item", value.alias("value"))
    )


def _format_summary(findings: DataFrame) -> DataFrame:
    """Format the findings as a single partition of text lines under section headings.

    Categories and regions are sorted by descending revenue; all other items are sorted by name.
    """
    headings = pa.table({"section": list(HEADINGS), "heading": list(HEADINGS.values())})
    entries = findings.unionByName(
        findings.sparkSession.createDataFrame(headings), allowMissingColumns=True
    )
    section_order = array_position(lit(list(HEADINGS)), col("section"))
    revenue_order = when(col("section").isin("category", "region"), -col("value"))
    formatted_value = coalesce(
        expr("format_number(value, '#,##0.###')"), lit("undefined")
    )
    line = coalesce("heading", format_string("  %-28s %20s", "item", formatted_value))
    return (
        entries.coalesce(1)
        .sortWithinPartitions(section_order, revenue_order, "item")
        .select(line.alias("value"))
    )
