"""Revenue outlier detection using interquartile range (IQR) fences.

Outliers are flagged and reported but never dropped, because most are valid sales of expensive products.
All metrics cover only sales that have non-null revenue and match the product, store and date dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx, when

from tillwise.functions.columns import ColumnOrName, to_column, all_not_null
from tillwise.functions.money import (
    decimal_literal,
    money_sum_or_zero,
    integer_sum_or_zero,
)
from tillwise.operators.execution import materialize
from tillwise.operators.joins import broadcast_if_small, null_safe_join
from tillwise.operators.ordered import histogram, quantiles
from tillwise.operators.scopes import SCOPE, is_overall, expand_scopes
from tillwise.sales.totals import match_dimensions
from tillwise.sources.tables import Source, Tables, open_tables

# The fences are this many IQRs below Q1 and above Q3.
IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "q3": 0.75}

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 5_000


def revenue_outliers(
    spark: SparkSession, source: Source, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return sales with revenue outside the exact global IQR fences, for manual review."""
    tables = open_tables(spark, source)
    return find_outliers(match_dimensions(tables, tables.sales, "category"), factor)


def find_outliers(sales: DataFrame, factor: float = IQR_MULTIPLIER) -> DataFrame:
    """Compute `revenue_outliers` for sales that already have a ``category`` column.

    The fences are collected to the driver and passed to the second scan as literals.
    """
    fences = exact_fences(
        histogram(sales.where(all_not_null("revenue")), [], "revenue"), [], factor
    ).first()
    lower = lit(fences.lower_bound)
    upper = lit(fences.upper_bound)
    return sales.where(is_outlier(lower, upper)).select(
        "transaction_id",
        "date_id",
        "store_id",
        "product_id",
        "category",
        "revenue",
        when(col("revenue") < lower, "low").otherwise("high").alias("side"),
        lower.cast("double").alias("lower_bound"),
        upper.cast("double").alias("upper_bound"),
    )


def outliers_by_category(
    spark: SparkSession, source: Source, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Count each category's outliers against both the global and the per-category fences."""
    frequencies = materialize(revenue_histogram(open_tables(spark, source), "category"))
    fences = materialize(exact_fences(expand_scopes(frequencies), SCOPE, factor))
    frequency = col("frequency")
    return (
        _flag_outliers(frequencies.where(all_not_null("category")), fences)
        .groupBy("category")
        .agg(
            F.sum(frequency).alias("sales_rows"),
            integer_sum_or_zero(when(col("outside_overall"), frequency)).alias(
                "global_outliers"
            ),
            money_sum_or_zero(
                when(col("outside_overall"), frequency * col("revenue"))
            ).alias("global_outlier_revenue"),
            F.max("lower_bound").cast("double").alias("lower_bound"),
            F.max("upper_bound").cast("double").alias("upper_bound"),
            integer_sum_or_zero(when(col("outside_category"), frequency)).alias(
                "category_outliers"
            ),
        )
    )


def approx_revenue_fences(
    spark: SparkSession, source: Source, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Estimate global and per-category quartiles and fences, using sketches to avoid shuffling the sales rows.

    Row counts, and outlier counts against the estimated fences, are exact.
    """
    tables = open_tables(spark, source)
    sales = match_dimensions(
        tables, tables.sales.where(all_not_null("revenue")), "category"
    )
    sales = sales.select("category", col("revenue").cast("double"))
    estimates = percentile_approx(
        "revenue", list(QUARTILES.values()), QUARTILE_ACCURACY
    )
    quartiles = (
        expand_scopes(sales)
        .groupBy(*SCOPE)
        .agg(
            count("*").alias("sales_rows"),
            estimates[0].alias("q1"),
            estimates[1].alias("q3"),
        )
    )
    fences = materialize(_with_fences(quartiles, factor))
    by_category = (
        _flag_outliers(sales, fences)
        .groupBy("category")
        .agg(
            count_if("outside_overall").alias("overall"),
            count_if("outside_category").alias("own"),
        )
    )
    outlier_counts = (
        expand_scopes(by_category)
        .groupBy(*SCOPE)
        .agg(
            F.sum(when(is_overall(), col("overall")).otherwise(col("own"))).alias(
                "outlier_rows"
            )
        )
    )
    return null_safe_join(fences, outlier_counts, SCOPE)


def revenue_histogram(tables: Tables, *product_attributes: str) -> DataFrame:
    """Count sales per distinct revenue value. The result has far fewer rows than the sales table."""
    sales = match_dimensions(
        tables, tables.sales.where(all_not_null("revenue")), *product_attributes
    )
    return histogram(sales, product_attributes, "revenue")


def exact_fences(
    frequencies: DataFrame, group_cols: Sequence[str], factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute the exact ``lower_bound`` and ``upper_bound`` for each group in a revenue histogram."""
    return _with_fences(
        quantiles(frequencies, group_cols, "revenue", QUARTILES), factor
    )


def is_outlier(lower: ColumnOrName, upper: ColumnOrName) -> Column:
    """Check whether revenue is outside the fences. A value equal to a fence is not an outlier."""
    return (col("revenue") < to_column(lower)) | (col("revenue") > to_column(upper))


def _with_fences(quartiles: DataFrame, factor: float) -> DataFrame:
    scaled_iqr = (col("q3") - col("q1")) * decimal_literal(factor)
    return quartiles.withColumns(
        {"lower_bound": col("q1") - scaled_iqr, "upper_bound": col("q3") + scaled_iqr}
    )


def _flag_outliers(df: DataFrame, fences: DataFrame) -> DataFrame:
    """Join the per-category fences and add the ``outside_overall`` and ``outside_category`` flags."""
    global_fences = (
        fences.where(is_overall()).select(bound).scalar()
        for bound in ("lower_bound", "upper_bound")
    )
    category_fences = fences.where(~is_overall()).select(
        "category", "lower_bound", "upper_bound"
    )
    return df.join(broadcast_if_small(category_fences), "category", "left").withColumns(
        {
            "outside_overall": is_outlier(*global_fences),
            "outside_category": is_outlier("lower_bound", "upper_bound"),
        }
    )
