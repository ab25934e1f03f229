"""Impact of discounts on margins and sales volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, sqrt, when

from tillwise.functions.columns import all_not_null, alias_columns, sum_columns
from tillwise.functions.money import (
    to_money,
    money_sum,
    safe_percent,
    safe_divide,
    rounded_mean,
)
from tillwise.functions.statistics import RATE_SCALE, Moments, to_scaled_rate
from tillwise.operators.joins import aggregate_with_dimension
from tillwise.sales.totals import profit, aggregate_sales
from tillwise.sources.tables import Source, open_tables

# Moments of discount (x) and quantity sold (y) per sale.
DISCOUNT_QUANTITY_MOMENTS = Moments("discount_quantity")


def discount_quantity_sums() -> dict[str, Column]:
    """Return the aggregate expressions over sales rows required by `DISCOUNT_QUANTITY_MOMENTS`."""
    return DISCOUNT_QUANTITY_MOMENTS.sums(
        to_scaled_rate("discount_pct"), "quantity_sold"
    )


def discount_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare units and revenue per transaction between discounted and full-price sales."""
    sales = open_tables(spark, source).sales
    return sales.groupBy(_pricing_type().alias("pricing_type")).agg(
        count("*").alias("transactions"),
        rounded_mean("quantity_sold").alias("avg_units_per_transaction"),
        rounded_mean("revenue").alias("avg_revenue_per_transaction"),
    )


def discount_margin_erosion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue lost to discounts and the margin before and after them, by category and pricing type."""
    tables = open_tables(spark, source)
    valid_sales = tables.sales.where(
        all_not_null("quantity_sold", "unit_price", "revenue", "cost")
    )
    totals_df = aggregate_with_dimension(
        valid_sales.withColumn("pricing_type", _pricing_type()),
        tables.products,
        ["category", "pricing_type"],
        transactions=count("*"),
        gross=F.sum(col("quantity_sold") * col("unit_price")),
        net=F.sum("revenue"),
        cost=F.sum("cost"),
    )
    gross = col("gross")
    net = col("net")
    cost = col("cost")
    return totals_df.select(
        "category",
        "pricing_type",
        "transactions",
        to_money(gross).alias("gross_revenue"),
        to_money(net).alias("net_revenue"),
        to_money(gross - net).alias("discount_given"),
        safe_percent(net - cost, net).alias("margin_pct"),
        safe_percent(gross - cost, gross).alias("undiscounted_margin_pct"),
    )


def discount_effect_model(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the effect of discounts on units sold per category, using product fixed effects.

    The pooled correlation is confounded if products that normally sell in bulk are discounted more often.
    ``slope`` is the least-squares effect of a discount of 1.0 with one intercept per product. It is
    derived from per-product sums of squares, so a single pass fits any number of products.
    """
    tables = open_tables(spark, source)
    moments = DISCOUNT_QUANTITY_MOMENTS
    agg_exprs = discount_quantity_sums()
    by_category = (
        tables.sales.where(all_not_null("discount_pct", "quantity_sold"))
        .groupBy("product_id")
        .agg(*alias_columns(**agg_exprs))
        .join(tables.products.where(all_not_null("category")), "product_id")
        .groupBy("category")
        .agg(
            *sum_columns(*agg_exprs),
            count("*").alias("products"),
            F.sum(moments.spread("x")).alias("within_xx"),
            F.sum(moments.co_spread()).alias("within_xy"),
            F.sum(moments.spread("y")).alias("within_yy"),
        )
    )
    slope = safe_divide("within_xy", "within_xx")
    residual_sum_squares = greatest(
        col("within_yy") - slope * col("within_xy"), lit(0.0)
    )
    degrees_of_freedom = moments["n"] - col("products") - 1
    std_error = when(
        degrees_of_freedom > 0,
        sqrt(safe_divide(residual_sum_squares, degrees_of_freedom * col("within_xx"))),
    )
    return by_category.select(
        "category",
        moments["n"].alias("sales_rows"),
        "products",
        moments.correlation().alias("correlation"),
        (slope * RATE_SCALE).alias("slope"),
        (std_error * RATE_SCALE).alias("slope_std_error"),
    )


def discount_depth_response(
    spark: SparkSession, source: Source, step_pct: int = 5
) -> DataFrame:
    """Compare units and profit with a full-price baseline, by category and discount bucket of width ``step_pct``.

    The baseline for each discounted sale is the average full-price sale of the same product. A
    ``units_index`` of 100 means no uplift, and ``full_price_profit`` is the baseline profit for the same number
    of transactions. Excludes product returns, incomplete sales records and products never sold at full price.
    """
    tables = open_tables(spark, source)
    discount_bucket = col("discount_up_to_pct")
    transactions = col("transactions")

    def compute_baseline(measure: Column) -> Column:
        full_price_avg = when(discount_bucket == 0, safe_divide(measure, transactions))
        return (
            F.max(full_price_avg).over(Window.partitionBy("product_id")) * transactions
        )

    sales = tables.sales.where(
        (col("quantity_sold") > 0)
        & (col("discount_pct") >= 0)
        & all_not_null("revenue", "cost")
    )
    bucket_index = ceil(to_scaled_rate("discount_pct") * 100 / (RATE_SCALE * step_pct))
    bucketed_sales = sales.withColumn(
        "discount_up_to_pct", (bucket_index * step_pct).cast("int")
    )
    return (
        aggregate_sales(bucketed_sales, "product_id", "discount_up_to_pct")
        .withColumns(
            {
                "usual_units": compute_baseline(col("units")),
                "usual_profit": compute_baseline(profit()),
            }
        )
        .where((discount_bucket > 0) & all_not_null("usual_units"))
        .join(tables.products.where(all_not_null("category")), "product_id")
        .groupBy("category", "discount_up_to_pct")
        .agg(
            F.sum(transactions).alias("transactions"),
            safe_percent(F.sum("units"), F.sum("usual_units")).alias("units_index"),
            money_sum(profit()).alias("gross_profit"),
            F.sum("usual_profit").alias("full_price_profit"),
        )
    )


def _pricing_type() -> Column:
    return when(col("discount_pct") > 0, "Discounted").otherwise("Full Price")
