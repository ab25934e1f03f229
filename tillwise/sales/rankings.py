"""Product and store rankings by revenue.

Reports that read only the sales table include ids with no matching dimension row and treat null as a separate id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    ntile,
    rank,
    when,
)

from tillwise.functions.calendar import month_label
from tillwise.functions.columns import all_not_null, optional_filter
from tillwise.functions.money import (
    compare_ratio,
    to_money,
    money_or_zero,
    money_sum,
    safe_percent,
    rounded_ratio,
)
from tillwise.operators.execution import materialize
from tillwise.operators.joins import pair_group_members
from tillwise.operators.ordered import rank_within_groups, running_totals, ntile_bucket
from tillwise.sales.totals import (
    matched_totals,
    profit_or_zero,
    roll_up,
    aggregate_sales,
    units_or_zero,
)
from tillwise.sources.tables import Source, open_tables

_KPI_GRAIN = ("year", "month", "store_id", "region", "category")


def product_rank_in_store(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by revenue within each store, returning both rank and dense rank."""
    revenue_df = _revenue_by(open_tables(spark, source).sales, "store_id", "product_id")
    return rank_within_groups(revenue_df, ["store_id"], "total_revenue").select(
        *revenue_df.columns,
        col("rank").cast("int").alias("revenue_rank"),
        col("dense_rank").cast("int").alias("dense_revenue_rank"),
    )


def abc_classification(
    spark: SparkSession, source: Source, a_pct: float = 70.0, b_pct: float = 90.0
) -> DataFrame:
    """Classify products by cumulative revenue share: A up to ``a_pct``, B up to ``b_pct``, and C for the rest.

    Classification uses the unrounded share. Products with equal revenue get the same class.
    """
    revenue_df = _revenue_by(open_tables(spark, source).sales, "product_id")
    pct_numerator = col("running_sum") * 100
    return rank_within_groups(revenue_df, [], "total_revenue").select(
        *revenue_df.columns,
        rounded_ratio(pct_numerator, "group_sum").alias("cumulative_pct"),
        when(compare_ratio(pct_numerator, "group_sum", a_pct) <= 0, "A")
        .when(compare_ratio(pct_numerator, "group_sum", b_pct) <= 0, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def store_revenue_quartiles(
    spark: SparkSession, source: Source, groups: int = 4
) -> DataFrame:
    """Split stores into equal-sized buckets by revenue, with the highest revenue in bucket 1."""
    revenue_df = _revenue_by(open_tables(spark, source).sales, "store_id")
    rank_window = Window.orderBy(
        desc_nulls_last("total_revenue"), asc_nulls_last("store_id")
    )
    return revenue_df.withColumn(
        "performance_quartile", ntile(groups).over(rank_window)
    )


def product_revenue_quartiles(
    spark: SparkSession, source: Source, groups: int = 4
) -> DataFrame:
    """Split products into equal-sized buckets by revenue, with the highest revenue in bucket 1.

    Ties are broken by ascending product id. Positions within a tie are computed per id range,
    so even a very large tie is not sorted in a single task.
    """
    revenue_df = materialize(
        _revenue_by(open_tables(spark, source).sales, "product_id")
    )
    tiebreaker = revenue_df.select(F.min("product_id")).scalar() - col(
        "product_id"
    ).cast("decimal(20,0)")
    ranked_df = rank_within_groups(revenue_df, [], "total_revenue").withColumns(
        {"earliness": tiebreaker, "one": lit(1)}
    )
    bucket = ntile_bucket(
        col("rank") + col("running_one") - 2, col("group_size"), groups
    )
    return running_totals(ranked_df, ["rank"], "earliness", ["one"]).select(
        *revenue_df.columns, bucket.alias("performance_quartile")
    )


def top_products_by_category_region(
    spark: SparkSession, source: Source, places: int = 5
) -> DataFrame:
    """Return the top product names by revenue for each category and region, including ties at the cutoff.

    Spark applies the rank limit in every task before the shuffle, so no task sorts a whole category.
    """
    tables = open_tables(spark, source)
    by_product = aggregate_sales(
        tables.sales.join(tables.stores, "store_id"), "product_id", "region"
    )
    by_name = roll_up(
        by_product.join(tables.products, "product_id"),
        "category",
        "region",
        "product_name",
    )
    rank_window = Window.partitionBy("category", "region").orderBy(
        desc_nulls_last("revenue")
    )
    top_products = by_name.withColumn("rnk", rank().over(rank_window)).where(
        col("rnk") <= places
    )
    return top_products.select(
        "category",
        "region",
        "product_name",
        to_money("revenue").alias("revenue"),
        "rnk",
    )


def store_pair_revenue(
    spark: SparkSession, source: Source, product_id: int | None = None
) -> DataFrame:
    """Compare each product's revenue across every pair of stores that sell it, to spot local underperformance.

    Sales are pre-aggregated by store, so a product's row count depends on its store count, not its sales volume.
    Pass ``product_id`` to filter to a single product.
    """
    sales = open_tables(spark, source).sales.where(
        all_not_null("product_id", "store_id")
        & optional_filter("product_id", product_id)
    )
    pairs = pair_group_members(
        _revenue_by(sales, "product_id", "store_id"), "product_id", "store_id"
    )
    return pairs.select(
        "product_id",
        col("a.store_id").alias("store_a"),
        col("b.store_id").alias("store_b"),
        col("a.total_revenue").alias("revenue_a"),
        col("b.total_revenue").alias("revenue_b"),
        to_money(col("a.total_revenue") - col("b.total_revenue")).alias("revenue_diff"),
    )


def dashboard_kpi_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return KPIs for the whole chain and by month, region, category and store, with revenue share and rank.

    Sales are scanned once. Every level is rolled up from the same aggregates, so each sums to the grand total.
    """
    tables = open_tables(spark, source)
    return build_kpi_table(matched_totals(tables, tables.sales, *_KPI_GRAIN))


def build_kpi_table(totals_df: DataFrame) -> DataFrame:
    """Build the KPI rollup from totals at month, store and category grain or finer."""
    base_totals = roll_up(totals_df, *_KPI_GRAIN)
    members = {
        "total": lit("all"),
        "month": month_label("year", "month"),
        "region": col("region"),
        "category": col("category"),
        "store": col("store_id").cast("string"),
    }
    by_level = base_totals.withColumns(members).unpivot(
        ["revenue", "cost", "units", "transactions"], list(members), "level", "member"
    )
    level_window = Window.partitionBy("level")
    revenue = money_or_zero("revenue")
    return roll_up(by_level, "level", "member").select(
        "level",
        "member",
        revenue.alias("total_revenue"),
        profit_or_zero().alias("gross_profit"),
        units_or_zero().alias("total_units"),
        "transactions",
        safe_percent(revenue, F.sum(revenue).over(level_window)).alias(
            "revenue_share_pct"
        ),
        rank().over(level_window.orderBy(revenue.desc())).alias("revenue_rank"),
    )


def _revenue_by(sales: DataFrame, *group_cols: str) -> DataFrame:
    return sales.groupBy(*group_cols).agg(money_sum("revenue").alias("total_revenue"))
