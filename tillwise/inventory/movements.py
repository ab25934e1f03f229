"""Reports on stock movements between counts and stock valuation over time.

Both reports first aggregate each position to one row per day or month, which bounds window partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tillwise.functions.calendar import date_literal
from tillwise.functions.columns import all_not_null, sum_columns
from tillwise.functions.money import (
    money_sum_or_zero,
    extended_amount,
    integer_sum_or_zero,
)
from tillwise.inventory.positions import POSITION_KEY
from tillwise.sources.tables import Source, open_tables


def stock_movement_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each pair of consecutive stock counts for a position with the sales between them.

    Changes not explained by sales are reported as implied receipts or missing units (shrinkage).
    Sales on a count date are treated as preceding the count. Only each day's latest count is used,
    and it is skipped if its stock is null.
    """
    tables = open_tables(spark, source)
    daily_key = (*POSITION_KEY, "date_id")
    events = tables.inventory.select(
        *daily_key, "inventory_id", "stock_on_hand"
    ).unionByName(
        tables.sales.select(*daily_key, "quantity_sold"), allowMissingColumns=True
    )
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("date_id")
    periods = (
        events.where(all_not_null(*daily_key))
        .groupBy(*daily_key)
        .agg(
            max_by("stock_on_hand", "inventory_id").alias("stock"),
            integer_sum_or_zero("quantity_sold").alias("sold"),
        )
        .withColumn("sold", F.sum("sold").over(position_window))
        .where(all_not_null("stock"))
        .select(
            "store_id",
            "product_id",
            lag("date_id").over(position_window).alias("from_date"),
            col("date_id").alias("to_date"),
            lag("stock").over(position_window).alias("opening_stock"),
            col("stock").alias("closing_stock"),
            (col("sold") - lag("sold").over(position_window)).alias("units_sold"),
        )
        .where(all_not_null("from_date"))
    )
    stock_variance = col("units_sold") + col("closing_stock") - col("opening_stock")
    missing_units = greatest(-stock_variance, lit(0))
    return periods.join(tables.products, "product_id", "left").select(
        *periods.columns,
        greatest(stock_variance, lit(0)).alias("implied_receipts"),
        missing_units.alias("missing_units"),
        extended_amount(missing_units, "unit_cost").alias("missing_value"),
    )


def month_end_stock_value(spark: SparkSession, source: Source) -> DataFrame:
    """Value each store's stock per category at every month end, carrying each position's last count forward.

    Counts with the same validity interval are aggregated before being exploded to one row per month.
    """
    tables = open_tables(spark, source)
    last_month_end = last_day(
        date_literal(tables.inventory.agg(F.max("date_id")).first()[0])
    )
    is_month_end = (col("date_id") == last_day("date_id")) & (
        col("date_id") <= last_month_end
    )
    month_ends = (
        tables.calendar.where(is_month_end).select(collect_list("date_id")).scalar()
    )

    stock = col("stock_on_hand")
    count_month_end = col("counted")
    intervals = (
        tables.inventory.where(all_not_null(*POSITION_KEY, "date_id"))
        .groupBy(*POSITION_KEY, last_day("date_id").alias("counted"))
        .agg(max_by(stock, struct("date_id", "inventory_id")).alias("stock_on_hand"))
        .withColumn(
            "recounted",
            lead(count_month_end).over(
                Window.partitionBy(*POSITION_KEY).orderBy(count_month_end)
            ),
        )
        .where(all_not_null("stock_on_hand"))
        .join(tables.products, "product_id")
        .groupBy("store_id", "category", "counted", "recounted")
        .agg(
            count("*").alias("positions"),
            F.sum(stock).alias("stock_units"),
            F.sum(stock * col("unit_cost")).alias("stock_value"),
        )
        .withColumn("month_ends", month_ends)
    )
    covered_month_ends = F.filter(
        "month_ends",
        lambda end: (end >= count_month_end)
        & ~(end >= col("recounted")).eqNullSafe(True),
    )
    return (
        intervals.withColumn("month_end", explode(covered_month_ends))
        .groupBy("month_end", "store_id", "category")
        .agg(
            *sum_columns("positions"),
            integer_sum_or_zero(
                when(count_month_end < col("month_end"), col("positions"))
            ).alias("carried_positions"),
            *sum_columns("stock_units"),
            money_sum_or_zero("stock_value").alias("stock_value"),
        )
    )
