"""Gross profit variance analysis between two years."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillwise.functions.columns import all_not_null
from tillwise.functions.money import (
    money_sum_or_zero,
    rounded_ratio,
    integer_sum_or_zero,
)
from tillwise.sources.tables import Source, open_tables


def profit_change_drivers(
    spark: SparkSession, source: Source, base_year: int = 2023, year: int = 2024
) -> DataFrame:
    """Decompose each store's change in gross profit into volume, price, cost and assortment effects.

    For products with positive units in both years, base revenue and cost are restated at current volume.
    Changes for all other products are attributed to assortment. The effects reconcile to the cent.
    """
    years = {"base": base_year, "current": year}
    measures = {
        "units": (integer_sum_or_zero, "quantity_sold"),
        "revenue": (money_sum_or_zero, "revenue"),
        "cost": (money_sum_or_zero, "cost"),
    }
    start_year, end_year = sorted(years.values())
    sales = open_tables(spark, source).sales_between(
        date(start_year, 1, 1), date(end_year, 12, 31)
    )
    valid_sales = sales.where(
        all_not_null("store_id", "product_id", "quantity_sold", "revenue", "cost")
    )
    by_store_product = (
        valid_sales.where(F.year("date_id").isin(base_year, year))
        .groupBy("store_id", "product_id")
        .agg(
            *(
                agg_fn(when(F.year("date_id") == years[period], col(column))).alias(
                    f"{period}_{name}"
                )
                for period in years
                for name, (agg_fn, column) in measures.items()
            )
        )
    )

    base, current = (
        {name: col(f"{period}_{name}") for name in measures} for period in years
    )
    restated = {
        name: rounded_ratio(base[name] * current["units"], base["units"])
        for name in ("revenue", "cost")
    }
    base_profit, current_profit, restated_profit = (
        totals["revenue"] - totals["cost"] for totals in (base, current, restated)
    )
    sold_in_both_years = (base["units"] > 0) & (current["units"] > 0)
    amounts = {
        "base_profit": base_profit,
        "current_profit": current_profit,
        "volume_effect": when(sold_in_both_years, restated_profit - base_profit),
        "price_effect": when(
            sold_in_both_years, current["revenue"] - restated["revenue"]
        ),
        "cost_effect": when(sold_in_both_years, restated["cost"] - current["cost"]),
        "assortment_effect": when(~sold_in_both_years, current_profit - base_profit),
    }
    return by_store_product.groupBy("store_id").agg(
        *(money_sum_or_zero(amount).alias(name) for name, amount in amounts.items())
    )
