"""Merge delivered files into existing tables and extend the date dimension.

A merge starts from the target table, falling back to the source table if it does not exist yet.
The source is never modified, and merges are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    lit,
    make_date,
    sequence,
    struct,
    when,
    year,
)

from tillwise.functions.calendar import calendar_attributes, explode_date_range
from tillwise.functions.columns import all_not_null
from tillwise.ingest.records import (
    select_accepted,
    load_source_records,
    append_rejected,
)
from tillwise.operators.execution import materialize, union_all
from tillwise.operators.versions import (
    get_latest_records,
    get_earliest_records,
    semi_join_batch,
)
from tillwise.sources.schemas import LINE_ORDER, MONTH_PARTITION
from tillwise.sources.tables import (
    Source,
    Tables,
    prepare_monthly_partitions,
    open_tables,
    build_star_table,
)
from tillwise.sources.warehouse import Warehouse

REJECTED_PRODUCT_LINES = "rejected_product_lines"
REJECTED_INVENTORY_LINES = "rejected_inventory_lines"


def merge_product_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert delivered catalog files into ``dim_product``, taking all columns from each product's latest record.

    Returns the merged catalog, with each product marked ``inserted``, ``updated`` or ``unchanged``.
    """
    warehouse = Warehouse(spark, target)
    tables = open_tables(spark, source).delivered_to(warehouse)
    return merge_products(
        load_source_records(spark, source, "dim_product"), tables, warehouse
    )


def merge_inventory_counts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert new stock counts into ``fact_inventory``, keeping the earliest record per ``inventory_id``.

    The write is append-only, so existing files are not rewritten. Returns the number of existing
    and added rows per date.
    """
    warehouse = Warehouse(spark, target)
    tables = open_tables(spark, source).delivered_to(warehouse)
    inserted = merge_inventory_records(
        load_source_records(spark, source, "fact_inventory"), tables, warehouse
    )
    return (
        tables.inventory.select("date_id", lit(False).alias("is_new"))
        .unionByName(inserted.select("date_id", lit(True).alias("is_new")))
        .groupBy("date_id")
        .agg(
            count_if(~col("is_new")).alias("rows_before"),
            count_if("is_new").alias("rows_added"),
        )
    )


def extend_calendar(
    spark: SparkSession, source: Source, target: str | None = None, days_ahead: int = 90
) -> DataFrame:
    """Extend ``dim_date`` to the full years spanning all facts and the forecast horizon; return the new rows.

    Without this, sales on dates missing from the calendar are dropped by every report that joins it.
    """
    warehouse = Warehouse(spark, target)
    tables = open_tables(spark, source).delivered_to(warehouse)
    feed = [tables["sales_feed"]] if "sales_feed" in tables else []
    dates = union_all(
        df.select("date_id") for df in (tables.sales, tables.inventory, *feed)
    )
    years = dates.where(all_not_null("date_id")).select(
        explode(
            sequence(
                year(F.min("date_id")), year(date_add(F.max("date_id"), days_ahead))
            )
        ).alias("year")
    )
    missing_dates = materialize(
        build_date_rows(years).join(tables["dim_date"], "date_id", "anti")
    )
    warehouse.append(
        "dim_date",
        (
            missing_dates
            if warehouse.has("dim_date")
            else tables["dim_date"].unionByName(missing_dates)
        ),
    )
    return missing_dates


def merge_products(
    records: DataFrame, tables: Tables, warehouse: Warehouse
) -> DataFrame:
    """Upsert parsed records into ``dim_product``. See `merge_product_catalog`."""
    catalog = tables.products
    incoming = get_latest_records(
        select_accepted(records, "dim_product", *LINE_ORDER), ["product_id"], LINE_ORDER
    )
    values = struct(*catalog.columns[1:])
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    merged = materialize(
        catalog.select("product_id", values.alias("old"))
        .join(incoming.select("product_id", values.alias("new")), "product_id", "full")
        .select(
            "product_id", coalesce(new, old).alias("values"), action.alias("action")
        )
        .select("product_id", "values.*", "action")
    )
    append_rejected(records, warehouse, REJECTED_PRODUCT_LINES)
    warehouse.replace("dim_product", merged.drop("action"), only_copy=True)
    return merged


def merge_inventory_records(
    records: DataFrame, tables: Tables, warehouse: Warehouse
) -> DataFrame:
    """Merge parsed records into ``fact_inventory`` and return the inserted rows. See `merge_inventory_counts`."""
    existing = tables.inventory
    incoming = select_accepted(records, "fact_inventory", *LINE_ORDER)
    existing_ids = (
        semi_join_batch(existing, incoming, "inventory_id")
        .select("inventory_id")
        .distinct()
    )
    new_records = get_earliest_records(incoming, ["inventory_id"], LINE_ORDER).join(
        existing_ids, "inventory_id", "anti"
    )
    new_records = materialize(new_records.drop(*LINE_ORDER))
    if not warehouse.has("fact_inventory"):
        warehouse.replace(*build_star_table("fact_inventory", existing))
    append_rejected(records, warehouse, REJECTED_INVENTORY_LINES)
    warehouse.append(
        "fact_inventory", prepare_monthly_partitions(new_records), MONTH_PARTITION
    )
    return new_records


def build_date_rows(years: DataFrame) -> DataFrame:
    """Build a ``dim_date`` row for every day of each year in the ``year`` column."""
    year_start = make_date("year", lit(1), lit(1))
    days = years.select(
        explode_date_range(year_start, make_date("year", lit(12), lit(31))).alias(
            "date_id"
        )
    )
    return days.select("date_id", *calendar_attributes("date_id"))
