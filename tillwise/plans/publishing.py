"""Publish warehouse data as CSV exports for BI tools and as catalog tables for analysts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwise.forecasting.backtest import FORECAST_OUTPUT, run_backtest
from tillwise.forecasting.series import (
    HORIZON_DAYS,
    build_revenue_series,
    with_split_date,
)
from tillwise.functions.money import to_money, money_sum_or_zero, integer_sum_or_zero
from tillwise.operators.execution import run_concurrently, scratch_scope, union_all
from tillwise.plans.run_log import Run
from tillwise.plans.views import VIEW_STATEMENTS
from tillwise.sales.marts import build_mart_tables
from tillwise.sales.totals import match_daily_dimensions, materialize_daily_totals
from tillwise.sources.csv_files import read_csv, read_export, replace_export
from tillwise.sources.schemas import STAR_SCHEMAS
from tillwise.sources.storage import (
    absolute_path,
    reads_from_location,
    join_path,
    create_scratch_folder,
)
from tillwise.sources.tables import (
    Source,
    Tables,
    load_star_tables,
    open_tables,
    open_warehouse_tables,
)
from tillwise.sources.warehouse import Warehouse

# Unit quantity column for each published table or view that has one.
_UNIT_COLUMNS = {
    "fact_sales": "quantity_sold",
    "fact_inventory": "stock_on_hand",
    "vw_store_performance": "total_units_sold",
    "vw_product_profitability": "total_units_sold",
    "vw_reorder_alerts": "units_short",
}


@scratch_scope()
def publish_bi_exports(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the three marts and the forecast for BI tools, overwriting the ``<target>/<name>.csv`` folders.

    Other files in the target are left unchanged. Returns a summary of each export, computed by reading it back.
    """
    tables = open_tables(spark, source)
    folder = target or create_scratch_folder(spark)
    daily_df = materialize_daily_totals(tables)
    exports = {
        mart.name: mart.rows
        for mart in build_mart_tables(tables, match_daily_dimensions(tables, daily_df))
    }
    exports[FORECAST_OUTPUT] = run_backtest(
        with_split_date(build_revenue_series(daily_df), HORIZON_DAYS), HORIZON_DAYS
    )

    def publish_export(name: str, df: DataFrame) -> DataFrame:
        location = f"{name}.csv"
        is_mart = name != FORECAST_OUTPUT
        replace_export(df, join_path(folder, location))
        return read_csv(spark, join_path(folder, location), df.schema).select(
            lit(name).alias("export_name"),
            lit(location).alias("location"),
            lit(spark.read.text(join_path(folder, location)).first()[0]).alias(
                "header"
            ),
            count("*").alias("row_count"),
            (
                money_sum_or_zero("total_revenue") if is_mart else to_money(lit(None))
            ).alias("total_revenue"),
            (
                integer_sum_or_zero("total_units")
                if is_mart
                else lit(None).cast("long")
            ).alias("total_units"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(publish_export, *export) for export in exports.items()]
        )
    )


def publish_catalog(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str = "tillwise",
) -> DataFrame:
    """Create or replace the six tables and three reporting views in a session catalog database.

    Table data is written to ``<target>/<database>.db``, or to the database location if no target is given.
    The objects persist for the lifetime of the catalog. Returns each object's type, row count and
    total units, queried by name from the catalog.
    """
    tables = open_tables(spark, source)
    quoted_db = f"`{database.replace('`', '``')}`"
    folder = absolute_path(
        spark, join_path(target or create_scratch_folder(spark), f"{database}.db")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION {{folder}}", folder=folder
    )
    folder = folder if target else spark.catalog.getDatabase(quoted_db).locationUri

    def save_table(name: str) -> None:
        if reads_from_location(tables[name], join_path(folder, name)):
            raise ValueError(f"{name} cannot be published from its own published files")
        write_options = {"path": join_path(folder, name)} if target else {}
        tables[name].write.saveAsTable(
            f"{quoted_db}.{name}", "parquet", "overwrite", **write_options
        )

    def describe_object(name: str) -> DataFrame:
        metadata = spark.catalog.getTable(f"{quoted_db}.{name}")
        return spark.table(f"{quoted_db}.{name}").select(
            lit(name).alias("object_name"),
            lit("view" if metadata.tableType == "VIEW" else "table").alias(
                "object_type"
            ),
            lit(metadata.isTemporary).alias("is_temporary"),
            count("*").alias("row_count"),
            (
                integer_sum_or_zero(_UNIT_COLUMNS[name])
                if name in _UNIT_COLUMNS
                else lit(None).cast("long")
            ).alias("total_units"),
        )

    run_concurrently(spark, [partial(save_table, name) for name in STAR_SCHEMAS])
    for name, statement in VIEW_STATEMENTS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_db}.{name} AS {statement.format(database=quoted_db)}"
        )
    return union_all(map(describe_object, [*STAR_SCHEMAS, *VIEW_STATEMENTS]))


def copy_through_csv(tables: Tables, folder: str, warehouse: Warehouse) -> Tables:
    """Export the star schema to ``<folder>/<table>.csv``, load a warehouse from those files, and return its tables.

    The round trip is lossless, except that empty strings become null. The folder is also a valid refresh source.
    """
    export_tasks = [
        partial(replace_export, tables[name], join_path(folder, f"{name}.csv"))
        for name in STAR_SCHEMAS
    ]
    with Run("copy_through_csv", warehouse).step("load", STAR_SCHEMAS):
        run_concurrently(warehouse.spark, export_tasks)
        load_star_tables(
            Tables(
                lambda name: read_export(
                    warehouse.spark, join_path(folder, f"{name}.csv"), name
                )
            ),
            warehouse,
        )
    return open_warehouse_tables(warehouse)
