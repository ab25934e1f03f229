"""Readers for the star schema tables and delivery feeds."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from contextvars import Context
from datetime import date
from functools import cache, cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from tillwise.functions.calendar import date_literal
from tillwise.functions.columns import null_safe_isin
from tillwise.operators.joins import broadcast_if_small
from tillwise.sources import storage
from tillwise.sources.csv_files import (
    read_delivered_text,
    delivery_pattern,
    assign_line_numbers,
    read_export,
)
from tillwise.sources.schemas import (
    FACT_TABLES,
    LINE_TABLES,
    MONTH_PARTITION,
    SCHEMAS,
    STAR_SCHEMAS,
)
from tillwise.sources.warehouse import Table, Warehouse


class Tables:
    """Lazily loaded input tables, each projected to its declared columns.

    ``load`` maps a table name to a DataFrame: ``Tables(spark.table)`` reads from the catalog.
    `stores`, `suppliers` and `calendar` have a broadcast hint if small; ``tables[name]`` has no hint.
    ``sales_months`` lists the partitions of the sales table, if it is partitioned by month.
    """

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        sales_months: Callable[[], Iterable[str]] = tuple,
    ) -> None:
        self._load = cache(load)
        self._sales_months = sales_months

    def __getitem__(self, name: str) -> DataFrame:
        return _select_declared_columns(self._load(name), name)

    def __contains__(self, name: str) -> bool:
        try:
            self[name]
        except (FileNotFoundError, KeyError):
            return False
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            return False
        return True

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        months = tuple if "fact_sales" in overrides else self._sales_months
        return Tables(
            lambda name: overrides[name] if name in overrides else self._load(name),
            months,
        )

    def delivered_to(self, warehouse: Warehouse) -> Tables:
        """Combine these deliveries with the star schema tables of the target warehouse.

        A delivered file may be named after a table but contain only incremental changes, so it is
        used as the full table only if the warehouse does not have that table yet.
        """
        return Tables(
            lambda name: (
                warehouse.read(name)
                if name in STAR_SCHEMAS and warehouse.has(name)
                else self._load(name)
            )
        )

    @property
    def sales(self) -> DataFrame:
        return self["fact_sales"]

    @property
    def inventory(self) -> DataFrame:
        return self["fact_inventory"]

    @property
    def products(self) -> DataFrame:
        return self["dim_product"]

    @cached_property
    def stores(self) -> DataFrame:
        return broadcast_if_small(self["dim_store"])

    @cached_property
    def suppliers(self) -> DataFrame:
        return broadcast_if_small(self["dim_supplier"])

    @cached_property
    def calendar(self) -> DataFrame:
        return broadcast_if_small(self["dim_date"])

    @cached_property
    def last_sale_date(self) -> date | None:
        """The latest sale date, used as the reference date for lookback windows and forecasts."""
        for month in sorted(
            map(date.fromisoformat, self._sales_months()), reverse=True
        ):
            if max_date := self.sales_in([month]).agg(F.max("date_id")).first()[0]:
                return max_date
        return self.sales.agg(F.max("date_id")).first()[0]

    def sales_in(self, months: Collection[date | None]) -> DataFrame:
        """Return sales in the given months, each identified by its first day. None selects sales with a null date."""
        sales = self._load("fact_sales")
        month = (
            col(MONTH_PARTITION)
            if MONTH_PARTITION in sales.columns
            else trunc("date_id", "month")
        )
        return _select_declared_columns(
            sales.where(null_safe_isin(month, months)), "fact_sales"
        )

    def sales_between(
        self, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        """Return sales from ``start_date`` to ``end_date`` inclusive, or no rows if either is None.

        The bounds are pushed down to the scan as literals, so other partitions and row groups are pruned.
        """
        sales = self._load("fact_sales")
        start = date_literal(start_date)
        end = date_literal(end_date)
        if MONTH_PARTITION in sales.columns:
            sales = sales.where(
                col(MONTH_PARTITION).between(trunc(start, "month"), end)
            )
        return _select_declared_columns(sales, "fact_sales").where(
            col("date_id").between(start, end)
        )

    def sales_spanning(self, date_filter: Column) -> DataFrame:
        """Return sales between the earliest and latest calendar dates that match ``date_filter``."""
        start_date, end_date = (
            self["dim_date"]
            .where(date_filter)
            .agg(F.min("date_id"), F.max("date_id"))
            .first()
        )
        return self.sales_between(start_date, end_date)


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables in a warehouse or a folder of Parquet or CSV files. A `Tables` instance is returned as is."""
    if isinstance(source, Tables):
        return source
    return open_warehouse_tables(Warehouse(spark, source))


def open_warehouse_tables(warehouse: Warehouse) -> Tables:
    """Open a warehouse's tables, each as of its first access. Missing tables fall back to files in the root folder."""

    def load(name: str) -> DataFrame:
        return (
            warehouse.read(name)
            if warehouse.has(name)
            else _read_files(warehouse.spark, warehouse.root, name)
        )

    return Tables(
        load,
        lambda: (
            warehouse.partitions("fact_sales") if warehouse.has("fact_sales") else ()
        ),
    )


def prepare_monthly_partitions(facts: DataFrame) -> DataFrame:
    """Add the month partition column and sort within partitions so that each output file is in date order.

    Facts arrive roughly in date order, so each task covers only a few months and no shuffle is needed.
    """
    facts_with_month = facts.withColumn(MONTH_PARTITION, trunc("date_id", "month"))
    return facts_with_month.sortWithinPartitions(MONTH_PARTITION, "date_id")


def build_star_table(name: str, df: DataFrame) -> Table:
    """Build a star schema `Table`, partitioned by month if it is a fact table."""
    return (
        Table(name, prepare_monthly_partitions(df), MONTH_PARTITION)
        if name in FACT_TABLES
        else Table(name, df)
    )


def tracking_table_name(table: str, suffix: str) -> str:
    """Return the name of a change-tracking table, which is invalidated when its star schema table is reloaded."""
    return f"{table}__{suffix}"


def load_star_tables(
    tables: Tables, warehouse: Warehouse, names: Collection[str] = STAR_SCHEMAS
) -> None:
    """Fully reload star schema tables after truncating their tracking tables (see `tracking_table_name`)."""
    star_tables = [build_star_table(name, tables[name]) for name in names]
    for existing_name in warehouse.table_names():
        if existing_name.startswith(
            tuple(tracking_table_name(name, "") for name in names)
        ):
            warehouse.clear(existing_name)
    warehouse.replace_all(*star_tables)


def _read_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` or ``<table>.csv``. Raw line tables fall back to the delivered files."""
    parquet_path, csv_path = (
        storage.join_path(folder, f"{table}.{suffix}") for suffix in ("parquet", "csv")
    )
    if storage.exists(spark, parquet_path):
        return spark.read.schema(SCHEMAS[table]).parquet(parquet_path)
    if storage.exists(spark, csv_path):
        return read_export(spark, csv_path, table)
    target_tables = LINE_TABLES.get(table)
    if target_tables and storage.find_last_matching_file(
        spark, storage.join_path(folder, delivery_pattern(target_tables))
    ):
        # Later jobs reuse the numbered lines, so use a new context to exclude them from this job's scratch cleanup.
        return Context().run(
            assign_line_numbers, read_delivered_text(spark, folder, target_tables)
        )
    raise FileNotFoundError(f"No table {table} in {folder}")


def _select_declared_columns(df: DataFrame, table: str) -> DataFrame:
    declared_cols = SCHEMAS[table].names
    return df if df.columns == declared_cols else df.select(*declared_cols)
