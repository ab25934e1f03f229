"""Schemas and keys for the star schema tables and delivery feeds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
RATE = DecimalType(5, 3)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SALE_FIELDS = dict(
    transaction_id=ID,
    date_id=DATE,
    store_id=ID,
    product_id=ID,
    quantity_sold=INT,
    unit_price=MONEY,
    discount_pct=RATE,
    revenue=MONEY,
    cost=MONEY,
)

# The first column of each table is its primary key. CSV files list the columns in this order.
STAR_SCHEMAS = {
    "dim_date": _table(
        date_id=DATE,
        day=INT,
        month=INT,
        month_name=TEXT,
        quarter=INT,
        year=INT,
        day_of_week=TEXT,
        is_weekend=INT,
        is_festive_season=INT,
        is_summer=INT,
        is_back_to_school=INT,
    ),
    "dim_store": _table(
        store_id=ID,
        store_name=TEXT,
        region=TEXT,
        city=TEXT,
        store_type=TEXT,
        opening_date=DATE,
        demand_multiplier=RATE,
    ),
    "dim_supplier": _table(
        supplier_id=ID,
        supplier_name=TEXT,
        lead_time_days=INT,
        reliability_score=RATE,
    ),
    "dim_product": _table(
        product_id=ID,
        product_name=TEXT,
        category=TEXT,
        unit_price=MONEY,
        unit_cost=MONEY,
        margin_pct=RATE,
        seasonality_type=TEXT,
        supplier_id=ID,
    ),
    "fact_sales": _table(**_SALE_FIELDS),
    "fact_inventory": _table(
        inventory_id=ID,
        date_id=DATE,
        store_id=ID,
        product_id=ID,
        stock_on_hand=INT,
        reorder_level=INT,
        supplier_id=ID,
    ),
}

LINE_SCHEMA = _table(
    line_id=ID,
    target_table=TEXT,
    file_name=TEXT,
    arrived_at=TIMESTAMP,
    line_no=INT,
    line_text=TEXT,
)

DELIVERY_SCHEMAS = {
    "sales_feed": _table(
        delivery_id=ID, file_name=TEXT, arrived_at=TIMESTAMP, **_SALE_FIELDS
    ),
    "csv_lines": LINE_SCHEMA,
    "master_csv_lines": LINE_SCHEMA,
}

SCHEMAS = STAR_SCHEMAS | DELIVERY_SCHEMAS

# A sales feed log record. The action is set only if the delivery became its transaction's current version.
SALES_LOG_SCHEMA = StructType(
    [
        *SCHEMAS["sales_feed"],
        *_table(action=TEXT, vacated_dates=ArrayType(DATE), batch=INT),
    ]
)

# Maps each raw line table to the target tables whose files it contains.
LINE_TABLES = {
    "csv_lines": ("fact_sales", "fact_inventory", "dim_product"),
    "master_csv_lines": ("dim_date", "dim_store", "dim_supplier"),
}

FACT_TABLES = ("fact_sales", "fact_inventory")
SALES_COLUMNS = tuple(_SALE_FIELDS)

# Sort columns that order deliveries or lines with the same key from earliest to latest.
DELIVERY_ORDER = ("arrived_at", "delivery_id")
LINE_ORDER = ("arrived_at", "line_id")

# Partition column for stored fact tables: date_id truncated to the first day of the month.
MONTH_PARTITION = "month_start"


class ForeignKey(NamedTuple):
    """A column that must reference another table's primary key or be null."""

    child_table: str
    column: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("fact_sales", "date_id", "dim_date"),
    ForeignKey("fact_sales", "store_id", "dim_store"),
    ForeignKey("fact_sales", "product_id", "dim_product"),
    ForeignKey("fact_inventory", "date_id", "dim_date"),
    ForeignKey("fact_inventory", "store_id", "dim_store"),
    ForeignKey("fact_inventory", "product_id", "dim_product"),
    ForeignKey("fact_inventory", "supplier_id", "dim_supplier"),
    ForeignKey("dim_product", "supplier_id", "dim_supplier"),
)


def primary_key(table: str) -> str:
    """Return the name of a table's primary key column."""
    return SCHEMAS[table].names[0]
