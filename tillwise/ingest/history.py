"""Product history (SCD Type 2) for point-in-time joins of facts to price, category and supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag, lead, row_number, struct, to_date

from tillwise.ingest.merges import REJECTED_PRODUCT_LINES
from tillwise.ingest.records import (
    select_accepted,
    load_source_records,
    append_rejected,
)
from tillwise.operators.execution import scratch_scope, union_all
from tillwise.operators.versions import get_latest_records
from tillwise.sources.schemas import LINE_ORDER, STAR_SCHEMAS
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse

PRODUCT_HISTORY = "product_history"
DAILY_RECORDS = "product_daily_records"


@scratch_scope()
def product_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update ``product_history``, where each version is valid from its delivery date until the next version.

    The first run seeds the initial versions from the catalog, so run this before merging deliveries
    into the catalog. The latest record per day is retained even if unchanged, because a late-arriving
    file can turn it into a change. Files can therefore be applied in any order or reprocessed.
    """
    warehouse = Warehouse(spark, target)
    tables = open_tables(spark, source).delivered_to(warehouse)
    records = load_source_records(spark, source, "dim_product")
    append_rejected(records, warehouse, REJECTED_PRODUCT_LINES)
    existing = (
        warehouse.read(DAILY_RECORDS)
        if warehouse.has(DAILY_RECORDS)
        else tables.products
    )
    incoming = select_accepted(records, "dim_product", *LINE_ORDER).withColumn(
        "valid_from", to_date("arrived_at")
    )
    daily_records = get_latest_records(
        union_all([existing, incoming], fill_missing=True),
        ["product_id", "valid_from"],
        LINE_ORDER,
    )
    return warehouse.replace(
        PRODUCT_HISTORY,
        _build_versions(warehouse.replace(DAILY_RECORDS, daily_records)),
    )


def _build_versions(daily_records: DataFrame) -> DataFrame:
    """Build one version per attribute change. Daily input limits the window to one row per product and day."""
    attributes = STAR_SCHEMAS["dim_product"].names[1:]
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    values = struct(*attributes)
    valid_to = lead("valid_from").over(product_window)
    changes = daily_records.withColumn(
        "differs", ~values.eqNullSafe(lag(values).over(product_window))
    ).where("differs")
    return changes.select(
        "product_id",
        row_number().over(product_window).alias("version_no"),
        *attributes,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
