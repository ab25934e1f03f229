"""Full table loads from CSV files. Invalid lines are rejected without failing the load."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, current_timestamp, isnull, lit, when

from tillwise.functions.money import integer_sum_or_zero
from tillwise.ingest.records import (
    select_accepted,
    load_source_records,
    is_rejected,
    parse_records,
    select_rejected,
)
from tillwise.operators.execution import run_concurrently, scratch_scope, union_all
from tillwise.sources.schemas import LINE_TABLES, STAR_SCHEMAS
from tillwise.sources.storage import join_path, find_last_matching_file
from tillwise.sources.tables import Source, Tables, load_star_tables, open_tables
from tillwise.sources.warehouse import Warehouse

LOAD_LOG = "load_log"
REJECTED_LINES = "rejected_lines"
QUARANTINED_LINES = "quarantined_lines"
TYPED_SALES = "typed_sales"

logger = logging.getLogger(__name__)


@scratch_scope()
def load_csv_drop(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite all six star schema tables from a CSV drop and return the load counts for each table.

    Invalid lines are written to ``rejected_lines``, and the counts are appended to ``load_log``.
    Rows are not deduplicated; the key audits detect duplicates.
    """
    if isinstance(source, str) and not find_last_matching_file(
        spark, join_path(source, "*csv*")
    ):
        raise FileNotFoundError(f"Nothing has been delivered to {source}")
    read_tasks = [
        partial(load_source_records, spark, source, table, LINE_TABLES)
        for table in STAR_SCHEMAS
    ]
    records = dict(zip(STAR_SCHEMAS, run_concurrently(spark, read_tasks)))
    warehouse = Warehouse(spark, target)
    *_, counts = run_concurrently(
        spark,
        [
            partial(
                load_star_tables,
                Tables(lambda table: select_accepted(records[table], table)),
                warehouse,
            ),
            partial(
                warehouse.replace,
                REJECTED_LINES,
                union_all(map(select_rejected, records.values())),
            ),
            _compute_load_counts(records).toArrow,
        ],
    )
    report = spark.createDataFrame(counts).coalesce(1)
    warehouse.append(LOAD_LOG, report.withColumn("loaded_at", current_timestamp()))
    return report


def load_sales_csv(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite ``typed_sales`` with the parsed sales, keeping each row's source file and line for lineage."""
    records = parse_records(open_tables(spark, source)["csv_lines"], "fact_sales")
    sales = Warehouse(spark, target).replace(
        TYPED_SALES, select_accepted(records, "fact_sales", "line_id", "file_name")
    )
    logger.info("Loaded %d rows into %s", sales.count(), TYPED_SALES)
    return sales


def quarantine_csv_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite ``quarantined_lines`` with invalid sales, stock and product lines and their rejection reasons."""
    lines = open_tables(spark, source)["csv_lines"]
    rejected_lines = union_all(
        select_rejected(parse_records(lines, table))
        for table in LINE_TABLES["csv_lines"]
    )
    return Warehouse(spark, target).replace(QUARANTINED_LINES, rejected_lines)


def _compute_load_counts(records: Mapping[str, DataFrame]) -> DataFrame:
    def compute_table_counts(table: str) -> DataFrame:
        null_fields = sum(
            isnull(name).cast("int") for name in STAR_SCHEMAS[table].names
        )
        return records[table].select(
            lit(table).alias("table_name"),
            count_if(~is_rejected()).alias("loaded_rows"),
            count_if(is_rejected()).alias("rejected_rows"),
            integer_sum_or_zero(when(~is_rejected(), null_fields)).alias("null_fields"),
        )

    return union_all(map(compute_table_counts, records))
