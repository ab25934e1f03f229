"""Streaming ingestion of sales files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, current_timestamp, when

from tillwise.functions.columns import sum_columns
from tillwise.functions.money import money_sum_or_zero
from tillwise.ingest.records import (
    select_accepted,
    is_rejected,
    parse_records,
    select_rejected,
)
from tillwise.operators.execution import run_concurrently
from tillwise.sources.csv_files import (
    delivery_pattern,
    assign_line_numbers,
    with_file_metadata,
)
from tillwise.sources.storage import exists, join_path
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.runner import (
    Batch,
    read_table_stream,
    create_file_stream_reader,
    run_stream,
)

RAW_SALES = "raw_sales"
REJECTED_SALES_LINES = "rejected_sales_lines"
INGESTED_FILES = "ingested_sales_files"

_LINE_IDS_PER_BATCH = 10**13


def stream_sales_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new sales line to either ``raw_sales`` or ``rejected_sales_lines`` exactly once.

    ``source`` contains either a ``csv_lines`` table or the raw ``fact_sales*.csv`` files.
    Returns the loaded and rejected row counts and the loaded revenue for every file ingested so far.
    """
    warehouse = Warehouse(spark, target)
    if exists(spark, join_path(source, "csv_lines.parquet")):
        stream_df = read_table_stream(spark, source, "csv_lines", files_per_batch)
        parse_batch = _parse_line_records
    else:
        lines_df = create_file_stream_reader(spark, files_per_batch).text(
            source, pathGlobFilter=delivery_pattern(["fact_sales"])
        )
        stream_df = with_file_metadata(lines_df)
        parse_batch = _parse_file_records
    return (
        run_stream(INGESTED_FILES, stream_df, warehouse, _ingest, parse_batch)
        .groupBy("file_name")
        .agg(
            *sum_columns("loaded_rows", "rejected_rows"),
            money_sum_or_zero("total_revenue").alias("total_revenue"),
        )
    )


def _parse_line_records(lines: DataFrame, batch_number: int) -> DataFrame:
    return parse_records(lines, "fact_sales")


def _parse_file_records(text: DataFrame, batch_number: int) -> DataFrame:
    return parse_records(
        assign_line_numbers(text, first_id=batch_number * _LINE_IDS_PER_BATCH),
        "fact_sales",
    )


def _ingest(batch: Batch) -> None:
    records_df = batch.rows
    sales_df = select_accepted(
        records_df, "fact_sales", "line_id", "file_name"
    ).withColumn("ingested_at", current_timestamp())
    file_stats_df = records_df.groupBy("file_name").agg(
        count_if(~is_rejected()).alias("loaded_rows"),
        count_if(is_rejected()).alias("rejected_rows"),
        money_sum_or_zero(when(~is_rejected(), col("revenue"))).alias("total_revenue"),
    )
    outputs = {
        RAW_SALES: sales_df,
        REJECTED_SALES_LINES: select_rejected(records_df),
        INGESTED_FILES: file_stats_df,
    }
    run_concurrently(
        records_df.sparkSession,
        [partial(batch.log, *output) for output in outputs.items()],
    )
