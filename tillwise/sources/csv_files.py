"""CSV I/O: read clean exports and raw deliveries, and write results for spreadsheets and BI tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.types import StructField, StructType

from tillwise.operators.execution import materialize
from tillwise.sources import storage
from tillwise.sources.schemas import SCHEMAS, STAR_SCHEMAS, TEXT

# RFC 4180: a header line, and quotes inside a quoted field are doubled.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV export with the table's declared schema, failing on a mismatched header or malformed record.

    Flag columns accept 1/0 or true/false.
    """
    flag_cols = [name for name in SCHEMAS[table].names if name.startswith("is_")]
    schema = StructType(
        [
            StructField(field.name, TEXT) if field.name in flag_cols else field
            for field in SCHEMAS[table]
        ]
    )
    df = read_csv(spark, path, schema)
    return df.withColumns(
        {name: col(name).cast("boolean").cast("int") for name in flag_cols}
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with the given schema in FAILFAST mode. Empty strings become null.

    Quoted strings may contain line breaks, so a file with string columns is read by a single task.
    Fact tables have no string columns, so their files are splittable.
    """
    has_string_cols = any(field.dataType == TEXT for field in schema)
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, mode="FAILFAST", enforceSchema=False, multiLine=has_string_cols
    )


def write_export(rows: DataFrame, folder: str) -> None:
    """Write rows as CSV files to a folder, which must not already exist."""
    rows.write.options(**_CSV_OPTIONS).csv(folder)


def replace_export(rows: DataFrame, folder: str) -> None:
    """Write rows as CSV files, overwriting any previous export.

    Raises ``FileExistsError`` without modifying the folder if it has other content or ``rows`` reads from it.
    """
    unexpected_files = [
        name
        for name in storage.list_folder(rows.sparkSession, folder)
        if not name.startswith("part-")
    ]
    if unexpected_files or storage.reads_from_location(rows, folder):
        raise FileExistsError(f"{folder} holds more than an earlier export")
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)


def delivery_pattern(tables: Sequence[str]) -> str:
    """Return the glob pattern for delivered files, whose names start with their target table's name."""
    return f"{{{','.join(tables)}}}*.csv"


def read_delivered_text(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> DataFrame:
    """Read the tables' files in a landing folder (non-recursively) as text lines with file metadata.

    Returns an empty DataFrame if no files match.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    pattern = storage.join_path(folder, delivery_pattern(tables))
    return with_file_metadata(
        spark.read.text(
            [pattern] if storage.find_last_matching_file(spark, pattern) else []
        )
    )


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Return each text line with its source file name, modification time and block offset."""
    return lines.select(
        "_metadata.file_name",
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("arrived_at"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def assign_line_numbers(text: DataFrame, first_id: int = 0) -> DataFrame:
    """Build a raw line table from `read_delivered_text` output, with per-file line numbers and global line ids.

    A large file is read by many tasks, one per block. The first pass counts the lines in each block, and
    the second numbers them using cumulative offsets, so the lines themselves are never sorted.
    They are materialized between passes because the file splits could change after an executor is lost.
    Extra columns are preserved, so lines can be parsed beforehand and materialized only once.
    """
    block_keys = ["arrived_at", "file_name", "block"]
    lines = materialize(text.withColumn("position", monotonically_increasing_id()))
    block_sizes = lines.groupBy(*block_keys).agg(
        count("*").alias("size"), F.max("position").alias("last_position")
    )
    line_count = F.sum("size")
    last_position = col("last_position")
    offsets = block_sizes.select(
        *block_keys,
        (
            line_count.over(Window.orderBy(*block_keys)) - last_position + first_id - 1
        ).alias("to_line_id"),
        (
            line_count.over(Window.partitionBy("file_name").orderBy("block"))
            - last_position
        ).alias("to_line_no"),
    )
    return lines.join(materialize(offsets), block_keys).select(
        (col("position") + col("to_line_id")).alias("line_id"),
        regexp_extract("file_name", "|".join(STAR_SCHEMAS), 0).alias("target_table"),
        "file_name",
        "arrived_at",
        (col("position") + col("to_line_no")).cast("int").alias("line_no"),
        *(name for name in text.columns if name not in block_keys),
    )
