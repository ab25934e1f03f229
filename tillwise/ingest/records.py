"""Parse delivered CSV lines into typed records, rejecting invalid lines with a reason.

Spark's CSV reader is permissive: it repairs broken quotes and reads ``1,204.50`` as a number.
This parser is stricter, so a malformed line is returned to its sender instead of being loaded
with a guessed value. Each line is validated independently.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from tillwise.operators.execution import materialize, union_all
from tillwise.sources import storage
from tillwise.sources.csv_files import read_delivered_text, assign_line_numbers
from tillwise.sources.schemas import LINE_SCHEMA, LINE_TABLES, STAR_SCHEMAS, primary_key
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse

# RFC 4180. Possessive quantifiers keep matching linear and avoid deep recursion on long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'

_INTEGER_PATTERN = r"-?[0-9]++"
_TYPE_PATTERNS = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

_HEADER_LINE = 1
_BLANK = "blank"


def load_source_records(
    spark: SparkSession,
    source: Source,
    table: str,
    lines: Collection[str] = ("csv_lines",),
) -> DataFrame:
    """Parse and materialize a table's records from the source tables named in ``lines``. See `parse_records`.

    If the source is a drop folder of raw files, only the files for ``table`` are read.
    """
    line_tables_glob = f"{{{','.join(LINE_TABLES)}}}*"
    if isinstance(source, str) and not storage.find_last_matching_file(
        spark, storage.join_path(source, line_tables_glob)
    ):
        parsed = _parse_lines(read_delivered_text(spark, source, [table]), table)
        return _drop_headers_and_blanks(assign_line_numbers(parsed), table)
    tables = open_tables(spark, source)
    return materialize(parse_records(union_all(tables[name] for name in lines), table))


def parse_records(lines: DataFrame, table: str) -> DataFrame:
    """Parse the lines for ``table`` into typed columns and a reject ``reason``, dropping headers and blank lines.

    The reason is null for a valid record, otherwise the first of ``bad_quoting``, ``field_count``,
    ``missing_key`` and ``bad_value`` that applies. Only rejected lines keep their raw text.
    """
    return _drop_headers_and_blanks(
        _parse_lines(lines.where(col("target_table") == table), table), table
    )


def is_rejected() -> Column:
    """Return whether a row from `parse_records` failed validation."""
    return isnotnull("reason")


def select_accepted(records: DataFrame, table: str, *line_columns: str) -> DataFrame:
    """Select the valid records, with any ``line_columns`` followed by the table's columns."""
    return records.where(~is_rejected()).select(
        *line_columns, *STAR_SCHEMAS[table].names
    )


def select_rejected(records: DataFrame) -> DataFrame:
    """Select the rejected lines, with the details a sender needs to locate and fix them."""
    return records.where(is_rejected()).select(
        "line_id", "target_table", "file_name", "line_no", "line_text", "reason"
    )


def append_rejected(records: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Append rejected lines to ``table``, skipping any already written by an earlier run."""
    rejected_lines = select_rejected(records)
    if warehouse.has(table):
        join_keys = ["file_name", "line_no", "line_text"]
        rejected_lines = rejected_lines.join(
            warehouse.read(table), join_keys, "anti"
        ).select(*rejected_lines.columns)
    warehouse.append(table, rejected_lines)


def _drop_headers_and_blanks(parsed: DataFrame, table: str) -> DataFrame:
    is_record = (col("line_no") != _HEADER_LINE) & ~col("reason").eqNullSafe(_BLANK)
    return parsed.where(is_record).select(
        *LINE_SCHEMA.names, *STAR_SCHEMAS[table].names, "reason"
    )


def _parse_lines(lines: DataFrame, table: str) -> DataFrame:
    schema = STAR_SCHEMAS[table]
    line = col("line_text")
    raw_fields = {name: get("fields", index) for index, name in enumerate(schema.names)}
    is_valid_format = col("well_written")
    typed_fields = {
        field.name: when(
            is_valid_format, _cast_field(raw_fields[field.name], field.dataType)
        )
        for field in schema
    }
    out_of_range = reduce(
        or_, (isnull(name) & (text != "") for name, text in raw_fields.items())
    )
    reason = (
        when(trim(line) == "", _BLANK)
        .when(isnull("fields"), "bad_quoting")
        .when(size("fields") != len(schema), "field_count")
        .when(raw_fields[primary_key(table)] == "", "missing_key")
        .when(~is_valid_format | out_of_range, "bad_value")
    )
    return (
        lines.withColumns(
            {
                "fields": _fields(line),
                "well_written": line.rlike(_record_pattern(schema)),
            }
        )
        .withColumns(typed_fields)
        # explode blocks predicate pushdown, which would inline all the parsing expressions into filters on reason.
        .withColumn("reason", explode(array(reason)))
        .withColumn("line_text", when(is_rejected(), col("line_text")))
        .drop("fields", "well_written")
    )


def _fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes; return null if the quoting is malformed."""
    extracted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), extracted_fields
    )


def _record_pattern(schema: StructType) -> str:
    """Build a regex for lines in which every field is empty or correctly formatted for its type.

    One match per line is cheaper than one per field.
    """

    def field_pattern(data_type: DataType) -> str:
        if isinstance(data_type, StringType):
            return _FIELD
        content = f"(?:{_TYPE_PATTERNS[type(data_type)]})?+"
        return f'(?:"{content}"|{content})'

    return rf"\A{','.join(field_pattern(column.dataType) for column in schema)}\z"


def _cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a well-formed field to ``data_type``; return null if it is empty or out of range."""
    if isinstance(data_type, StringType):
        return when(text != "", replace(text, lit('""'), lit('"')))
    return when(text != "", text.try_cast(data_type.simpleString()))
