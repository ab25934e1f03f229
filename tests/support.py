"""Helpers for comparing results and for running the SQL definitions."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillwise.definitions import load_sql_definitions
from tillwise.operators import joins

DEFINITIONS = load_sql_definitions()


def run_sql(folder: str, sql: str) -> pa.Table:
    """The result of DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        for location in Path(folder).glob("*.parquet"):
            if location.stem in sql:
                files = location / "*.parquet" if location.is_dir() else location
                connection.read_parquet(str(files)).create_view(location.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """The rows of a result in a fixed order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Rows sorted with nulls last, and by their floating-point values only where all else is equal."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return exact, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Both results have the same columns, types and rows, but for the last digits of floating-point values."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_definition(result: DataFrame, name: str, folder: str) -> None:
    """A result equals that of the SQL definition ``name`` over the tables in a folder."""
    assert_same_rows(result, run_sql(folder, DEFINITIONS[name]))


def collect_as_dict(result: DataFrame, key: str, value: str) -> dict:
    """One column of a result by another."""
    return dict(result.select(key, value).collect())


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan, with the details of each step."""
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change Spark settings during a block."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def force_large_table_plans(spark: SparkSession) -> Iterator[None]:
    """Make small tables take the ways of large ones: the catalog fits no broadcast, and frequent keys are hot."""
    with (
        patch.multiple(joins, HOT_KEY_ROWS=40, HOT_KEY_SAMPLE=0.5),
        override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


@contextmanager
def capture_writes() -> Iterator[list[DataFrame]]:
    """Gather every DataFrame that is written during a block, for a look at its plan."""
    written = []
    start_writing = DataFrameWriter.__init__

    def record(writer: DataFrameWriter, rows: DataFrame) -> None:
        written.append(rows)
        start_writing(writer, rows)

    with patch.object(DataFrameWriter, "__init__", record):
        yield written


@contextmanager
def simulate_crash_on_write(
    table: str, number: int = 1, after: bool = False
) -> Iterator[None]:
    """Expect the block to be stopped, as by a crash, in or just after its n-th write to a table.

    A table that is stopped while it is being replaced is gone, as Spark would leave it.
    """
    writes, save = count(1), DataFrameWriter.save

    def save_or_stop(writer: DataFrameWriter, path: str) -> None:
        if not path.endswith(f"/{table}") or next(writes) < number:
            return save(writer, path)
        if after:
            save(writer, path)
        else:
            with suppress(Exception):
                save(writer.option("parquet.block.size", "no number"), path)
        raise OSError("stopped on purpose")

    with patch.object(DataFrameWriter, "save", save_or_stop), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def list_data_files(folder: str) -> set[Path]:
    """The Parquet, CSV and text files anywhere under a folder."""
    return set(Path(folder).rglob("part-*"))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
