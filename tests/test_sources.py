"""Tests for the warehouse and the supported table sources."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests.samples import make_date_row, to_csv_line, make_sale, write_csv
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    simulate_crash_on_write,
)
from tillwise.operators.execution import run_concurrently, scratch_scope, materialize
from tillwise.sources.csv_files import replace_export, write_export
from tillwise.sources.schemas import STAR_SCHEMAS
from tillwise.sources.storage import scratch_folder, shared_folder
from tillwise.sources.tables import Tables, open_tables

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def make_dated_df(spark, *rows):
    return spark.createDataFrame(rows, "day date, amount int")


def test_replace_leaves_single_copy_readable_as_parquet(spark, warehouse):
    for size in (5, 3, 2):
        warehouse.replace("numbers", spark.range(size, numPartitions=1))
    assert collect_sorted_rows(spark.read.parquet(warehouse.path("numbers"))) == [
        (0,),
        (1,),
    ]
    assert len(list_data_files(warehouse.root)) == 1


@pytest.mark.parametrize(("stopped_write", "first"), [(1, 0), (2, 10)])
def test_self_referencing_replace_recovers_from_crash(
    spark, warehouse, stopped_write, first
):
    def add_ten():
        return warehouse.replace(
            "numbers", warehouse.read("numbers").withColumn("id", col("id") + 10)
        )

    warehouse.replace("numbers", spark.range(2))
    with simulate_crash_on_write("numbers", stopped_write):
        add_ten()
    assert collect_sorted_rows(warehouse.read("numbers")) == [(first,), (first + 1,)]
    assert collect_sorted_rows(add_ten()) == [(first + 10,), (first + 11,)]
    assert (
        spark.read.parquet(warehouse.path("_staged", "numbers", "*.parquet")).count()
        == 0
    )


def test_interrupted_replace_does_not_expose_partial_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with simulate_crash_on_write("numbers"):
        warehouse.replace("numbers", spark.range(5))
    assert not warehouse.has("numbers")


def test_non_table_folder_is_not_overwritten(spark, warehouse):
    user_file = Path(warehouse.path("numbers", "notes.txt"))
    user_file.parent.mkdir(parents=True)
    user_file.write_text("mine")
    with pytest.raises(FileExistsError):
        warehouse.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        replace_export(spark.range(1), str(user_file.parent))
    assert user_file.read_text() == "mine"


def test_append_rejects_mismatched_partitioning(spark, warehouse):
    warehouse.replace("days", make_dated_df(spark, (MONDAY, 1)))
    with pytest.raises(ValueError, match="not partitioned like"):
        warehouse.append("days", make_dated_df(spark, (TUESDAY, 2)), "day")
    assert collect_sorted_rows(warehouse.read("days")) == [(MONDAY, 1)]


def test_replaces_only_specified_partitions(spark, warehouse):
    warehouse.replace(
        "days",
        make_dated_df(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), (None, 4)),
        "day",
    )
    untouched_files = list_data_files(warehouse.path("days", f"day={MONDAY}"))
    warehouse.replace_partitions(
        "days",
        make_dated_df(spark, (TUESDAY, 20), (None, 40)),
        "day",
        {TUESDAY, WEDNESDAY, None},
    )
    assert collect_sorted_rows(warehouse.read("days")) == [
        (MONDAY, 1),
        (TUESDAY, 20),
        (None, 40),
    ]
    assert untouched_files < list_data_files(warehouse.root)


@pytest.mark.parametrize(("partition_by", "files"), [(None, 1), ("day", 2)])
def test_compaction_preserves_rows_and_reduces_file_count(
    spark, warehouse, partition_by, files
):
    for amount in range(3):
        warehouse.append(
            "days", make_dated_df(spark, (MONDAY, amount), (None, amount)), partition_by
        )
    rows_before = warehouse.read("days").toArrow()
    warehouse.compact("days")
    assert_same_rows(warehouse.read("days"), rows_before)
    assert len(warehouse.read("days").inputFiles()) == files


def test_scratch_tables_are_cleaned_up_on_error(spark):
    files_before = list_data_files(shared_folder(spark))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        run_concurrently(spark, [lambda: materialize(spark.range(1))])
        assert list_data_files(shared_folder(spark)) > files_before
        raise ZeroDivisionError
    assert list_data_files(shared_folder(spark)) == files_before


def test_reading_missing_table_raises(spark, warehouse, tmp_path):
    with pytest.raises(KeyError, match="fact_sales"):
        warehouse.read("fact_sales")
    for name in ("fact_sales", "csv_lines"):
        with pytest.raises(FileNotFoundError, match=name):
            open_tables(spark, str(tmp_path))[name]


def test_reads_tables_from_catalog(spark, awkward):
    session = spark.newSession()
    open_tables(session, awkward).sales.createOrReplaceTempView("fact_sales")
    tables = Tables(session.table)
    assert "fact_sales" in tables and "sales_feed" not in tables
    assert tables.last_sale_date == date(2025, 1, 31)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_scratch_folder_cleanup_preserves_shared_folder(spark):
    with scratch_folder(spark) as folder:
        assert Path(folder).is_dir()
    assert not Path(folder).exists() and Path(shared_folder(spark)).is_dir()


def test_csv_round_trip_preserves_rows(spark, awkward, tmp_path):
    tables = open_tables(spark, awkward)
    for name in STAR_SCHEMAS:
        write_export(tables[name], str(tmp_path / f"{name}.csv"))
        assert_same_rows(open_tables(spark, str(tmp_path))[name], tables[name])


def test_csv_flags_accept_boolean_literals(spark, tmp_path):
    date_row = make_date_row(date(2024, 11, 16))
    row_with_booleans = date_row | {"is_weekend": True, "is_summer": False}
    write_csv(
        tmp_path / "dim_date.csv",
        "dim_date",
        [to_csv_line("dim_date", row_with_booleans)],
    )
    assert open_tables(spark, str(tmp_path)).calendar.first().asDict() == date_row


def test_malformed_csv_record_raises(spark, tmp_path):
    write_csv(
        tmp_path / "fact_sales.csv",
        "fact_sales",
        [to_csv_line("fact_sales", make_sale(revenue="ten"))],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        open_tables(spark, str(tmp_path)).sales.collect()


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path, settings):
    line_texts = [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(2, 3000)
    ]
    table_by_file = {
        "fact_sales_1.csv": "fact_sales",
        "fact_sales_2.csv": "fact_sales",
        "dim_product.csv": "dim_product",
    }
    for name, table in (
        table_by_file | {"dim_store.csv": "dim_store", "notes.csv": "dim_store"}
    ).items():
        write_csv(tmp_path / name, table, line_texts)
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    lines_df = open_tables(spark, str(tmp_path))["csv_lines"]
    # The input split size varies with the number of executors.
    settings({"spark.sql.files.maxPartitionBytes": "7000"})
    lines = lines_df.orderBy("line_id").collect()
    assert [line.line_id for line in lines] == list(range(3 * 2999))
    for name, table in table_by_file.items():
        actual = [
            (line.target_table, line.line_no, line.line_text)
            for line in lines
            if line.file_name == name
        ]
        assert actual[1:] == [
            (table, line_no, text) for line_no, text in enumerate(line_texts, start=2)
        ]
