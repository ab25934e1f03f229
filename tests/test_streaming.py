"""Tests that streaming jobs match their SQL definitions regardless of batching or crashes."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests.samples import (
    make_edge_case_tables,
    to_csv_line,
    make_sale,
    make_stock_count,
    write_csv,
    write_table,
)
from tests.support import (
    DEFINITIONS,
    assert_matches_definition,
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    run_sql,
    simulate_crash_on_write,
)
from tillwise import streaming
from tillwise.session import CLUSTER_DEFAULTS
from tillwise.sources.tables import load_star_tables, open_tables
from tillwise.streaming.sales_files import RAW_SALES, REJECTED_SALES_LINES

STREAMS = [
    ("stream_sales_ingest", "csv_lines", "ingested_sales_files"),
    ("stream_store_daily_revenue", "sales_feed", "store_daily_revenue"),
    ("stream_quality_monitor", "sales_feed", "feed_quality"),
    ("stream_reorder_alerts", "fact_inventory", "open_reorder_alerts"),
]


@pytest.mark.parametrize(("name", "table", "result"), STREAMS)
def test_handles_out_of_order_batches_and_crashes(
    spark, tmp_path, warehouse, name, table, result
):
    source = tmp_path / "source"
    tables = make_edge_case_tables()
    rows = tables.pop(table)
    random.Random(1).shuffle(rows)
    for static_table, static_rows in tables.items():
        write_table(source / f"{static_table}.parquet", static_table, static_rows)

    def write_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            write_table(
                source / f"{table}.parquet" / f"{batch_id}.parquet",
                table,
                rows[batch_id::4],
            )

    def run_stream():
        return getattr(streaming, name)(
            spark, str(source), warehouse.root, files_per_batch=1
        )

    write_batches(0, 1)
    with simulate_crash_on_write(result, 2):
        run_stream()
    assert_matches_definition(run_stream(), name, source)
    write_batches(2, 3)
    with simulate_crash_on_write(result, after=True):
        run_stream()
    run_stream()
    assert_matches_definition(run_stream(), name, source)
    if name == "stream_sales_ingest":
        assert_same_rows(
            warehouse.read(RAW_SALES).drop("ingested_at", "batch"),
            run_sql(source, DEFINITIONS["load_sales_csv"]),
        )


def test_resuming_without_checkpoint_raises(spark, awkward, warehouse):
    warehouse.replace("feed_quality", spark.range(1))
    with pytest.raises(FileNotFoundError, match="_checkpoints/feed_quality"):
        streaming.stream_quality_monitor(spark, awkward, warehouse.root)


def test_small_batch_writes_one_file_regardless_of_shuffle_partitions(
    spark, awkward, warehouse, settings
):
    settings({"spark.sql.shuffle.partitions": "500"})
    streaming.stream_store_daily_revenue(spark, awkward, warehouse.root)
    assert [
        len(warehouse.read(table).inputFiles()) for table in warehouse.table_names()
    ] == [1, 1, 1]


def test_reorder_alerts_rewrite_only_affected_store_partitions(
    spark, make_tables, tmp_path, warehouse
):
    load_star_tables(
        open_tables(spark, make_tables()),
        warehouse,
        ["dim_product", "dim_store", "dim_supplier"],
    )
    batches = [make_stock_count(1), make_stock_count(2, store_id=2)], [
        make_stock_count(3, store_id=2, stock_on_hand=50)
    ]
    files = []
    for batch_id, stock_counts in enumerate(batches):
        write_table(
            tmp_path / "fact_inventory.parquet" / f"{batch_id}.parquet",
            "fact_inventory",
            stock_counts,
        )
        alerts_df = streaming.stream_reorder_alerts(
            spark, str(tmp_path), warehouse.root
        )
        files += list_data_files(warehouse.path("open_reorder_alerts", "store_id=1"))
    assert (
        collect_sorted_rows(alerts_df.select("store_id")) == [(1,)]
        and files == files[:1] * 2
    )


def test_stateful_stream_runs_with_cluster_defaults(spark, awkward, settings):
    settings(CLUSTER_DEFAULTS)
    assert_matches_definition(
        streaming.stream_reorder_alerts(spark, awkward),
        "stream_reorder_alerts",
        awkward,
    )


def test_incoming_csv_files_are_ingested_exactly_once(spark, tmp_path, warehouse):
    source = Path(tmp_path, "drop")
    source.mkdir()
    assert (
        streaming.stream_sales_ingest(spark, str(source), warehouse.root).collect()
        == []
    )
    for run_number in (1, 2):
        lines = ["made up", *[to_csv_line("fact_sales", make_sale())] * run_number]
        write_csv(source / f"fact_sales_{run_number}.csv", "fact_sales", lines)
        ingested_files_df = streaming.stream_sales_ingest(
            spark, str(source), warehouse.root
        )
    assert collect_sorted_rows(ingested_files_df) == [
        ("fact_sales_1.csv", 1, 1, 10),
        ("fact_sales_2.csv", 2, 1, 20),
    ]
    assert warehouse.read(RAW_SALES).select("line_id").distinct().count() == 3
    assert (
        collect_sorted_rows(
            warehouse.read(REJECTED_SALES_LINES).select("line_no", "line_text")
        )
        == [(2, "made up")] * 2
    )
