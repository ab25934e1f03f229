"""Tests for the published outputs and failure handling of multi-step pipelines."""

from __future__ import annotations

import csv
from datetime import date

import pytest

from tests.samples import (
    to_csv_line,
    make_product,
    make_sale,
    make_stock_count,
    make_store,
    write_csv,
)
from tests.support import (
    DEFINITIONS,
    assert_matches_definition,
    assert_same_rows,
    collect_as_dict,
    list_data_files,
    collect_sorted_rows,
    run_sql,
    simulate_crash_on_write,
)
from tillwise import plans, sales
from tillwise.plans import exploration, refresh
from tillwise.plans.nightly import CURRENT_ALERTS
from tillwise.plans.publishing import copy_through_csv
from tillwise.plans.run_log import RUN_LOG, Run
from tillwise.sources.schemas import STAR_SCHEMAS
from tillwise.sources.storage import shared_folder
from tillwise.sources.tables import open_tables

MART_DEFINITIONS = {
    "daily_sales_agg": "daily_sales_mart",
    "store_summary": "store_summary_mart",
    "category_summary": "category_summary_mart",
    "eda_findings": "eda_report",
    "eda_outliers": "revenue_outliers",
}


def test_refresh_recovers_from_crash_on_rerun(spark, awkward, warehouse):
    with simulate_crash_on_write("store_summary"):
        plans.refresh_warehouse(spark, awkward, warehouse.root)
    assert_matches_definition(
        plans.refresh_warehouse(spark, awkward, warehouse.root),
        "refresh_warehouse",
        awkward,
    )
    for table, definition in MART_DEFINITIONS.items():
        assert_matches_definition(warehouse.read(table), definition, awkward)
    for view in ("store_performance", "product_profitability", "reorder_alerts"):
        assert all(
            warehouse.root in file for file in spark.table(f"vw_{view}").inputFiles()
        )
        assert_matches_definition(spark.table(f"vw_{view}"), f"{view}_view", awkward)
    assert collect_sorted_rows(
        refresh.refresh_history(spark, warehouse.root).select(
            "run_no", "step", "status", "tables_written"
        )
    ) == [
        (1, "eda", "failed", None),
        (1, "forecast", "not_started", None),
        (1, "load", "ok", 6),
        (2, "eda", "ok", 3),
        (2, "forecast", "ok", 1),
        (2, "load", "ok", 6),
    ]


def test_repeated_refreshes_accumulate_only_run_log_files(
    spark, make_tables, warehouse
):
    data_dir = make_tables(fact_sales=[make_sale()])
    scratch_files = list_data_files(shared_folder(spark))
    file_counts = set()
    for _ in range(3):
        plans.refresh_warehouse(spark, data_dir, warehouse.root)
        file_counts.add(
            len(
                list_data_files(warehouse.root)
                - list_data_files(warehouse.path(RUN_LOG))
            )
        )
    assert (
        len(file_counts) == 1 and list_data_files(shared_folder(spark)) == scratch_files
    )
    assert [
        spark.read.parquet(warehouse.path(mart)).count() for mart in exploration.MARTS
    ] == [1, 1, 1]


def test_interrupted_step_is_reported_as_unfinished(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), Run(refresh.REFRESH, warehouse).step(
        "load", []
    ):
        raise KeyboardInterrupt
    assert (
        collect_as_dict(
            refresh.refresh_history(spark, warehouse.root), "step", "status"
        )["load"]
        == "unfinished"
    )


def test_failed_step_is_logged_and_aborts_refresh(
    spark, make_tables, warehouse, monkeypatch
):
    def fail(*args):
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(refresh, "publish_exploration", fail)
    with pytest.raises(RuntimeError, match="made-up failure"):
        plans.refresh_warehouse(
            spark, make_tables(fact_sales=[make_sale()]), warehouse.root
        )
    assert warehouse.table_names() == sorted([*STAR_SCHEMAS, RUN_LOG])
    log_df = (
        warehouse.read(RUN_LOG)
        .where("started_at <= ended_at")
        .select("step", "status", "error")
        .distinct()
    )
    assert collect_sorted_rows(log_df) == [
        ("eda", "failed", "RuntimeError: made-up failure"),
        ("load", "ok", None),
    ]


def test_exceeding_unmatched_sales_threshold_leaves_marts_unchanged(
    spark, make_tables, warehouse
):
    unmatched_sale = make_sale(2, product_id=404)
    plans.eda_report(
        spark,
        make_tables(fact_sales=[make_sale(), unmatched_sale]),
        warehouse.root,
        max_unmatched_pct=50,
    )
    invalid_data_dir = make_tables(
        fact_sales=[make_sale(revenue=99), unmatched_sale, unmatched_sale]
    )
    with pytest.raises(exploration.QualityError, match="2 of 3 sales"):
        plans.eda_report(spark, invalid_data_dir, warehouse.root, max_unmatched_pct=50)
    assert collect_as_dict(
        warehouse.read("store_summary"), "store_id", "total_revenue"
    ) == {1: 10}


def test_eda_summary_preserves_line_order(spark, make_tables, warehouse):
    data_dir = make_tables(
        dim_store=[make_store(1, region="East"), make_store(2, region="West")],
        fact_sales=[make_sale(1), make_sale(2, store_id=2, revenue=1234.5, cost=None)],
    )
    plans.eda_report(spark, data_dir, warehouse.root)
    lines = [
        " ".join(row.value.split())
        for row in warehouse.read(exploration.SUMMARY).collect()
    ]
    assert [line for line in lines if line in exploration.HEADINGS.values()] == list(
        exploration.HEADINGS.values()
    )
    heading_index = lines.index("Revenue by region")
    assert lines[heading_index + 1 : heading_index + 3] == ["West 1,234.5", "East 10"]
    assert {"sales_rows 2", "cost 1", "revenue 0", "discount_quantity undefined"} < set(
        lines
    )


def test_executive_summary_publishes_supporting_tables(spark, awkward, warehouse):
    plans.executive_summary(spark, awkward, warehouse.root)
    assert len(warehouse.table_names()) == 5
    for table in warehouse.table_names():
        assert_matches_definition(warehouse.read(table), table, awkward)


def test_executive_summary_filters_by_quarter_and_breaks_ties_by_name(
    spark, make_tables
):
    q2_start = date(2023, 4, 1)
    data_dir = make_tables(
        dim_store=[
            make_store(1, region="east"),
            make_store(2, region="West"),
            make_store(3, region=None),
        ],
        fact_sales=[
            make_sale(date_id=q2_start),
            make_sale(date_id=q2_start, store_id=2),
            make_sale(date_id=q2_start, store_id=3, revenue=30),
            make_sale(),
        ],
    )
    summary = plans.executive_summary(spark, data_dir, year=2023, quarter=2).first()
    assert (summary.total_revenue, summary.total_transactions, summary.top_region) == (
        50,
        3,
        "West",
    )


def test_dashboard_refresh_publishes_all_pages(spark, awkward, warehouse):
    manifest = plans.dashboard_refresh(spark, awkward, warehouse.root).collect()
    assert len({row.page for row in manifest}) == 6
    assert sorted(row.table_name for row in manifest) == warehouse.table_names()
    for row in manifest:
        table = warehouse.read(row.table_name)
        assert table.count() == row.row_count > 0
        if row.table_name in DEFINITIONS:
            assert_matches_definition(table, row.table_name, awkward)
    snapshot_reports = {
        "current_reorder_alerts": "reorder_alerts_view",
        "current_dead_stock": "dead_stock_value",
    }
    for table, report in snapshot_reports.items():
        snapshot_sql = DEFINITIONS[report].replace(
            "fact_inventory", f"({DEFINITIONS['latest_counts']})"
        )
        assert_same_rows(warehouse.read(table), run_sql(awkward, snapshot_sql))


def test_nightly_update_matches_full_rebuild_after_crashes(spark, awkward, warehouse):
    for table, write_number, crash_after_write in (
        ("fact_inventory", 2, True),
        ("daily_totals", 2, False),
    ):
        with simulate_crash_on_write(table, write_number, crash_after_write):
            plans.nightly_warehouse_update(spark, awkward, warehouse.root)
    overview_df = plans.nightly_warehouse_update(spark, awkward, warehouse.root, runs=1)
    assert_matches_definition(overview_df, "nightly_warehouse_update", awkward)
    for table in exploration.MARTS:
        assert_same_rows(
            warehouse.read(table),
            getattr(sales, MART_DEFINITIONS[table])(spark, warehouse.root),
        )


def test_nightly_update_ingests_only_new_files_from_landing_dir(
    spark, make_tables, warehouse, tmp_path
):
    plans.nightly_warehouse_update(
        spark,
        make_tables(fact_sales=[make_sale()], fact_inventory=[make_stock_count()]),
        warehouse.root,
    )
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    for landing_dir, category in ((first_dir, "Games"), (second_dir, "Books")):
        landing_dir.mkdir()
        write_csv(
            landing_dir / f"dim_product_{category}.csv",
            "dim_product",
            [to_csv_line("dim_product", make_product(category=category))],
        )
    write_csv(
        second_dir / "fact_inventory.csv",
        "fact_inventory",
        [to_csv_line("fact_inventory", make_stock_count(2, stock_on_hand=6))],
    )
    for landing_dir in (first_dir, second_dir, first_dir):
        overview_df = plans.nightly_warehouse_update(
            spark, str(landing_dir), warehouse.root
        )
    assert (
        collect_sorted_rows(overview_df) == [(1, "Books", 1, 10, 1, 8, 1, 1, 1)]
        and warehouse.read(CURRENT_ALERTS).count() == 1
    )


def test_exports_are_overwritten_and_empty_export_keeps_header(
    spark, make_tables, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    stores = [make_store(1), make_store(2, store_name=' two,\n"lines"')]
    for store_id in (1, 2):
        plans.publish_bi_exports(
            spark,
            make_tables(dim_store=stores, fact_sales=[make_sale(store_id=store_id)]),
            str(tmp_path),
        )
    (summary_path,), (forecast_path,) = (
        list_data_files(tmp_path / f"{name}.csv")
        for name in ("store_summary", "forecast_output")
    )
    with summary_path.open(newline="") as file:
        assert [row["store_name"] for row in csv.DictReader(file)] == [' two,\n"lines"']
    assert (
        forecast_path.read_text().startswith("date_id,category,")
        and (tmp_path / "notes.txt").read_text() == "mine"
    )


def test_published_views_persist_across_sessions_and_reflect_table_updates(
    spark, awkward, make_tables, tmp_path
):
    plans.publish_catalog(
        spark, make_tables(fact_sales=[make_sale()]), str(tmp_path), "shop"
    )
    spark.range(1).write.saveAsTable("shop.own_table")
    plans.publish_catalog(spark, awkward, str(tmp_path), "shop")
    new_session = spark.newSession()
    for view in ("store_performance", "product_profitability", "reorder_alerts"):
        assert_matches_definition(
            new_session.table(f"shop.vw_{view}"), f"{view}_view", awkward
        )
    assert new_session.table("shop.own_table").count() == 1


def test_csv_round_trip_preserves_multiline_names(
    spark, make_tables, warehouse, tmp_path
):
    names = ["a\nb", "\n", ' "q",\\ \r\nü ', "x\r", None]
    tables = open_tables(
        spark,
        make_tables(
            dim_product=[
                make_product(product_id, product_name=name)
                for product_id, name in enumerate(names)
            ]
        ),
    )
    assert_same_rows(
        copy_through_csv(tables, str(tmp_path), warehouse).products, tables.products
    )
    assert_same_rows(open_tables(spark, str(tmp_path)).products, tables.products)
