"""Tests that loads and merges are idempotent and independent of how the input is batched."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests import samples
from tests.samples import (
    DAY,
    to_csv_line,
    make_delivery,
    make_file_lines,
    make_product,
    make_sale,
    make_stock_count,
    write_csv,
)
from tests.support import (
    DEFINITIONS,
    assert_matches_definition,
    assert_same_rows,
    collect_as_dict,
    list_data_files,
    get_physical_plan,
    capture_writes,
    collect_sorted_rows,
    run_sql,
    simulate_crash_on_write,
)
from tillwise import ingest
from tillwise.ingest.csv_load import LOAD_LOG, REJECTED_LINES
from tillwise.ingest.daily_mart import CURRENT_DAILY_SALES, REFRESH_AUDIT
from tillwise.ingest.merges import REJECTED_INVENTORY_LINES, REJECTED_PRODUCT_LINES
from tillwise.ingest.sales_feed import DELIVERY_LOG, MERGE_STAGING
from tillwise.operators import joins
from tillwise.sales import daily_sales_mart
from tillwise.sources.schemas import MONTH_PARTITION, SALES_COLUMNS, STAR_SCHEMAS
from tillwise.sources.tables import Tables, load_star_tables, open_tables

MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)


def with_feed_subset(tables: Tables, subset_id: int) -> Tables:
    """Return the tables with the sales feed filtered to a third of its rows, drawn from all nightly deliveries."""
    return tables.replacing(
        sales_feed=tables["sales_feed"].where(col("delivery_id") % 3 == subset_id)
    )


def get_expected_rejected_lines(folder: str, table: str):
    return run_sql(
        folder,
        f"SELECT * FROM ({DEFINITIONS['quarantine_csv_lines']}) WHERE target_table = '{table}'",
    )


def dates_rebuilt(warehouse) -> list[int]:
    """Return the number of dates rebuilt by each incremental mart refresh, excluding full builds."""
    return [
        row.dates_rebuilt
        for row in warehouse.read(REFRESH_AUDIT)
        .dropna(subset="dates_rebuilt")
        .orderBy("refreshed_at")
        .collect()
    ]


def test_csv_load_is_idempotent_and_appends_to_load_log(spark, awkward, warehouse):
    ingest.load_csv_drop(spark, awkward, warehouse.root)
    report = ingest.load_csv_drop(spark, awkward, warehouse.root)
    assert_matches_definition(report, "load_csv_drop", awkward)
    assert collect_sorted_rows(
        warehouse.row_counts(STAR_SCHEMAS)
    ) == collect_sorted_rows(report.select("table_name", "loaded_rows"))
    typed_sales = run_sql(awkward, DEFINITIONS["load_sales_csv"]).drop_columns(
        ["line_id", "file_name"]
    )
    assert_same_rows(open_tables(spark, warehouse.root).sales, typed_sales)
    assert warehouse.read(REJECTED_LINES).count() == sum(
        collect_as_dict(report, "table_name", "rejected_rows").values()
    )
    assert warehouse.read(LOAD_LOG).count() == 12


def test_loads_csv_files_from_drop_folder(spark, tmp_path, warehouse):
    rows_by_table = samples.make_default_dimensions() | {
        "fact_sales": [make_sale(1), make_sale(2)],
        "fact_inventory": [make_stock_count()],
    }
    for table, rows in rows_by_table.items():
        write_csv(
            tmp_path / f"{table}.csv", table, [to_csv_line(table, row) for row in rows]
        )
    write_csv(
        tmp_path / "fact_sales_late.csv",
        "fact_sales",
        [to_csv_line("fact_sales", make_sale(3)), "", "4,made up"],
    )
    loaded_counts = collect_as_dict(
        ingest.load_csv_drop(spark, str(tmp_path), warehouse.root),
        "table_name",
        "loaded_rows",
    )
    assert loaded_counts == {
        table: len(rows) for table, rows in rows_by_table.items()
    } | {"fact_sales": 3}
    assert collect_sorted_rows(warehouse.read(REJECTED_LINES).drop("line_id")) == [
        ("fact_sales", "fact_sales_late.csv", 4, "4,made up", "field_count")
    ]


def test_catalog_merge_is_idempotent(spark, awkward, warehouse):
    first_run = ingest.merge_product_catalog(spark, awkward, warehouse.root)
    with simulate_crash_on_write("dim_product", 2):
        ingest.merge_product_catalog(spark, awkward, warehouse.root)
    second_run = ingest.merge_product_catalog(spark, awkward, warehouse.root)
    assert_same_rows(second_run, first_run.withColumn("action", lit("unchanged")))
    assert_same_rows(warehouse.read("dim_product"), first_run.drop("action"))
    assert_same_rows(
        warehouse.read(REJECTED_PRODUCT_LINES),
        get_expected_rejected_lines(awkward, "dim_product"),
    )


def test_inventory_merge_is_idempotent_after_crash(spark, awkward, warehouse):
    with simulate_crash_on_write("fact_inventory", 2):
        ingest.merge_inventory_counts(spark, awkward, warehouse.root)
    first_run = ingest.merge_inventory_counts(spark, awkward, warehouse.root)
    assert_matches_definition(first_run, "merge_inventory_counts", awkward)
    files = list_data_files(warehouse.path("fact_inventory"))
    second_run = ingest.merge_inventory_counts(spark, awkward, warehouse.root)
    assert collect_sorted_rows(second_run) == [
        (day, existing + inserted, 0)
        for day, existing, inserted in collect_sorted_rows(first_run)
    ]
    assert list_data_files(warehouse.path("fact_inventory")) == files
    assert_same_rows(
        warehouse.read(REJECTED_INVENTORY_LINES),
        get_expected_rejected_lines(awkward, "fact_inventory"),
    )


def test_inventory_merge_inserts_only_new_counts_across_batches(
    spark, make_tables, warehouse
):
    first_batch = [make_stock_count(2, stock_on_hand=20)]
    second_batch = [
        make_stock_count(2, stock_on_hand=99),
        make_stock_count(3, stock_on_hand=30),
    ]
    for counts in (first_batch, second_batch):
        csv_lines = make_file_lines(
            "fact_inventory", [to_csv_line("fact_inventory", count) for count in counts]
        )
        folder = make_tables(
            fact_inventory=[make_stock_count(1, stock_on_hand=10)], csv_lines=csv_lines
        )
        ingest.merge_inventory_counts(spark, folder, warehouse.root)
    merged = warehouse.read("fact_inventory")
    assert collect_sorted_rows(merged.select("inventory_id", "stock_on_hand")) == [
        (1, 10),
        (2, 20),
        (3, 30),
    ]


def test_extend_calendar_does_not_duplicate_dates(spark, make_tables, warehouse):
    early_date = date(2022, 12, 31)
    late_date = date(2025, 10, 3)
    folder = make_tables(
        fact_sales=[make_sale(date_id=early_date)],
        sales_feed=[make_delivery(1, 1, date_id=late_date)],
    )
    assert ingest.extend_calendar(spark, folder, warehouse.root).count() == 2 * 365
    assert ingest.extend_calendar(spark, folder, warehouse.root).count() == 0
    date_rows = [
        row.asDict() for row in warehouse.read("dim_date").orderBy("date_id").collect()
    ]
    assert date_rows == [
        samples.make_date_row(day)
        for day in samples.date_range(date(2022, 1, 1), 1096 + 2 * 365)
    ]


@pytest.mark.parametrize("already_loaded", [False, True])
def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward, warehouse, already_loaded
):
    tables = open_tables(spark, awkward)
    if already_loaded:
        load_star_tables(tables, warehouse, ["fact_sales"])
    with simulate_crash_on_write("fact_sales", after=already_loaded):
        ingest.upsert_sales_feed(spark, with_feed_subset(tables, 1), warehouse.root)
    for subset_id in (2, 0, 1, 2):
        merged = ingest.upsert_sales_feed(
            spark, with_feed_subset(tables, subset_id), warehouse.root
        )
    assert_matches_definition(merged, "upsert_sales_feed", awkward)
    assert spark.read.parquet(warehouse.path("fact_sales")).columns == [
        *SALES_COLUMNS,
        MONTH_PARTITION,
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 3])
def test_large_upsert_replaces_duplicate_moved_and_undated_sales_after_crash(
    spark, make_tables, warehouse, at_scale, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    new_date = date(2024, 12, 1)
    existing = [
        (1, DAY),
        (1, DAY),
        (2, DAY),
        (2, DAY),
        (2, MARCH_1),
        (2, None),
        (3, None),
        (4, MARCH_2),
        (5, DAY),
    ]
    incoming = [
        (2, new_date),
        (6, MARCH_2),
        (7, None),
        (8, DAY),
        (5, DAY),
        (6, new_date),
        (9, new_date),
    ]
    sales = [make_sale(transaction_id, date_id=day) for transaction_id, day in existing]
    feed = [
        make_delivery(night, transaction_id, night, date_id=day, revenue=25)
        for night, (transaction_id, day) in enumerate(incoming)
    ]
    with simulate_crash_on_write("fact_sales", after=True):
        ingest.upsert_sales_feed(
            spark, make_tables(fact_sales=sales, sales_feed=feed[:4]), warehouse.root
        )
    folder = make_tables(fact_sales=sales, sales_feed=feed)
    assert_matches_definition(
        ingest.upsert_sales_feed(spark, folder, warehouse.root),
        "upsert_sales_feed",
        folder,
    )


@pytest.mark.parametrize(
    "next_job", [ingest.upsert_sales_feed, ingest.incremental_daily_sales_mart]
)
def test_recovers_partition_deleted_by_interrupted_merge(
    spark, make_tables, warehouse, next_job
):
    folder = make_tables(
        fact_sales=[make_sale(1), make_sale(2), make_sale(3, date_id=MARCH_1)],
        sales_feed=[make_delivery(1, 3, revenue=25)],
    )
    load_star_tables(open_tables(spark, folder), warehouse, ["fact_sales"])
    with simulate_crash_on_write("fact_sales"):
        ingest.upsert_sales_feed(spark, folder, warehouse.root)
    # Simulate an interrupted partition overwrite: Spark has deleted the old files but not yet moved the new ones in.
    (november_file,) = list_data_files(
        warehouse.path("fact_sales", f"{MONTH_PARTITION}=2024-11-01")
    )
    november_file.unlink()
    next_job(spark, folder, warehouse.root)
    stored = warehouse.read("fact_sales").select("transaction_id", "date_id", "revenue")
    assert collect_sorted_rows(stored) == [(1, DAY, 10), (2, DAY, 10), (3, DAY, 25)]
    assert not list_data_files(warehouse.path(MERGE_STAGING))


def test_upsert_rewrites_only_affected_partitions(spark, make_tables, warehouse):
    months = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    folder = make_tables(
        fact_sales=[
            make_sale(transaction_id, date_id=month)
            for transaction_id, month in enumerate(months[:3])
        ],
        sales_feed=[make_delivery(1, 1, date_id=months[3])],
    )
    load_star_tables(open_tables(spark, folder), warehouse, ["fact_sales"])
    january_file, _, march_file = sorted(list_data_files(warehouse.root))
    merged = ingest.upsert_sales_feed(spark, folder, warehouse.root)
    assert collect_as_dict(merged, "date_id", "action") == {
        months[0]: "kept",
        months[2]: "kept",
        months[3]: "updated",
    }
    assert {january_file, march_file} < list_data_files(warehouse.root)


def test_mart_matches_full_rebuild_regardless_of_delivery_order(
    spark, awkward, warehouse
):
    tables = open_tables(spark, awkward)
    for subset_id in (2, 0, 2, 1):
        mart = ingest.incremental_daily_sales_mart(
            spark, with_feed_subset(tables, subset_id), warehouse.root, batches=1
        )
    assert_matches_definition(mart, "incremental_daily_sales_mart", awkward)
    assert len(dates_rebuilt(warehouse)) == 3


def test_mart_resumes_interrupted_batch(spark, awkward, warehouse):
    with simulate_crash_on_write(DELIVERY_LOG, 2, after=True):
        ingest.incremental_daily_sales_mart(spark, awkward, warehouse.root)
    assert len(dates_rebuilt(warehouse)) == 1
    mart = ingest.incremental_daily_sales_mart(spark, awkward, warehouse.root)
    assert_matches_definition(mart, "incremental_daily_sales_mart", awkward)
    applied_count = (
        warehouse.read(REFRESH_AUDIT).agg(F.sum("delivered_rows")).first()[0]
    )
    assert applied_count == open_tables(spark, awkward)["sales_feed"].count()


def test_date_correction_rebuilds_only_old_and_new_dates(spark, make_tables, warehouse):
    unaffected_date = date(2024, 12, 16)
    new_date = date(2025, 1, 17)
    sales = [make_sale(1, date_id=DAY), make_sale(2, date_id=unaffected_date)]
    ingest.incremental_daily_sales_mart(
        spark, make_tables(fact_sales=sales), warehouse.root
    )
    unaffected_files = list_data_files(
        warehouse.path(CURRENT_DAILY_SALES, f"{MONTH_PARTITION}=2024-12-01")
    )
    corrected_folder = make_tables(
        fact_sales=sales, sales_feed=[make_delivery(1, 1, date_id=new_date, revenue=25)]
    )
    mart = ingest.incremental_daily_sales_mart(spark, corrected_folder, warehouse.root)
    assert collect_as_dict(mart, "date_id", "total_revenue") == {
        unaffected_date: 10,
        new_date: 25,
    }
    assert unaffected_files and unaffected_files < list_data_files(warehouse.root)
    assert dates_rebuilt(warehouse) == [2]


def test_correction_rebuilds_only_dates_of_replaced_and_new_versions(
    spark, make_tables, warehouse
):
    first_date, second_date, stale_date = (DAY.replace(day=day) for day in (20, 21, 22))
    feed = [
        make_delivery(1, 1, 1, date_id=first_date),
        make_delivery(2, 1, 2, date_id=second_date),
        make_delivery(3, 1, 0, date_id=stale_date),
    ]
    for row in feed:
        folder = make_tables(fact_sales=[make_sale(1)], sales_feed=[row])
        mart = ingest.incremental_daily_sales_mart(spark, folder, warehouse.root)
    assert collect_as_dict(mart, "date_id", "transactions") == {second_date: 1}
    assert dates_rebuilt(warehouse) == [2, 2, 0]


def test_nightly_batch_is_applied_to_loaded_warehouse(
    spark, make_tables, warehouse, tmp_path
):
    initial_tables = open_tables(
        spark,
        make_tables(
            fact_sales=[make_sale(1), make_sale(2)],
            fact_inventory=[make_stock_count(1)],
        ),
    )
    load_star_tables(initial_tables, warehouse)
    drop_folder = tmp_path / "drop"
    new_year_date = date(2026, 1, 2)
    feed = [make_delivery(1, 2, date_id=new_year_date, product_id=9, revenue=7)]
    samples.write_table(drop_folder / "sales_feed.parquet", "sales_feed", feed)
    write_csv(
        drop_folder / "dim_product_1.csv",
        "dim_product",
        [to_csv_line("dim_product", samples.make_product(9))],
    )
    write_csv(
        drop_folder / "fact_inventory_1.csv",
        "fact_inventory",
        [to_csv_line("fact_inventory", make_stock_count(2))],
    )

    for job in (
        ingest.merge_product_catalog,
        ingest.merge_inventory_counts,
        ingest.extend_calendar,
        ingest.incremental_daily_sales_mart,
        ingest.upsert_sales_feed,
    ):
        job(spark, str(drop_folder), warehouse.root)

    mart = warehouse.read(CURRENT_DAILY_SALES).drop(MONTH_PARTITION)
    assert collect_as_dict(mart, "date_id", "total_revenue") == {
        DAY: 10,
        new_year_date: 7,
    }
    assert_same_rows(mart, daily_sales_mart(spark, warehouse.root))
    assert warehouse.read("fact_inventory").count() == 2
    assert ingest.extend_calendar(spark, warehouse.root, warehouse.root).isEmpty()


@pytest.fixture
def loaded(spark, make_tables, warehouse):
    """Return a warehouse with March sales of two products, one May sale, and the daily mart already built."""
    sales = [
        make_sale(1, date_id=MARCH_1),
        make_sale(2, date_id=MARCH_2, product_id=2, revenue=500),
        make_sale(3, date_id=date(2024, 5, 5)),
    ]
    folder = make_tables(fact_sales=sales)
    load_star_tables(open_tables(spark, folder), warehouse)
    ingest.incremental_daily_sales_mart(spark, folder, warehouse.root)
    return warehouse


def make_drop_folder(folder, *feed: dict) -> str:
    samples.write_table(folder / "sales_feed.parquet", "sales_feed", feed)
    return str(folder)


def test_category_change_restates_history_of_changed_product_only(
    spark, loaded, tmp_path
):
    drop_folder = make_drop_folder(tmp_path, make_delivery(1, 9, date_id=MARCH_2))
    write_csv(
        tmp_path / "dim_product.csv",
        "dim_product",
        [to_csv_line("dim_product", make_product(1, category="Games"))],
    )
    ingest.merge_product_catalog(spark, drop_folder, loaded.root)
    mart = ingest.incremental_daily_sales_mart(spark, drop_folder, loaded.root)
    march_sales = mart.where("month(date_id) = 3").select(
        "date_id", "category", "total_revenue"
    )
    assert collect_sorted_rows(march_sales) == [
        (MARCH_1, "Games", 10),
        (MARCH_2, "Games", 10),
        (MARCH_2, "Toys", 500),
    ]
    ingest.upsert_sales_feed(spark, drop_folder, loaded.root)
    assert_same_rows(mart, daily_sales_mart(spark, loaded.root))


def test_mart_does_not_double_count_sale_already_moved_by_upsert(
    spark, loaded, tmp_path
):
    drop_folder = make_drop_folder(tmp_path, make_delivery(1, 1, date_id=MARCH_2))
    ingest.upsert_sales_feed(spark, drop_folder, loaded.root)
    mart = ingest.incremental_daily_sales_mart(spark, drop_folder, loaded.root)
    assert collect_as_dict(mart, "date_id", "total_revenue") == {
        MARCH_2: 510,
        date(2024, 5, 5): 10,
    }


def test_late_correction_scans_only_affected_partitions(spark, loaded, tmp_path):
    drop_folder = make_drop_folder(
        tmp_path, make_delivery(1, 1, date_id=MARCH_1, revenue=11), make_delivery(2, 9)
    )
    with capture_writes() as written_dfs:
        ingest.incremental_daily_sales_mart(spark, drop_folder, loaded.root)
    (plan,) = (
        get_physical_plan(df) for df in written_dfs if "total_revenue" in df.columns
    )
    (scan,) = (node for node in plan.split("\n\n") if "/fact_sales]" in node)
    assert set(re.findall(r"\d+-\d+-01", re.search("PartitionFilters.*", scan)[0])) == {
        "2024-03-01",
        "2024-11-01",
    }


def test_mart_reflects_sales_reload_and_store_change(
    spark, loaded, make_tables, tmp_path
):
    new_tables = open_tables(
        spark,
        make_tables(
            fact_sales=[make_sale(7)], dim_store=[samples.make_store(1, region="South")]
        ),
    )
    for table, region in (("fact_sales", "North"), ("dim_store", "South")):
        load_star_tables(new_tables, loaded, [table])
        mart = ingest.incremental_daily_sales_mart(
            spark, make_drop_folder(tmp_path), loaded.root
        )
        assert collect_sorted_rows(mart.select("date_id", "region")) == [(DAY, region)]


def test_late_arriving_file_turns_unchanged_record_into_new_version(
    spark, make_tables, warehouse
):
    for night, price in ((5, 10), (2, 12), (5, 10)):
        csv_lines = make_file_lines(
            "dim_product",
            [to_csv_line("dim_product", make_product(1, unit_price=price)), "made up"],
            night=night,
        )
        history = ingest.product_history(
            spark,
            make_tables(dim_product=[make_product(1)], csv_lines=csv_lines),
            warehouse.root,
        )
    increase_date = date(2024, 11, 18)
    decrease_date = date(2024, 11, 21)
    assert collect_sorted_rows(
        history.select(
            "version_no", "unit_price", "valid_from", "valid_to", "is_current"
        )
    ) == [
        (1, 10, None, increase_date, False),
        (2, 12, increase_date, decrease_date, False),
        (3, 10, decrease_date, None, True),
    ]
    assert warehouse.read(REJECTED_PRODUCT_LINES).count() == 2
