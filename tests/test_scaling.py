"""Scalability tests covering column and partition pruning, pre-aggregation and data skew."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id, when

from tests.samples import make_delivery, make_sale, make_stock_count
from tests.support import (
    assert_matches_definition,
    list_data_files,
    get_physical_plan,
    capture_writes,
)
from tillwise import ingest, inventory, plans, sales
from tillwise.catalog import JOBS
from tillwise.operators import execution, joins
from tillwise.operators.ordered import rank_within_groups, running_totals
from tillwise.operators.versions import prune_by_key_ranges
from tillwise.sources.tables import load_star_tables, open_tables


def find_sales_scans(rows: DataFrame) -> list[str]:
    """Return the physical plan nodes that scan the sales table."""
    return [
        node
        for node in get_physical_plan(rows).split("\n\n")
        if re.search(r"Location: .*fact_sales", node)
    ]


def find_full_sales_shuffles(rows: DataFrame) -> list[str]:
    shuffles = (
        node
        for node in get_physical_plan(rows).split("\n\n")
        if re.match(r"\s*\(\d+\) Exchange", node)
    )
    return [node for node in shuffles if "transaction_id" in node and "revenue" in node]


def largest_task_share(rows: DataFrame) -> float:
    partition_sizes = [
        size for _, size in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def without_rebalancing(settings) -> None:
    """Disable automatic broadcast joins and adaptive query execution so partitions stay as planned."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("month_over_month_growth", {"date_id", "revenue"}),
        ("seasonal_demand", {"date_id", "product_id", "quantity_sold"}),
        ("store_type_profitability", {"store_id", "revenue", "cost"}),
        ("inventory_turnover", {"product_id", "quantity_sold"}),
        (
            "dashboard_kpi_rollup",
            {"date_id", "store_id", "product_id", "quantity_sold", "revenue", "cost"},
        ),
    ],
)
def test_report_scans_sales_once_with_column_pruning(spark, tiny, name, columns):
    (scan,) = find_sales_scans(JOBS[name](spark, tiny))
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])) == columns


def test_date_filter_is_pushed_down_and_prunes_partitions(spark, tiny, warehouse):
    load_star_tables(
        open_tables(spark, tiny), warehouse, ["fact_sales", "dim_date", "dim_store"]
    )
    (scan,) = find_sales_scans(
        sales.monthly_store_report(spark, warehouse.root, 2024, 2)
    )
    assert re.search(r"PartitionFilters: .*month_start#\d+ >= 2024-02-01", scan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(date_id,2024-02-29\)", scan)


def test_reports_skip_partitions_before_lookback_window(spark, make_tables, warehouse):
    data_dir = make_tables(
        fact_sales=[make_sale(1, date_id=date(2024, 3, 1)), make_sale(2)],
        fact_inventory=[make_stock_count()],
    )
    load_star_tables(open_tables(spark, data_dir), warehouse)
    for file in list_data_files(warehouse.path("fact_sales", "month_start=2024-03-01")):
        file.write_text("corrupted on purpose, so that opening it fails")
    for name in (
        "slow_movers",
        "dead_stock_value",
        "dead_stock_threshold",
        "days_of_cover",
        "revenue_at_risk",
        "reorder_level_review",
    ):
        assert JOBS[name](spark, warehouse.root).collect()


@pytest.mark.parametrize("first_id", [0, 10**12, -(2**63)])
def test_key_range_pruning_stays_selective_with_one_old_key(spark, first_id):
    history_df = spark.range(first_id, first_id + 10**9, 1000)
    batch_df = history_df.where(
        (col("id") == first_id + 5000) | (col("id") >= first_id + 999_000_000)
    )
    assert (
        prune_by_key_ranges(history_df, batch_df, "id").count()
        == batch_df.count()
        == 1001
    )


@pytest.mark.parametrize(
    ("name", "most_scans"), [("eda_report", 2), ("enforce_sales_keys", 1)]
)
def test_job_joins_large_dimension_once_and_shuffles_full_sales_rows_once(
    spark, tiny, at_scale, name, most_scans
):
    with capture_writes() as written_dfs:
        JOBS[name](spark, tiny)
    physical_plans = list(map(get_physical_plan, written_dfs))
    assert sum("dim_product.parquet" in plan for plan in physical_plans) == 1
    assert sum(len(find_sales_scans(df)) for df in written_dfs) <= most_scans
    shuffles = [
        node
        for plan in physical_plans
        for node in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) Exchange", node)
    ]
    assert sum("transaction_id" in node and "revenue" in node for node in shuffles) == 1


@pytest.mark.parametrize("already_loaded", [False, True])
def test_large_feed_upsert_does_not_shuffle_full_sales_rows(
    spark, make_tables, warehouse, at_scale, already_loaded
):
    feed = [
        make_delivery(1, 2, revenue=25),
        make_delivery(2, 3),
        make_delivery(3, 4, date_id=date(2024, 12, 1)),
    ]
    data_dir = make_tables(fact_sales=[make_sale(1), make_sale(2)], sales_feed=feed)
    if already_loaded:
        load_star_tables(open_tables(spark, data_dir), warehouse, ["fact_sales"])
    with capture_writes() as written_dfs:
        merged_df = ingest.upsert_sales_feed(spark, data_dir, warehouse.root)
    partitioned_dfs = [df for df in written_dfs if "month_start" in df.columns]
    assert partitioned_dfs and not any(map(find_full_sales_shuffles, partitioned_dfs))
    assert not find_full_sales_shuffles(merged_df)
    assert_matches_definition(merged_df, "upsert_sales_feed", data_dir)


def test_lookup_join_by_date_shuffles_only_high_volume_dates_above_broadcast_limit(
    spark, without_rebalancing, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 20)
    df = spark.range(1000, numPartitions=10).withColumn(
        "day", expr("date_from_unix_date(int(id div 100))")
    )
    lookup_df = df.where("id % 50 = 0 OR id >= 900")
    row_partitions = (
        joins.lookup_join_by_date(df, lookup_df, "id", "day", "left")
        .select("id", spark_partition_id())
        .collect()
    )
    assert sorted(
        row_id
        for row_id, partition_id in row_partitions
        if partition_id != row_id // 100
    ) == list(range(900, 1000))


def test_upsert_sorts_small_splits_and_restores_max_partition_bytes(
    spark, make_tables, warehouse, settings, monkeypatch
):
    settings({"spark.sql.files.maxPartitionBytes": "1g"})
    monkeypatch.setattr(execution, "SORTED_SPLIT_BYTES", 2**20)
    tables = open_tables(spark, make_tables(fact_sales=[make_sale()]))
    num_files = 4 * spark.sparkContext.defaultParallelism
    replicated_df = execution.materialize(
        spark.range(num_files, numPartitions=num_files).crossJoin(
            broadcast(tables.sales)
        )
    )
    ingest.upsert_sales_feed(
        spark, tables.replacing(fact_sales=replicated_df), warehouse.root
    )
    assert len(list_data_files(warehouse.path("fact_sales"))) == num_files
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


@pytest.mark.parametrize("name", ["dashboard_kpi_rollup", "category_daily_series"])
def test_large_product_dimension_adds_no_extra_sales_scan(
    spark, tiny, at_scale, monkeypatch, name
):
    monkeypatch.setattr(
        joins, "has_hot_key", lambda *_: pytest.fail("The sales were sampled")
    )
    assert len(find_sales_scans(JOBS[name](spark, tiny))) == 1


def test_rank_limit_is_applied_before_shuffle(spark, tiny):
    assert re.search(
        r"rank\(.*\), 5, Partial",
        get_physical_plan(sales.top_products_by_category_region(spark, tiny)),
    )


def test_dashboard_refresh_shares_sales_scans(spark, tiny):
    with capture_writes() as written_dfs:
        plans.dashboard_refresh(spark, tiny)
    assert sum(len(find_sales_scans(df)) for df in written_dfs) == 4


def test_dimension_above_size_threshold_is_not_broadcast(
    spark, tiny, without_rebalancing, monkeypatch
):
    assert "BroadcastExchange" in get_physical_plan(
        inventory.supplier_stockouts(spark, tiny)
    )
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 100)
    assert "BroadcastExchange" not in get_physical_plan(
        inventory.supplier_stockouts(spark, tiny)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_avoids_partition_skew_on_hot_key(
    spark, without_rebalancing, hot_key
):
    id_col = col("id")
    skewed_df = spark.range(120_000, numPartitions=8).withColumn(
        "key", when(id_col % 3 > 0, id_col).otherwise(hot_key)
    )
    lookup_df = spark.range(120_000).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )
    assert largest_task_share(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_task_share(joins.lookup_join(skewed_df, lookup_df, "key", "left"))
        < 1 / 8
    )


def test_rank_within_groups_avoids_partition_skew_on_ties(spark, without_rebalancing):
    skewed_df = spark.range(90_000).withColumn(
        "amount", when(col("id") % 3 > 0, col("id")).otherwise(7)
    )
    assert largest_task_share(rank_within_groups(skewed_df, [], "amount")) < 1 / 6


def test_global_running_total_is_distributed_across_partitions(
    spark, without_rebalancing
):
    totals_df = running_totals(spark.range(100_000), [], "id", ["id"]).where(
        "running_id > 0"
    )
    assert largest_task_share(totals_df) < 1 / 5
