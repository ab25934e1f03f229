"""Tests that the distributed operators match their simple reference implementations."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc_nulls_last,
    explode,
    lit,
    ntile,
    rank,
    sequence,
    when,
)

from tests.support import assert_same_rows, sort_rows, collect_sorted_rows
from tillwise.operators.execution import run_concurrently, materialize
from tillwise.operators.joins import (
    pair_group_members,
    fits_broadcast,
    has_hot_key,
    lookup_join,
    aggregate_with_dimension,
)
from tillwise.operators.ordered import (
    histogram,
    quantiles,
    rank_within_groups,
    ntile_bucket,
)
from tillwise.operators.versions import (
    get_latest_records,
    get_earliest_records,
    to_signed_deltas,
    compute_changes,
    semi_join_batch,
)
from tillwise.sources.tables import open_tables


@pytest.fixture(scope="module")
def amounts(spark):
    """Return three groups with ties, nulls, mixed signs, adjacent cent values and amounts beyond double precision."""
    rng = random.Random(3)
    cents = [
        None,
        0,
        0,
        1,
        -1,
        10**17,
        10**17 + 1,
        *range(99_990, 100_010),
        *rng.sample(range(-9999, 10**6), 150),
    ]
    samples = [
        (row_id, rng.choice(["a", "b", None]), rng.choice(cents))
        for row_id in range(900)
    ]
    rows = [
        (row_id, group, None if value is None else Decimal(value) / 100)
        for row_id, group, value in samples
    ]
    return materialize(
        spark.createDataFrame(rows, "id int, label string, amount decimal(18,2)")
    )


@pytest.mark.parametrize("by", [["label"], []])
def test_rank_within_groups_matches_window_functions(amounts, by):
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(desc_nulls_last("amount"))
    expected_df = amounts.select(
        "*",
        *(function.over(ordered_window) for function in (rank(), dense_rank())),
        count("*").over(group_window),
        *(F.sum("amount").over(window) for window in (ordered_window, group_window)),
    )
    assert collect_sorted_rows(
        rank_within_groups(amounts, by, "amount")
    ) == collect_sorted_rows(expected_df)


def test_quantiles_match_numpy(amounts):
    probabilities = {
        "least": 0.0,
        "tenth": 0.1,
        "quarter": 0.25,
        "half": 0.5,
        "most": 0.999,
        "greatest": 1.0,
    }
    rows = amounts.dropna(subset="amount").collect()
    results = quantiles(
        histogram(amounts, ["label"], "amount"), ["label"], "amount", probabilities
    ).collect()
    assert len(results) == 3
    for label, *actual in results:
        values = [float(row.amount) for row in rows if row.label == label]
        expected = np.quantile(values, list(probabilities.values()))
        assert [float(value) for value in actual] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("tiles", [1, 4, 10])
def test_ntile_bucket_matches_spark_ntile(spark, tiles):
    df = spark.range(1, 45).select(
        col("id").alias("size"), explode(sequence(lit(0), col("id") - 1))
    )
    spark_ntile = ntile(tiles).over(Window.partitionBy("size").orderBy("col"))
    comparison_df = df.select(ntile_bucket(col("col"), col("size"), tiles), spark_ntile)
    assert all(actual == expected for actual, expected in comparison_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_with_hot_keys_matches_standard_join(spark, awkward, at_scale, how):
    tables = open_tables(spark, awkward)
    products_df = tables.products.select("product_id", "category")
    assert not fits_broadcast(products_df)
    assert_same_rows(
        lookup_join(tables.sales, products_df, "product_id", how),
        tables.sales.join(products_df, "product_id", how),
    )


def test_has_hot_key_flags_only_frequent_keys(spark):
    id_col = col("id")
    df = spark.range(90_000).withColumn(
        "key", when(id_col % 3 == 0, -1).when(id_col % 3 == 1, id_col)
    )
    assert collect_sorted_rows(
        df.where(has_hot_key(df, "key")).select("key").distinct()
    ) == [(-1,), (None,)]
    assert has_hot_key(df, "id") is None


@pytest.mark.parametrize("wanted", [slice(0), slice(1), slice(0, None, 2), slice(None)])
def test_semi_join_batch_matches_sparse_ids_across_long_range(spark, wanted):
    ids = [
        -(2**63),
        0,
        2**63 - 1,
        2**63 - 2,
        *(sign * 2**power for sign in (1, -1) for power in range(63)),
    ]
    history_df = spark.createDataFrame(zip([*ids, *ids, None]), "id long")
    batch_df = spark.createDataFrame(zip([*ids[wanted], None]), "id long")
    assert collect_sorted_rows(semi_join_batch(history_df, batch_df, "id")) == sorted(
        zip(2 * ids[wanted])
    )


def test_aggregate_with_dimension_matches_with_and_without_broadcast(
    spark, awkward, request
):
    tables = open_tables(spark, awkward)
    args = tables.sales, tables.products, ["store_id", "category"]
    measures = {"revenue": F.sum("revenue"), "sales": count("*")}
    broadcast_result_df = aggregate_with_dimension(*args, **measures)
    request.getfixturevalue("at_scale")
    assert collect_sorted_rows(
        aggregate_with_dimension(*args, **measures)
    ) == collect_sorted_rows(broadcast_result_df)


@pytest.mark.parametrize("block_size", [1, 3, 100])
def test_pair_group_members_returns_each_pair_once(spark, block_size):
    groups = {1: range(11), 2: [4], 3: [9, 2]}
    members = [(group, member) for group in groups for member in groups[group]]
    df = spark.createDataFrame(members, "team int, member int")
    pairs_df = pair_group_members(df, "team", "member", block_size).select(
        "team", "a.member", "b.member"
    )
    expected = [
        (group, *pair)
        for group in groups
        for pair in combinations(sorted(groups[group]), 2)
    ]
    assert collect_sorted_rows(pairs_df) == sort_rows(expected)


def test_latest_and_earliest_records_preserve_full_rows(spark):
    versions = [("a", 1, 1), (None, 1, 3), ("c", 1, 2), ("d", 2, 1)]
    df = spark.createDataFrame(versions, "text string, key int, version int")
    assert collect_sorted_rows(get_latest_records(df, ["key"], ["version"])) == [
        ("d", 2, 1),
        (None, 1, 3),
    ]
    assert collect_sorted_rows(get_earliest_records(df, ["key"], ["version"])) == [
        ("a", 1, 1),
        ("d", 2, 1),
    ]


def test_compute_changes_skips_duplicate_and_stale_rows(spark):
    existing_df = spark.createDataFrame(
        [(1, 1), (1, 2), (2, 5), (3, 5), (9, 1)], "key int, version int"
    )
    batch_df = spark.createDataFrame(
        [(1, 3), (1, 4), (2, 5), (3, 4), (4, 1)], "key int, version int"
    )
    changes_df = compute_changes(existing_df, batch_df, "key", ["version"])
    assert collect_sorted_rows(
        changes_df.select("key", "before.version", "after.version")
    ) == [(1, 2, 4), (4, None, 1)]
    assert collect_sorted_rows(to_signed_deltas(changes_df)) == [
        (1, 1),
        (2, -1),
        (4, 1),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
