"""Tests for deterministic sampling of model training data."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import xxhash64

from tests.support import collect_sorted_rows
from tillwise.llm.corpus import deterministic_sample


@pytest.mark.parametrize("partitions", [1, 40])
def test_sample_selects_smallest_hashes_regardless_of_partitioning(spark, partitions):
    df = spark.range(50_000, numPartitions=partitions)
    assert collect_sorted_rows(
        deterministic_sample(df, "id", 25)
    ) == collect_sorted_rows(df.orderBy(xxhash64("id")).limit(25))


def test_sample_of_small_table_returns_all_distinct_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    assert collect_sorted_rows(deterministic_sample(df, "id", 10)) == [
        (1,),
        (2,),
        (None,),
    ]
    assert collect_sorted_rows(deterministic_sample(df.where("false"), "id", 10)) == []
