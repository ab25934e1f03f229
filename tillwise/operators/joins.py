"""Skew-resistant joins.

Every broadcast is guarded by a size check, with a fallback strategy for larger tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillwise.functions.columns import null_safe_isin, alias_columns, sum_columns

# A key is hot if sampling estimates at least this many rows. Only the most frequent hot keys are
# isolated; any beyond that cap holds under 0.1% of the rows.
HOT_KEY_ROWS = 5_000
HOT_KEY_SAMPLE = 0.01
MAX_HOT_KEYS = 1_000

PAIR_BLOCK_SIZE = 256

SMALL_TABLE_BYTES = 10 * 2**20
MAX_BROADCAST_KEYS = 1_000_000


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(table) <= threshold


def is_small(table: DataFrame) -> bool:
    """Return whether Spark's size estimate is within `SMALL_TABLE_BYTES`, regardless of the session's threshold."""
    return _estimated_bytes(table) <= SMALL_TABLE_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table `is_small`. Intended for tables that do not grow with data volume.

    Stores, suppliers, days and categories have such low cardinality that shuffling by them would leave
    most tasks idle, so the hint applies even when automatic broadcast joins are disabled.
    """
    return broadcast(table) if is_small(table) else table


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table with at most one row per key; ``how`` is inner, left, semi or anti.

    The table is broadcast if it fits the threshold. Otherwise, rows with hot keys avoid the shuffle
    by joining to a broadcast of only those keys (at most `MAX_HOT_KEYS` rows), and the evenly
    distributed remainder uses a shuffle join. Each row goes through exactly one of the two joins.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    is_hot = has_hot_key(rows, key)
    if is_hot is None:
        return rows.join(table, key, how)
    hot_joined_df = rows.where(is_hot).join(broadcast(table.where(is_hot)), key, how)
    return hot_joined_df.unionByName(rows.where(~is_hot).join(table, key, how))


def lookup_join_small(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a persisted exception list, broadcasting it if it `is_small` and using `lookup_join` otherwise."""
    return (
        rows.join(broadcast(table), key, how)
        if is_small(table)
        else lookup_join(rows, table, key, how)
    )


def lookup_join_by_date(
    rows: DataFrame, table: DataFrame, key: str, day: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that repeats each key's row for every ``day`` on which the key occurs in ``rows``.

    Dates with the fewest keys are broadcast, up to `MAX_BROADCAST_KEYS` keys in total. Only rows for the
    other dates go through `lookup_join` and may be shuffled. The number of dates is bounded by the calendar.
    """
    key_counts = dict(table.groupBy(day).count().collect())
    dates = sorted(key_counts, key=key_counts.get)
    overflow_dates = [
        date
        for date, total in zip(dates, accumulate(map(key_counts.get, dates)))
        if total > MAX_BROADCAST_KEYS
    ]
    is_overflow = null_safe_isin(day, overflow_dates)
    broadcast_df, overflow_df = (
        table.where(condition).drop(day).distinct()
        for condition in (~is_overflow, is_overflow)
    )
    joined_df = rows.where(~is_overflow).join(broadcast(broadcast_df), key, how)
    return (
        joined_df.unionByName(
            lookup_join(rows.where(is_overflow), overflow_df, key, how)
        )
        if overflow_dates
        else joined_df
    )


def has_hot_key(rows: DataFrame, key: str) -> Column | None:
    """Return a predicate that is true for hot keys and false for all others, or None if no key is hot.

    Null is treated as a regular key. Sampling only affects the join strategy, never the result.
    """
    sample_counts = rows.select(key).sample(HOT_KEY_SAMPLE, seed=0).groupBy(key).count()
    hot_counts = sample_counts.where(
        col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE
    ).orderBy(desc("count"))
    hot_keys = [row[key] for row in hot_counts.take(MAX_HOT_KEYS)]
    return null_safe_isin(key, hot_keys) if hot_keys else None


def join_dimension(
    rows: DataFrame, dim_df: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Add dimension attributes to matching rows, using the dimension's first column as the join key."""
    key = dim_df.columns[0]
    return lookup_join(rows, dim_df.select(key, *attributes), key, how)


def aggregate_with_dimension(
    rows: DataFrame, dim_df: DataFrame, group_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Join to a dimension and aggregate additive measures (sums and counts) by columns from either side.

    If the dimension is too large to broadcast, the rows are pre-aggregated by join key, so even
    a heavily skewed key contributes only a few rows to the join.
    """
    key, *attributes = dim_df.columns
    dim_df = dim_df.select(key, *(name for name in group_cols if name in attributes))
    if fits_broadcast(dim_df):
        return (
            rows.join(broadcast(dim_df), key)
            .groupBy(*group_cols)
            .agg(*alias_columns(**measures))
        )
    partial_aggs = rows.groupBy(
        key, *(name for name in group_cols if name not in dim_df.columns)
    ).agg(*alias_columns(**measures))
    return (
        partial_aggs.join(dim_df, key).groupBy(*group_cols).agg(*sum_columns(*measures))
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality; ``how`` is inner or left."""
    right_aliases = {name: f"right_{name}" for name in join_keys}
    join_condition = reduce(
        and_,
        (col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def pair_group_members(
    rows: DataFrame, group_col: str, member_col: str, block_size: int = PAIR_BLOCK_SIZE
) -> DataFrame:
    """Return every pair of members within a group as structs ``a`` and ``b``, with the smaller member in ``a``.

    Expects one row per group and member, with members from a bounded set such as stores. Large
    groups are hashed into blocks of about ``block_size`` members that are joined separately, which
    spreads a group's self-join across tasks.
    """
    members = rows.withColumn(
        "blocks", ceil(count("*").over(Window.partitionBy(group_col)) / block_size)
    )
    member_struct = struct(*(name for name in rows.columns if name != group_col))
    replicated_df = members.select(
        group_col,
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        member_struct.alias("a"),
    )
    salted_df = members.select(
        group_col,
        pmod(xxhash64(member_col), "blocks").alias("block"),
        member_struct.alias("b"),
    )
    pairs = replicated_df.join(salted_df, [group_col, "block"])
    return pairs.where(col("a")[member_col] < col("b")[member_col]).drop("block")


def _estimated_bytes(table: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins. It is based on file sizes and does not trigger a job."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
