"""Ranks, running totals and exact quantiles for groups that are too large for one task.

A plain window function sorts each group in a single task. These operators split a group into narrow
value ranges (bands), aggregate each band, compute its offset from the preceding bands, and then sort
each band independently. Equal values are aggregated first, so ties cannot skew a band.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    desc_nulls_last,
    explode,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillwise.functions.columns import all_not_null, sum_columns
from tillwise.functions.statistics import log_bucket
from tillwise.operators.joins import null_safe_join

# Tied rows are salted into this many buckets when ranks are joined back, so a large tie is spread across tasks.
TIE_SALT_BUCKETS = 1_024


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Rank rows within each group by ``value_col`` descending, nulls last.

    Adds ``rank``, ``dense_rank`` and ``group_size``, plus the ``running_sum`` and ``group_sum``
    of the value. Tied rows get the same result in all of these columns.
    """
    salted_df = df.withColumn(
        "tie_share", pmod(xxhash64(*df.columns), lit(TIE_SALT_BUCKETS))
    )
    distinct_values = salted_df.groupBy(*group_cols, value_col).agg(
        count("*").alias("size"),
        F.sum(value_col).alias("sum"),
        collect_set("tie_share").alias("tie_shares"),
    )
    totals = running_totals(
        distinct_values.withColumn("one", lit(1)),
        group_cols,
        value_col,
        ["size", "one", "sum"],
    )
    ranks = totals.select(
        *group_cols,
        value_col,
        explode("tie_shares").alias("tie_share"),
        (col("running_size") - col("size") + 1).alias("rank"),
        col("running_one").alias("dense_rank"),
        "group_size",
        "running_sum",
        "group_sum",
    )
    return null_safe_join(salted_df, ranks, [*group_cols, value_col, "tie_share"]).drop(
        "tie_share"
    )


def running_totals(
    df: DataFrame, group_cols: Sequence[str], value_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute running totals by ``value_col`` descending, nulls last. Expects one row per group and value.

    Adds ``running_<measure>``, which includes the current row, and ``group_<measure>``. Each band
    is seeded with a temporary offset row that holds the totals of the preceding bands.
    """
    banded_df = df.withColumn("band", log_bucket(value_col))
    offset_rows = _band_totals(banded_df, group_cols, measures, desc_nulls_last).select(
        *group_cols,
        "band",
        lit(True).alias("is_opening"),
        *(col(f"ahead_{name}").alias(name) for name in measures),
        *(f"group_{name}" for name in measures),
    )
    running_window = (
        Window.partitionBy(*group_cols, "band")
        .orderBy(desc_nulls_last("is_opening"), desc_nulls_last(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        banded_df.unionByName(offset_rows, allowMissingColumns=True)
        .select(
            *df.columns,
            "is_opening",
            *(
                F.sum(name).over(running_window).alias(f"running_{name}")
                for name in measures
            ),
            *(
                first(f"group_{name}").over(running_window).alias(f"group_{name}")
                for name in measures
            ),
        )
        .where(isnull("is_opening"))
        .drop("is_opening")
    )


def ntile_bucket(position: Column, group_size: Column, num_buckets: int) -> Column:
    """Return the NTILE bucket for a zero-based row position. As in SQL, the larger buckets come first."""
    base_size = floor(group_size / num_buckets)
    num_larger_buckets = group_size % num_buckets
    in_larger_bucket = position < num_larger_buckets * (base_size + 1)
    bucket = when(in_larger_bucket, position / (base_size + 1)).otherwise(
        (position - num_larger_buckets) / base_size
    )
    return (floor(bucket) + 1).cast("int")


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value per group, in a ``frequency`` column."""
    return df.groupBy(*group_cols, value_col).agg(count("*").alias("frequency"))


def quantiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null values in each group of a `histogram`.

    The sorted row at index ``i`` spans ``[i, i + 1)``. A quantile weights each value by its overlap
    with the unit interval starting at ``probability * (row_count - 1)``, which covers one or two rows.
    Only bands that overlap such an interval are sorted. A value may appear in several histogram rows.
    """
    decimal_probs = {
        name: Decimal(str(probability)) for name, probability in probabilities.items()
    }
    start = col("ahead_frequency")
    frequency = col("frequency")

    def compute_overlap(probability: Decimal) -> Column:
        position = (col("group_frequency") - 1) * lit(probability)
        return least(start + frequency, position + 1) - greatest(start, position)

    def interpolate_quantile(probability: Decimal) -> Column:
        weight = compute_overlap(probability)
        scale = max(0, -probability.as_tuple().exponent)
        return F.sum(
            when(
                weight > 0,
                col(value_col) * weight.cast(f"decimal({scale + 1},{scale})"),
            )
        )

    banded_df = histogram_df.where(all_not_null(value_col)).select(
        *group_cols, value_col, "frequency", log_bucket(value_col).alias("band")
    )
    overlapping_bands = (
        _band_totals(banded_df, group_cols, ["frequency"], asc)
        .fillna({"ahead_frequency": 0})
        .where(
            reduce(
                or_,
                (
                    compute_overlap(probability) > 0
                    for probability in decimal_probs.values()
                ),
            )
        )
        .drop("frequency")
    )
    running_window = (
        Window.partitionBy(*group_cols, "band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        null_safe_join(banded_df, overlapping_bands, [*group_cols, "band"])
        .withColumn(
            "ahead_frequency", start + F.sum(frequency).over(running_window) - frequency
        )
        .groupBy(*group_cols)
        .agg(
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in decimal_probs.items()
            )
        )
    )


def _band_totals(
    banded_df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    sort_order: Callable[[str], Column],
) -> DataFrame:
    """Sum the measures per band, adding totals for the preceding bands (``ahead_``) and the group (``group_``)."""
    band_window = Window.partitionBy(*group_cols).orderBy(sort_order("band"))
    preceding_window = band_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        banded_df.groupBy(*group_cols, "band")
        .agg(*sum_columns(*measures))
        .select(
            "*",
            *(
                F.sum(name).over(preceding_window).alias(f"ahead_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"group_{name}")
                for name in measures
            ),
        )
    )
