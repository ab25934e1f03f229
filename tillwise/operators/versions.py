"""Deduplicate records by key, in a single pass or incrementally against a large history table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit, struct

from tillwise.functions.columns import all_not_null
from tillwise.operators.execution import materialize
from tillwise.operators.joins import fits_broadcast, lookup_join, lookup_join_by_date

# Narrower gaps between a batch's ids would barely skip a data page. These limits keep the predicate small.
MIN_KEY_GAP = 100_000
MAX_KEY_GAPS = 32
# The batch's id range is split into this many equal-width bands to detect gaps.
KEY_BANDS = 4_096

VersionSelector = Callable[[Column | str], Column]


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``order_cols``.

    Uses an aggregate rather than a window, so each task keeps one row per key before the shuffle
    and the same expression works as a stateful streaming aggregation.
    """
    return _deduplicate_by_key(df, key_cols, order_cols, F.max)


def get_earliest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest record for each key, ordered by ``order_cols``."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.min)


def compute_changes(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    order_cols: Sequence[str],
    select_version: VersionSelector = F.max,
) -> DataFrame:
    """Return the keys whose selected version is changed by a batch, with ``before`` and ``after`` structs.

    ``before`` is null for a new key. Already applied or superseded rows produce no change, so batches
    can be replayed or arrive out of order. ``history`` may contain outdated versions.
    """
    version = _version_struct(batch, [key], order_cols)
    existing_versions = semi_join_batch(history, batch, key).select(
        key, version.alias("before"), version.alias("after")
    )
    return (
        existing_versions.unionByName(
            batch.select(key, version.alias("after")), allowMissingColumns=True
        )
        .groupBy(key)
        .agg(
            select_version("before").alias("before"),
            select_version("after").alias("after"),
        )
        .where(~col("after").eqNullSafe(col("before")))
    )


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert the output of `compute_changes` into additions (``sign`` 1) and retractions (``sign`` -1)."""
    additions = changes.select("after.*", lit(1).alias("sign"))
    return additions.unionByName(
        changes.where(isnotnull("before")).select("before.*", lit(-1).alias("sign"))
    )


def semi_join_batch(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large history table whose key is in the batch."""
    return lookup_join(
        prune_by_key_ranges(history, batch, key),
        batch.select(key).distinct(),
        key,
        "semi",
    )


def anti_join_batch(
    history: DataFrame, batch: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Return the rows of a large history table, dated by ``date_col``, whose key is not in the batch.

    A batch too large to broadcast is first semi-joined with only the history's key and date columns.
    Full rows are then anti-joined against the matched keys, which are few if the batch is mostly new.
    """
    batch_keys = batch.select(key)
    if fits_broadcast(batch_keys):
        return lookup_join(history, batch_keys, key, "anti")
    matched_keys = materialize(
        semi_join_batch(history.select(key, date_col), batch_keys, key).distinct()
    )
    return lookup_join_by_date(history, matched_keys, key, date_col, "anti")


def prune_by_key_ranges(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of the history rows whose id is in the batch, using predicate pushdown.

    The predicate covers the batch's id range minus its widest gaps. Ids are usually assigned in
    ascending order, in which case most files are skipped even if the batch has a few very old ids.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return history.where("false")
    in_range = col(key).between(min_key, max_key)
    if max_key - min_key <= MIN_KEY_GAP:
        return history.where(in_range)
    band = floor(
        (col(key).cast("decimal(20,0)") - min_key)
        / ((max_key - min_key) // KEY_BANDS + 1)
    )
    key_ranges = sorted(
        bounds
        for _, *bounds in batch.where(all_not_null(key))
        .groupBy(band)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps = [
        (gap_start, gap_end)
        for (_, gap_start), (gap_end, _) in pairwise(key_ranges)
        if gap_end - gap_start > MIN_KEY_GAP
    ]
    for gap_start, gap_end in nlargest(
        MAX_KEY_GAPS, gaps, key=lambda gap: gap[1] - gap[0]
    ):
        in_range &= (col(key) <= gap_start) | (col(key) >= gap_end)
    return history.where(in_range)


def _version_struct(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Pack the non-key columns into a struct that sorts by ``order_cols`` first."""
    return struct(
        *order_cols,
        *(name for name in df.columns if name not in (*key_cols, *order_cols)),
    )


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    select_version: VersionSelector,
) -> DataFrame:
    deduplicated_df = df.groupBy(*key_cols).agg(
        select_version(_version_struct(df, key_cols, order_cols)).alias("chosen")
    )
    return deduplicated_df.select(*key_cols, "chosen.*").select(*df.columns)
