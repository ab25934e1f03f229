"""Near-duplicate detection based on the Hamming distance between 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    create_map,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillwise.llm.batches import map_texts
from tillwise.llm.components import connected_components
from tillwise.llm.corpus import row_key, with_row_struct
from tillwise.llm.gray_index import GrayIndex
from tillwise.llm.words import shingle_hashes, split_on_whitespace
from tillwise.operators.execution import materialize, union_all
from tillwise.operators.joins import broadcast_if_small, lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Maximum number of fingerprints per bucket (the "cell" column), and the approximate maximum per index.
MAX_BUCKET_ROWS = 2**16

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint as a long. A bit is set if over half of the shingles' XXH64 hashes have it set.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A short text forms a single
    shingle. Null text or text with no words has a fingerprint of zero.
    """

    def compute_fingerprints(texts: pa.LargeStringArray) -> pa.Array:
        hashes, shingle_counts = shingle_hashes(
            split_on_whitespace(texts), shingle_words
        )
        bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
        hash_bytes = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
        histograms = (
            np.bincount(bin_offsets + byte, minlength=256 * len(texts))
            for byte in hash_bytes
        )
        bit_counts = np.hstack(
            [counts.reshape(-1, 256) @ _BITS_OF_BYTE for counts in histograms]
        )
        return pa.array(
            np.packbits(
                2 * bit_counts > shingle_counts[:, None], bitorder="little"
            ).view("<i8")
        )

    return map_texts(compute_fingerprints, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in each row's connected component.

    All fingerprints within Hamming distance ``max_distance`` are connected; the search is exact. Texts with
    no words form one group. A row with a null id is connected as usual but is ignored when choosing the group id.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    grouped = _with_component_min(fingerprints, col("doc_id"), max_distance, cell_rows)
    return grouped.select("doc_id", "fingerprint", col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last), unchanged, from each `find_near_duplicate_groups` group.

    Rows with the same id and text are deduplicated to a single row.
    """
    rows = with_row_struct(docs).withColumn("key", row_key())
    fingerprints = materialize(
        rows.select(
            "doc_id", "key", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    grouped = _with_component_min(
        fingerprints, struct(isnull("doc_id"), "doc_id", "key"), max_distance, cell_rows
    )
    key_counts = grouped.groupBy(
        "key", (col("key") == col("least.key")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.where(~col("stays") | (col("count") > 1)).drop("count")
    )

    unique_rows = rows.join(broadcast_if_small(duplicate_keys), "key", "anti").select(
        "row.*"
    )
    retained_keys = duplicate_keys.where("stays")
    if retained_keys.isEmpty():
        return unique_rows
    return unique_rows.union(
        rows.join(broadcast_if_small(retained_keys), "key", "semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Build (``fingerprint``, ``partner``) edges with the same connected components as all near-duplicate pairs.

    Distinct fingerprints are assigned to bounded-size buckets so that any two within ``max_distance``
    share a bucket. A `GrayIndex` searches a bounded number of fingerprints at a time. Each bucket
    member emits at most one edge, regardless of how many neighbours it has.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")

    def find_edges(members: pa.Table) -> pa.Table:
        index = GrayIndex(
            members["fingerprint"].to_numpy().view(np.uint64),
            members["cell"].to_numpy(),
        )
        signed = index.fingerprints.view(np.int64)
        partners = signed[index.groups(max_distance)]
        return pa.table({"fingerprint": signed, "partner": partners}).filter(
            signed != partners
        )

    edge_dfs = []
    for members, max_rows in _bucket_fingerprints(
        fingerprints, max_distance, cell_rows
    ):
        num_indexes = max(
            ceil(max_rows / cell_rows),
            fingerprints.sparkSession.sparkContext.defaultParallelism,
        )
        assignments = members.select(
            pmod("cell", lit(num_indexes)).alias("index"), "cell", "fingerprint"
        )
        edge_dfs.append(
            assignments.groupBy("index").applyInArrow(
                find_edges, "fingerprint long, partner long"
            )
        )
    return union_all(edge_dfs)


def _bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the members of bounded-size buckets and an upper bound on their count, one split level at a time.

    With the bits split into ``max_distance + 1`` bands, near duplicates must match on at least one
    band, so each fingerprint goes into one bucket per band, keyed by its bits in that band. Oversized
    buckets are split recursively on the remaining bits, as long as enough bits remain.
    """
    pending, masks, num_rows = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        fingerprints.count(),
    )
    while masks:
        map_args = (
            lit(value)
            for mask in masks
            for value in (np.int64(mask), _extend_mask(mask, max_distance + 1))
        )
        members = pending.select(
            "fingerprint", explode(create_map(*map_args)[col("mask")]).alias("mask")
        )
        members = members.withColumn(
            "cell", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        bucket_sizes = (
            members.where(64 - bit_count("mask") > max_distance)
            .groupBy("mask", "cell")
            .count()
        )
        oversized = materialize(bucket_sizes.where(col("count") > cell_rows))
        oversized_counts = dict(oversized.groupBy("mask").sum("count").collect())
        final_members = (
            members.join(broadcast_if_small(oversized), ["mask", "cell"], "anti")
            if oversized_counts
            else members
        )
        yield final_members, num_rows * (max_distance + 1)
        masks, num_rows = list(oversized_counts), sum(oversized_counts.values())
        if oversized_counts:
            pending = materialize(
                members.join(broadcast_if_small(oversized), ["mask", "cell"], "semi")
            )


def _extend_mask(mask: int, num_bands: int) -> np.ndarray:
    """Split the unset bits of ``mask`` evenly into bands and return one extended mask per band."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return np.array(
        [mask % 2**64 + sum(unset_bits[band::num_bands]) for band in range(num_bands)],
        np.uint64,
    ).view(np.int64)


def _with_component_min(
    fingerprints: DataFrame, value: Column, max_distance: int, cell_rows: int
) -> DataFrame:
    """Add ``least``, the minimum ``value`` in each row's component. Fingerprints are deduplicated before the search."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    roots = connected_components(
        build_fingerprint_edges(distinct, max_distance, cell_rows)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_mins = materialize(
        with_roots.groupBy("root").agg(F.min("least").alias("least"))
    )
    return lookup_join(
        fingerprints,
        lookup_join(with_roots.drop("least"), component_mins, "root").drop("root"),
        "fingerprint",
    )
