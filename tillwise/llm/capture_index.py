"""A two-level index of an archive's captures, for lookups by URL or domain without a full scan.

The lower level stores all captures sorted by `url_key`, as lines of key and JSON in compressed
blocks. The upper level is a directory with one row per block. A lookup binary-searches the
directory, reads only the matching blocks by byte range, and binary-searches within them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import closing
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    explode,
    from_json,
    inline,
    lit,
    struct,
    substring_index,
    to_json,
)

from tillwise.llm.batches import broadcast_with_code
from tillwise.llm.member_files import Location, MemberReader, write_members
from tillwise.llm.urls import url_key
from tillwise.sources.storage import join_path, qualified_uri

BLOCK_LINES = 1_024
# Block size grows with the index so that there are at most this many full blocks, and long keys are
# truncated in the directory. Together these keep the directory small enough to broadcast.
MAX_BLOCKS = 2**17
DIRECTORY_KEY_LENGTH = 200

_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
CAPTURE_SCHEMA = f"page_id long, url string, record_type string, payload_digest string, record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
_DIRECTORY_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_LINES_PER_BATCH = 8_192


def write_index(
    captures: DataFrame, row_count: int, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index ``row_count`` rows matching `CAPTURE_SCHEMA`. A single URL may span multiple blocks and tasks."""
    block_lines = max(block_lines, row_count // MAX_BLOCKS + 1)
    blocks_folder = qualified_uri(captures.sparkSession, join_path(folder, "blocks"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            line
            for batch in batches
            for line in zip(batch["key"].to_pylist(), batch["capture"].to_pylist())
        )
        for written_blocks in write_members(
            blocks_folder, ".cdxj.gz", _iter_blocks(lines, block_lines)
        ):
            yield pa.RecordBatch.from_pylist(
                [keys | location._asdict() for keys, location in written_blocks]
            )

    lines = captures.select(
        url_key("url").alias("key"), to_json(struct("*")).alias("capture")
    )
    sorted_lines = lines.repartitionByRange("key", "capture").sortWithinPartitions(
        "key", "capture"
    )
    sorted_lines.mapInArrow(write_partition, _DIRECTORY_SCHEMA).write.parquet(
        join_path(folder, "directory")
    )


def lookup_captures_by_url(urls: DataFrame, folder: str) -> DataFrame:
    """Return the captures whose key matches any input ``url``, each once."""
    key = url_key("url")
    return _scan_key_range(urls, key, concat(key, lit("!")), folder)


def lookup_captures_by_domain(domains: DataFrame, folder: str) -> DataFrame:
    """Return the captures for each ``domain`` and its subdomains on default ports, once per matching domain."""
    # Host labels are followed by ")" for paths or "," for subdomains, and "-" sorts just after both.
    host_labels = substring_index(url_key("domain"), ")", 1)
    return _scan_key_range(
        domains, concat(host_labels, lit(")")), concat(host_labels, lit("-")), folder
    )


def _iter_blocks(
    lines: Iterator[tuple[str, str]], block_lines: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Group sorted lines into blocks and yield each block's directory keys and content."""
    while block := list(islice(lines, block_lines)):
        keys = {
            "first_key": block[0][0][:DIRECTORY_KEY_LENGTH],
            "last_key": block[-1][0][:DIRECTORY_KEY_LENGTH],
        }
        yield keys, "".join(f"{key} {capture}\n" for key, capture in block).encode()


def _scan_key_range(
    queries: DataFrame, low: Column, high: Column, folder: str
) -> DataFrame:
    """Return the captures with keys in ``[low, high)``. A task reads each of its blocks once."""
    spark = queries.sparkSession
    blocks_folder = qualified_uri(spark, join_path(folder, "blocks"))
    directory_table = (
        spark.read.schema(_DIRECTORY_SCHEMA)
        .parquet(join_path(folder, "directory"))
        .toArrow()
    )
    directory = broadcast_with_code(
        spark,
        directory_table.sort_by(
            [("first_key", "ascending"), ("last_key", "ascending")]
        ).to_pydict(),
    )

    def find_blocks(lows: pa.Array, highs: pa.Array) -> pa.Array:
        starts = [
            bisect_left(directory.value["last_key"], key[:DIRECTORY_KEY_LENGTH])
            for key in lows.to_pylist()
        ]
        ends = [
            bisect_right(directory.value["first_key"], key[:DIRECTORY_KEY_LENGTH])
            for key in highs.to_pylist()
        ]
        return pa.array(map(range, starts, ends), pa.list_(pa.int32()))

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
        current_block = None
        with closing(MemberReader(blocks_folder)) as reader:
            for block, low, high in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                if block != current_block:
                    content = reader.read(
                        Location(
                            *(directory.value[name][block] for name in Location._fields)
                        )
                    )
                    keys, captures = zip(
                        *(line.decode().split(" ", 1) for line in content.splitlines())
                    )
                    current_block = block
                yield from captures[bisect_left(keys, low) : bisect_left(keys, high)]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = search_blocks(batches)
        while chunk := list(islice(captures, _LINES_PER_BATCH)):
            yield pa.record_batch({"capture": chunk})

    key_ranges = queries.select(low.alias("low"), high.alias("high")).distinct()
    key_ranges = key_ranges.withColumn(
        "blocks",
        arrow_udf(find_blocks, "array<int>").asNondeterministic()("low", "high"),
    )
    ranges_by_block = key_ranges.select(
        explode("blocks").alias("block"), "low", "high"
    ).hint("rebalance", "block")
    lines = ranges_by_block.sortWithinPartitions("block").mapInArrow(
        scan_partition, "capture string"
    )
    return lines.select(inline(array(from_json("capture", CAPTURE_SCHEMA))))
