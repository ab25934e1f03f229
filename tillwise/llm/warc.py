"""Store web pages as deduplicated WARC files with a capture index, and fetch them by URL.

An archive is a folder on a PyArrow-supported filesystem accessible to all executors, such as HDFS,
S3 or a shared mount::

    <folder>/records/*.warc.gz
    <folder>/index/blocks/*.cdxj.gz
    <folder>/index/directory/*.parquet
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    length,
    lit,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm import capture_index
from tillwise.llm.batches import SLICE_SIZE
from tillwise.llm.member_files import (
    MAX_FILE_BYTES,
    Location,
    MemberReader,
    write_members,
)
from tillwise.llm.warc_records import (
    Page,
    Record,
    build_capture_record,
    build_warcinfo_record,
)
from tillwise.operators.execution import materialize
from tillwise.operators.joins import lookup_join
from tillwise.sources import storage

# Smaller payloads are not deduplicated, because the revisit record would be larger than the payload.
MIN_REVISIT_BYTES = 100

# Records in the same chunk of a file are fetched by one task, in offset order.
_CHUNK_BYTES = 2**18
_WRITTEN_SCHEMA = "page_id long, url string, record_type string, payload_digest string, file string, offset long, length long"
_FETCHED_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


class Archive:
    """A folder of WARC files and their capture index."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._records = storage.qualified_uri(
            spark, storage.join_path(folder, "records")
        )
        self._index = storage.join_path(folder, "index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        file_bytes: int = MAX_FILE_BYTES,
        block_lines: int = capture_index.BLOCK_LINES,
    ) -> None:
        """Write one record per row (``page_id``, ``url``, ``html``) and build the index. Archives are write-once.

        The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
        `MIN_REVISIT_BYTES` are deduplicated: the page with the smallest id is stored as a response
        and the rest as revisits. Rows that share that id or have a null id are also responses.
        Payloads are never shuffled by digest alone, so heavily duplicated pages do not cause skew.
        """
        if storage.exists(
            pages.sparkSession, storage.join_path(self._index, "directory")
        ):
            raise FileExistsError(f"There is an archive in {self.folder} already")
        warc_date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        folder = self._records
        schema = to_arrow_schema(StructType.fromDDL(_WRITTEN_SCHEMA))

        def serialize_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[tuple, bytes]]:
            for batch in batches:
                for row, payload in zip(
                    batch.drop_columns("payload").to_pylist(), batch["payload"]
                ):
                    page = Page(row["page_id"], row["url"], row["digest"])
                    original = row["original"] and Page(
                        *row["original"].values(), page.digest
                    )
                    record = build_capture_record(
                        page, payload.as_py(), warc_date, original
                    )
                    yield (
                        page.page_id,
                        page.url,
                        record.fields["WARC-Type"],
                        page.digest,
                    ), record.to_bytes()

        def serialize_warcinfo() -> bytes:
            return build_warcinfo_record(warc_date).to_bytes()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for members in write_members(
                folder,
                ".warc.gz",
                serialize_records(batches),
                serialize_warcinfo,
                file_bytes,
            ):
                yield pa.record_batch(
                    list(zip(*(capture + location for capture, location in members))),
                    schema,
                )

        written_df = materialize(
            _with_originals(pages).mapInArrow(write_partition, _WRITTEN_SCHEMA)
        )
        capture_index.write_index(
            _build_index_entries(written_df),
            written_df.count(),
            self._index,
            block_lines,
        )

    def find(self, urls: DataFrame) -> DataFrame:
        """Look up the captures of each ``url`` using only the index. URLs are matched by `url_key`."""
        return capture_index.lookup_captures_by_url(urls, self._index)

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Look up the captures of each ``domain`` and its subdomains using only the index."""
        return capture_index.lookup_captures_by_domain(domains, self._index)

    def fetch(self, captures: DataFrame) -> DataFrame:
        """Read captures by byte range, returning ``page_id``, ``url``, ``record_type``, ``payload`` and its digest.

        A revisit resolves to the payload of the original response, whose page id is in ``refers_to``.
        The read fails if a record is corrupt or does not match its digest.
        """
        folder = self._records
        schema = to_arrow_schema(StructType.fromDDL(_FETCHED_SCHEMA))

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows, buffered_bytes = [], 0
            with closing(MemberReader(folder)) as record_reader, closing(
                MemberReader(folder)
            ) as original_reader:
                for url, location, original_location in (
                    row.values() for batch in batches for row in batch.to_pylist()
                ):
                    record = Record.parse(record_reader.read(Location(**location)))
                    original = original_location and Record.parse(
                        original_reader.read(Location(**original_location))
                    )
                    record_type, digest = (
                        record.fields["WARC-Type"],
                        record.fields["WARC-Payload-Digest"],
                    )
                    payload, refers_to = (original or record).payload(
                        digest
                    ), original and original.page_id()
                    rows.append(
                        (
                            record.page_id(),
                            url,
                            record_type,
                            refers_to,
                            digest.removeprefix("sha256:"),
                            payload,
                        )
                    )
                    buffered_bytes += location["length"] + len(payload)
                    if buffered_bytes >= SLICE_SIZE:
                        yield pa.record_batch(list(zip(*rows)), schema)
                        rows, buffered_bytes = [], 0
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema)

        # Index rows are far smaller than the pages they point to, so AQE must not coalesce these partitions.
        num_partitions = int(
            captures.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunk_id = floor(col("record.offset") / _CHUNK_BYTES)
        partitioned_df = captures.select("url", "record", "original").repartition(
            num_partitions, "record.file", chunk_id
        )
        return partitioned_df.sortWithinPartitions("record").mapInArrow(
            read_partition, _FETCHED_SCHEMA
        )


def _with_originals(pages: DataFrame) -> DataFrame:
    """Return each page with its payload and digest, plus the id and URL of the ``original`` for revisits."""
    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("long"),
        "url",
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    is_dedup_candidate = isnotnull("page_id") & (length("payload") >= MIN_REVISIT_BYTES)
    digests = materialize(payloads_df.where(is_dedup_candidate).drop("payload"))
    digest_groups = digests.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    duplicates = lookup_join(
        digests,
        materialize(digest_groups.where(col("pages") > 1).drop("pages")),
        "digest",
    )
    revisits = duplicates.where(col("page_id") != col("original.page_id")).select(
        "page_id", "digest", "original"
    )
    return payloads_df.join(
        materialize(revisits.distinct()), ["page_id", "digest"], "left"
    )


def _build_index_entries(written_df: DataFrame) -> DataFrame:
    """Build the index entries. Revisit entries include the original's location to avoid a second lookup on read."""
    entries = written_df.withColumn("record", struct(*Location._fields)).drop(
        *Location._fields
    )
    responses, revisits = (
        entries.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    revisited_responses = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "semi"
    )
    originals = materialize(
        revisited_responses.groupBy("payload_digest").agg(
            F.min("record").alias("original")
        )
    )
    return responses.unionByName(
        lookup_join(revisits, originals, "payload_digest"), allowMissingColumns=True
    )
