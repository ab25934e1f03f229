"""Tests for WARC archive round trips and selective index lookups."""

from __future__ import annotations

import gzip
import re
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.support import (
    run_sql_definition,
    random_text,
    read_arrow_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    sort_rows,
    collect_sorted_rows,
)
from tillwise.llm.member_files import write_members
from tillwise.llm.queries import archived_pages
from tillwise.llm.urls import url_key
from tillwise.llm.warc import Archive
from tillwise.llm.warc_records import Page, Record, build_capture_record

DUPLICATE_HTML = "<p>é" + "x" * 95
LONG_URL = "https://long.example.net/" + "p" * 300
PAGES = [
    *((i, f"https://h{i % 7}.example.org/{i}", random_text(i, 40)) for i in range(60)),
    *((i, "http://example.org/hot", DUPLICATE_HTML) for i in range(130, 99, -1)),
    *((200 + i, f"{LONG_URL}{i}", DUPLICATE_HTML[:-1]) for i in range(12)),
    (300, None, None),
    (301, "", ""),
    (302, "not an address\r\nWARC-Type: made-up ü ", "a\r\n\r\nWARC/1.1\r\n\r\n"),
    (303, "https://example.organic/", "y" * 3_000_000),
]
PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("web archive")
    pages_df = spark.createDataFrame(
        [*PAGES, PAGES[60], (None, "http://example.org/hot", DUPLICATE_HTML)],
        PAGE_SCHEMA,
    )
    Archive(spark, str(folder)).write(
        with_conflicting_columns(pages_df, "digest", "original"),
        file_bytes=5_000,
        block_lines=5,
    )
    return folder


def make_lookup_df(spark, column: str, *values: str | None):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def test_archived_pages_matches_sql_definition(spark, tiny, tmp_path):
    edge_case_corpus = write_corpus(
        tmp_path, pages=pa.table(dict(zip(["page_id", "url", "html"], zip(*PAGES))))
    )
    for corpus in (tiny, edge_case_corpus):
        assert_same_rows(
            archived_pages(spark, corpus),
            run_sql_definition(
                "archived_pages", pages=read_arrow_table(corpus, "pages")
            ),
        )


def test_round_trip_preserves_all_rows_and_payloads(spark, folder):
    archive = Archive(spark, str(folder))
    fetched_df = archive.fetch(
        archive.find(make_lookup_df(spark, "url", *(url for _, url, _ in PAGES)))
    )
    written_pages = [
        *PAGES,
        PAGES[60],
        (None, "http://example.org/hot", DUPLICATE_HTML),
    ]
    assert collect_sorted_rows(
        fetched_df.select("page_id", "url", "payload")
    ) == sort_rows((*page[:2], (page[2] or "").encode()) for page in written_pages)


def test_url_and_domain_lookups_return_only_matching_pages(spark, folder):
    archive = Archive(spark, str(folder))
    urls_df = make_lookup_df(
        spark,
        "url",
        "HTTP://www.H3.example.org:80/10#top",
        f"{LONG_URL}1",
        "http://absent.example/",
    )
    assert collect_sorted_rows(archive.find(urls_df).select("page_id")) == [
        (10,),
        (201,),
    ]
    assert (
        archive.find_domains(make_lookup_df(spark, "domain", "example.org")).count()
        == 93
    )


def test_writes_standard_warc_files_and_sorted_index_blocks(spark, folder):
    file_contents = [
        gzip.decompress(file.read_bytes()) for file in (folder / "records").iterdir()
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in file_contents
    )
    warc_bytes = b"".join(file_contents)
    assert (
        warc_bytes.count(DUPLICATE_HTML.encode()) == 2
        and warc_bytes.count(b"WARC-Type: revisit") == 31
    )
    (original_record_id,) = set(re.findall(rb"WARC-Refers-To: (\S+)", warc_bytes))
    assert (
        warc_bytes.count(
            b"WARC-Type: response\r\nWARC-Record-ID: " + original_record_id
        )
        == 1
    )

    directory_df = spark.read.parquet(str(folder / "index" / "directory"))
    keys = [
        key
        for block in collect_sorted_rows(directory_df.select("first_key", "last_key"))
        for key in block
    ]
    assert keys == sorted(keys) and len(keys) >= 2 * len(PAGES) / 5


def test_archive_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    empty_df = spark.createDataFrame([], PAGE_SCHEMA)
    archive.write(empty_df)
    assert (
        archive.fetch(
            archive.find(make_lookup_df(spark, "url", "http://example.org/"))
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        archive.write(empty_df)


def test_write_members_is_idempotent_on_task_retry(tmp_path):
    first, second = (
        list(
            write_members(
                tmp_path.as_uri(), ".gz", enumerate([b"a", b"b"]), file_bytes=1
            )
        )
        for _ in range(2)
    )
    assert first == second and len(list(tmp_path.iterdir())) == 2


def test_corrupt_record_raises_value_error():
    # The record is deliberately given a wrong digest, and is truncated for the first check.
    data = build_capture_record(
        Page(1, None, "0" * 64), b"payload", "2024-01-01T00:00:00Z"
    ).to_bytes()
    with pytest.raises(ValueError, match="Not a whole"):
        Record.parse(data[:-6])
    with pytest.raises(ValueError, match="does not match"):
        Record.parse(data).payload("sha256:" + "0" * 64)


def test_url_key_normalizes_to_surt_form(spark):
    expected_keys = {
        "https://www.a.org/b?c#d": "org,a)/b?c",
        "ftp://user@Sub.A.org.:21": "org,a,sub:21)/",
        "a.org?q=a b": "org,a)/?q=a%20b",
        "http://[::1]:443/X": "[::1])/X",
        None: ")/",
    }
    assert (
        collect_as_dict(
            make_lookup_df(spark, "url", *expected_keys).withColumn(
                "key", url_key("url")
            ),
            "url",
            "key",
        )
        == expected_keys
    )
