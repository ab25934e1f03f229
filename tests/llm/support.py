"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import DEFINITIONS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünïcödé  WORDS stay\x0bapart 😀",
    "a\x00b <s> ▁",
    "x" * 20_000,
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    return rows(spark, enumerate(texts, first_id))


def rows(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
    )


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus columns that collide with operators' internal names, all set to "mine"."""
    return docs.withColumns(
        {
            name: lit("mine")
            for name in {*column_names, "key", "row", "fields", "count", "word"}
        }
    )


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate reproducible text made of random alphabetic words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        f"w{word_id}".translate(str.maketrans("0123456789", "aeioubdgkm"))
        for word_id in word_ids
    )


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def shingles(text: str | None, shingle_size: int) -> list[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]


def to_string_array(values: Iterable[str | None]) -> pa.LargeStringArray:
    return pa.array([value or "" for value in values], pa.large_string())


def read_arrow_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def write_corpus(output_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql_definition(name: str, **tables: pa.Table) -> pa.Table:
    """Run the named reference SQL query against the given tables in DuckDB."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(DEFINITIONS[name]).to_arrow_table()
