"""Corpus table access and DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    md5,
    unhex,
    xxhash64,
)

from tillwise.sources.storage import join_path

# Oversample by this factor so that random variation and duplicate rows rarely leave a sample undersized.
OVERSAMPLING_FACTOR = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, using the CRC-32 of its string form. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deterministic_sample(df: DataFrame, key_col: str, size: int) -> DataFrame:
    """Return up to ``size`` distinct rows with the smallest hashes of ``key_col``, regardless of partitioning.

    A plain top-k would send ``size`` rows from every partition to a single node. To avoid that, rows
    are first filtered by a hash threshold derived from the row count.
    """
    key_hash = xxhash64(key_col)
    fraction = OVERSAMPLING_FACTOR * size / max(df.count(), 1)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(key_hash, *df.columns)
        .limit(size)
    )


def row_key() -> Column:
    """Return a digest of ``doc_id`` and ``text``. It is never null, and only duplicate rows share it."""
    return unhex(
        md5(concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text"))
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct of all columns, avoiding collisions with operator columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
