"""A warehouse of plain Parquet tables at fixed paths, readable by any tool::

    <root>/<table>/[<partition>=<value>/]part-*.parquet

Overwrites, appends and partition overwrites use Spark's built-in writers. ``_schemas`` stores each
table's schema so that empty tables remain readable, and ``_staged`` holds replacement data that is
derived from the table being overwritten. Each table supports a single writer at a time and is
unavailable while it is being replaced.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count, explode, lit
from pyspark.sql.types import StructType

from tillwise.operators.execution import run_concurrently, union_all
from tillwise.sources import storage

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SCHEMAS, _STAGED = "_schemas", "_staged"


class Table(NamedTuple):
    """A table's name, data, optional partition column and file format."""

    name: str
    rows: DataFrame
    partition_by: str | None = None
    file_format: str = "parquet"

    def writer(self, mode: str, overwrite_mode: str = "static") -> DataFrameWriter:
        options = {"partitionOverwriteMode": overwrite_mode, _MARK_SUCCESS: "true"}
        writer = self.rows.write.format(self.file_format).mode(mode).options(**options)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer


class Warehouse:
    """Tables stored under ``root``, which defaults to a scratch folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or storage.create_scratch_folder(spark)

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return storage.join_path(self.root, *parts)

    def table_names(self) -> list[str]:
        """List all table names, including partially written tables."""
        return [
            file.removesuffix(".json")
            for file in storage.list_folder(self.spark, self.path(_SCHEMAS))
        ]

    def has(self, name: str) -> bool:
        """Return whether a complete copy of the table exists in the warehouse or in staging."""
        return self._holder(name)._is_complete(name)

    def read(self, name: str) -> DataFrame:
        """Read a table. The DataFrame is valid until the table is next modified."""
        if not self.has(name):
            raise KeyError(f"No table {name} in {self.root}")
        return self._holder(name)._as_stored(name).rows

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table if it exists, otherwise return an empty DataFrame with the schema of ``template_df``."""
        return self.read(name) if self.has(name) else template_df.where("false")

    def partitions(self, name: str) -> list[str]:
        """List a table's non-null partition values as strings."""
        folders = (
            folder.partition("=")
            for folder in storage.list_folder(self.spark, self._holder(name).path(name))
        )
        return [value for _, _, value in folders if value not in ("", _NULL_PARTITION)]

    def row_counts(self, names: Collection[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table, reading only file footers."""
        table_dfs = [
            self.read(name).select(lit(name).alias("table_name"), lit(1).alias("row"))
            for name in names
        ]
        placeholder_df = self.spark.range(1).select(
            explode(lit(list(names))).alias("table_name")
        )
        by_table = union_all([*table_dfs, placeholder_df], fill_missing=True).groupBy(
            "table_name"
        )
        return by_table.agg(count("row").alias("row_count"))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
        only_copy: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored data.

        If ``df`` reads from the table, or the table is the ``only_copy`` of its data, the new data
        is staged first so that an interrupted write cannot cause data loss.
        """
        table = Table(name, df, partition_by, file_format)
        staging = self._staging()
        if self._is_complete(name) and (
            only_copy or storage.reads_from_location(df, self.path(name))
        ):
            table = table._replace(rows=staging._write(table))
        stored_df = self._write(table)
        if staging._is_complete(name):
            staging._give_up(name)
        return stored_df

    def replace_all(self, *tables: Table) -> list[DataFrame]:
        """Overwrite independent tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.replace, *table) for table in tables]
        )

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to a table, creating it if it does not exist."""
        table = Table(name, df, partition_by)
        if self._goes_on(table):
            table.writer("append").save(self.path(name))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, values: Collection
    ) -> None:
        """Overwrite the partitions listed in ``values``, truncating any for which ``df`` has no rows."""
        table = Table(name, df, partition_by)
        if not self._goes_on(table):
            return
        folders = (
            self.path(
                name, f"{partition_by}={_NULL_PARTITION if value is None else value}"
            )
            for value in values
        )
        previous_files = {
            folder: storage.list_folder(self.spark, folder) for folder in folders
        }
        table.writer("overwrite", "dynamic").save(self.path(name))
        for folder, files in previous_files.items():
            if files and files == storage.list_folder(self.spark, folder):
                Table(name, self._no_rows(df.drop(partition_by).schema)).writer(
                    "overwrite"
                ).save(folder)

    def clear(self, name: str) -> None:
        """Truncate a table."""
        metadata = self._layout(name)
        self.replace(
            name,
            self._no_rows(StructType.fromJson(metadata["schema"])),
            metadata["partition_by"],
        )

    def compact(self, name: str) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        df, table = self.read(name), self._as_stored(name)
        self.replace(
            *table._replace(
                rows=df.hint("rebalance", *filter(None, [table.partition_by]))
            )
        )

    def _write(self, table: Table) -> DataFrame:
        metadata_path = self.path(_SCHEMAS, f"{table.name}.json")
        folder = self.path(table.name)
        if not storage.exists(self.spark, metadata_path) and storage.exists(
            self.spark, folder
        ):
            raise FileExistsError(
                f"{folder} is in the way, and is not a table of this warehouse"
            )
        metadata = {
            "partition_by": table.partition_by,
            "format": table.file_format,
            "schema": table.rows.schema.jsonValue(),
        }
        storage.write_text(self.spark, metadata_path, json.dumps(metadata))
        table.writer("overwrite").save(folder)
        return self._load(table.name, metadata)

    def _goes_on(self, table: Table) -> bool:
        """Prepare for an incremental write and return whether the table already existed.

        A missing table is created from the given rows. An existing table is restored from staging
        if necessary, and its partitioning must match that of ``table``.
        """
        if not self.has(table.name):
            self._write(table)
            return False
        if not self._is_complete(table.name):
            self._write(self._staging()._as_stored(table.name))
        if self._layout(table.name)["partition_by"] != table.partition_by:
            raise ValueError(
                f"The new rows of {table.name} are not partitioned like the table"
            )
        return True

    def _give_up(self, name: str) -> None:
        """Discard a staged table's data to free storage, and remove its ``_SUCCESS`` marker."""
        writer = Table(name, self.spark.range(0)).writer("overwrite")
        writer.option(_MARK_SUCCESS, "false").save(self.path(name))

    def _as_stored(self, name: str) -> Table:
        metadata = self._layout(name)
        return Table(
            name,
            self._load(name, metadata),
            metadata["partition_by"],
            metadata["format"],
        )

    def _load(self, name: str, metadata: dict) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.load(self.path(name), metadata["format"], schema).select(
            *schema.names
        )

    def _layout(self, name: str) -> dict:
        return json.loads(
            storage.read_text(self.spark, self.path(_SCHEMAS, f"{name}.json"))
        )

    def _is_complete(self, name: str) -> bool:
        return all(
            storage.exists(self.spark, self.path(*parts))
            for parts in ((name, "_SUCCESS"), (_SCHEMAS, f"{name}.json"))
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet()

    def _holder(self, name: str) -> Warehouse:
        """Return the warehouse to read a table from, falling back to staging after an interrupted overwrite."""
        return self if self._is_complete(name) else self._staging()

    def _staging(self) -> Warehouse:
        return Warehouse(self.spark, self.path(_STAGED))
