"""Helpers for running streaming queries. Micro-batches may be replayed, so writes must be idempotent."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from tillwise.operators.execution import scratch_scope
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.storage import exists, join_path, scratch_folder
from tillwise.sources.warehouse import Warehouse

BATCH = "batch"


class Batch(NamedTuple):
    """A micro-batch's rows, batch number and target warehouse."""

    rows: DataFrame
    number: int
    warehouse: Warehouse

    def log(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite this batch's partition of ``table`` with ``df`` and return the rows read back from storage."""
        self.warehouse.replace_partitions(
            table, df.withColumn(BATCH, lit(self.number)), BATCH, [self.number]
        )
        return self.warehouse.read(table).where(col(BATCH) == self.number).drop(BATCH)

    def logged_before(self, table: str) -> DataFrame | None:
        """Return the rows written to ``table`` by earlier batches, or None if the table does not exist."""
        if not self.warehouse.has(table):
            return None
        return self.warehouse.read(table).where(col(BATCH) < self.number).drop(BATCH)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader, limited to ``files_per_batch`` new files per micro-batch if set."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_table_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None
) -> DataFrame:
    """Read ``<source>/<table>.parquet`` as a stream. The path may be a single file or a landing directory."""
    # The file stream source only accepts a single file through a glob pattern.
    pattern = join_path(source, f"{{{table}}}.parquet")
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(pattern)
    )


def run_stream(
    table: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Batch], None],
    prepare_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_number: batch_df,
    output_mode: str = "append",
) -> DataFrame:
    """Process all new data since the last run in micro-batches, then stop and return the output table.

    Each batch is transformed by ``prepare_batch`` and materialized, so it is computed once however often
    ``process_batch`` uses it. After an interruption, Spark replays the last batch with the same batch number.
    The checkpoint is stored in the warehouse so that it stays with the output table.
    """
    spark = warehouse.spark
    checkpoint = warehouse.path("_checkpoints", table)
    if warehouse.has(table) and not exists(spark, checkpoint):
        raise FileNotFoundError(
            f"Without {checkpoint} there is no telling which files were applied"
        )

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope(), scratch_folder(spark) as staging_dir:
            prepared_df = prepare_batch(batch_df, batch_number)
            prepared_df.write.mode("append").parquet(staging_dir)
            process_batch(
                Batch(
                    spark.read.schema(prepared_df.schema).parquet(staging_dir),
                    batch_number,
                    warehouse,
                )
            )

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    writer.option("checkpointLocation", checkpoint).start().awaitTermination()

    is_table_missing = not warehouse.has(table)
    if is_table_missing:
        on_batch(spark.createDataFrame([], stream_df.schema), 0)
    return warehouse.read(table)
