"""Materialize intermediate results for reuse, and run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.storage import join_path, create_scratch_folder, scratch_folder

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Rows are about ten times larger in a sort than in Parquet.
SORTED_SPLIT_BYTES = 32 * 2**20

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, the Parquet output also gives the optimizer a known size for join planning.
    The files are kept until the enclosing `scratch_scope` exits or, without one, the application ends.
    """
    spark = rows.sparkSession
    scope = _SCRATCH_SCOPE.get()
    path = join_path(
        (
            scope.enter_context(scratch_folder(spark))
            if scope
            else create_scratch_folder(spark)
        ),
        "rows",
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in a block or function on exit. Use only when results are persisted elsewhere."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size at `SORTED_SPLIT_BYTES` so tasks can sort in memory."""
    conf_key = "spark.sql.files.maxPartitionBytes"
    with ExitStack() as scope:
        if (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            > SORTED_SPLIT_BYTES
        ):
            scope.callback(spark.conf.set, conf_key, spark.conf.get(conf_key))
            spark.conf.set(conf_key, SORTED_SPLIT_BYTES)
        yield


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order.

    All tasks finish before the first failure is raised, so no writes are left in flight.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
