"""Run logging and run history for multi-step jobs."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    lit,
    nullif,
    row_number,
    timestamp_seconds,
    when,
)

from tillwise.sources.warehouse import Warehouse

RUN_LOG = "run_log"

logger = logging.getLogger(__name__)


class Run:
    """A single job run that records the start and end of each step in ``run_log``."""

    def __init__(self, job: str, warehouse: Warehouse) -> None:
        self.job, self.warehouse = job, warehouse
        self.run_id = uuid.uuid4().hex

    @contextmanager
    def step(self, name: str, tables: Collection[str]) -> Iterator[None]:
        """Log the start of a step, then its output table row counts on success or its error on failure."""
        logger.info("Step %s started", name)
        start_time = time.time()
        placeholder_df = self.warehouse.spark.sql(
            "SELECT string(NULL) AS table_name, bigint(NULL) AS row_count"
        )
        self._log(name, start_time, "started", placeholder_df)
        try:
            yield
        except Exception as error:
            logger.error("Step %s failed: %s", name, error)
            # If the warehouse itself failed, logging may fail too. Don't mask the original exception.
            with suppress(Exception):
                self._log(
                    name,
                    start_time,
                    "failed",
                    placeholder_df,
                    f"{type(error).__name__}: {error}",
                )
            raise
        logger.info("Step %s finished after %.1f s", name, time.time() - start_time)
        self._log(name, start_time, "ok", self.warehouse.row_counts(tables))

    def tables_written(self) -> DataFrame:
        """Return the log entries for this run's successful steps, one per table written."""
        return self.warehouse.read(RUN_LOG).where(
            (col("run_id") == self.run_id) & (col("status") == "ok")
        )

    def _log(
        self,
        step: str,
        start_time: float,
        status: str,
        row_counts: DataFrame,
        error: str | None = None,
    ) -> None:
        entries = row_counts.select(
            lit(self.job).alias("job"),
            lit(self.run_id).alias("run_id"),
            lit(step).alias("step"),
            timestamp_seconds(lit(start_time)).alias("started_at"),
            when(lit(status != "started"), current_timestamp()).alias("ended_at"),
            lit(status).alias("status"),
            "*",
            lit(error).cast("string").alias("error"),
        )
        self.warehouse.append(RUN_LOG, entries.coalesce(1))


def run_history(warehouse: Warehouse, job: str, steps: Collection[str]) -> DataFrame:
    """Return a job's status per run and step: ``ok``, ``failed``, ``unfinished`` or ``not_started``."""
    entries = warehouse.read(RUN_LOG).where(col("job") == job)
    is_ok = col("status") == "ok"
    runs = entries.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    expected_steps = runs.select(
        "run_id",
        row_number().over(Window.orderBy("started_at", "run_id")).alias("run_no"),
    ).withColumn("step", explode(lit(list(steps))))
    step_results = entries.groupBy("run_id", "step").agg(
        coalesce(F.max(nullif("status", lit("started"))), lit("unfinished")).alias(
            "status"
        ),
        F.sum(when(is_ok, 1)).alias("tables_written"),
        F.sum(when(is_ok, col("row_count"))).alias("rows_written"),
        F.max("error").alias("error_message"),
    )
    history = expected_steps.join(step_results, ["run_id", "step"], "left").fillna(
        {"status": "not_started"}
    )
    return history.select(
        "run_no", "step", "status", "tables_written", "rows_written", "error_message"
    )
