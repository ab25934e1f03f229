"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.catalog import JOBS, get_top_rows
from tillwise.plans.refresh import refresh_history
from tillwise.plans.views import define_views
from tillwise.session import build_session
from tillwise.sources.csv_files import write_export
from tillwise.sources.warehouse import Warehouse

# Maps a job parameter's type annotation to the argparse arguments used to parse its option.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "int | None": {"type": int},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "float": {"type": float},
    "float | None": {"type": float},
    "str": {},
    "date": {"type": date.fromisoformat},
    "bool": {"action": "store_true"},
}

logger = logging.getLogger("tillwise")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        _output_result(
            options.run(SparkSession.getActiveSession() or build_session(), options),
            options,
        )
    except Exception:
        logger.exception("%s failed", options.command)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "source", help="a warehouse, or a folder of Parquet or CSV files"
    )
    result_group = common_parser.add_argument_group("result")
    result_group.add_argument(
        "--where", metavar="SQL", help="keep only the rows that meet a condition"
    )
    output_group = result_group.add_mutually_exclusive_group()
    output_group.add_argument(
        "--top",
        type=int,
        default=20,
        metavar="N",
        help="print the first N rows (default: 20)",
    )
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="write all rows as CSV to a new folder"
    )
    output_group.add_argument(
        "--parquet", metavar="FOLDER", help="write all rows as Parquet to a new folder"
    )

    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source).replace("`", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("sql", _run_sql, _run_sql).add_argument("statement")
    add_command("table", _read_table, _read_table).add_argument("name")
    add_command(
        "history",
        refresh_history,
        lambda spark, options: refresh_history(spark, options.source),
    )
    add_command("compact", _compact, _compact).add_argument("names", nargs="+")
    for name, job in JOBS.items():
        subparser = add_command(name, job, _run_job)
        for parameter in _get_job_parameters(job):
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.name == "target":
                subparser.add_argument(
                    option, required=True, help="the warehouse to write to"
                )
            else:
                type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **type_kwargs,
                )
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.command]
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    return job(spark, options.source, **job_kwargs)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the six tables and the three reporting views."""
    define_views(spark, options.source)
    return spark.sql(options.statement)


def _read_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show or export a table that a job has published to a warehouse."""
    return Warehouse(spark, options.source).read(options.name)


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact small files in warehouse tables. Do not run while a job is writing to them."""
    warehouse = Warehouse(spark, options.source)
    for name in options.names:
        warehouse.compact(name)
    return warehouse.row_counts(set(options.names))


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.where:
        df = df.where(options.where)
    if options.csv:
        write_export(df, options.csv)
    elif options.parquet:
        df.write.parquet(options.parquet)
    elif options.command in JOBS:
        # Fetch one extra row so that show() can report when more rows exist.
        get_top_rows(df, options.command, options.top + 1).show(
            options.top, truncate=False
        )
    else:
        df.show(options.top, truncate=False)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and source."""
    return list(inspect.signature(job).parameters.values())[2:]
