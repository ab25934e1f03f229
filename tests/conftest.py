"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests.samples import make_edge_case_tables, make_default_dimensions, write_table
from tests.support import override_spark_conf, force_large_table_plans
from tillwise.session import build_session
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.warehouse import Warehouse


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(make_tables: Callable[..., str]) -> str:
    return make_tables(**make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(make_tables: Callable[..., str]) -> str:
    return make_tables(**dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session")
def make_tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes tables to a new directory. Dimensions default to the rows the samples reference."""

    def write_tables(**tables: list[dict]) -> str:
        data_dir = tmp_path_factory.mktemp("tables")
        for name, rows in (
            dict.fromkeys(SCHEMAS, ()) | make_default_dimensions() | tables
        ).items():
            write_table(data_dir / f"{name}.parquet", name, rows)
        return str(data_dir)

    return write_tables


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark configuration for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            override_spark_conf(spark, overrides)
        )


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with force_large_table_plans(spark):
        yield
