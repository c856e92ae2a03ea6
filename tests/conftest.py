from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bookwarden import clock
from bookwarden.functions.dates import start_of_day
from bookwarden.session import build_session, overridden
from bookwarden.sources.catalog import release_namespace
from bookwarden.sources.dictionary import VALUATION_DATE
from tests.odd_book import generate_edge_case_tables
from tests.support import write_source
from tests.worked_book import EXAMPLE_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def pinned_clock() -> None:
    """Freeze the clock at the valuation date of the sample datasets."""
    clock.freeze_time(start_of_day(VALUATION_DATE))


@pytest.fixture
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that small test tables take the same code paths as cluster-scale data."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def far_time_zone(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        yield


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_book() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_book() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def worked_book(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("worked"), **EXAMPLE_TABLES)


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("odd"),
        files_per_table=3,
        **generate_edge_case_tables(seed=1),
    )


@pytest.fixture(scope="session")
def reordered_odd_book(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the same rows as ``odd_book``, in reverse order and split across a different number of files."""
    reversed_tables = {
        table: rows[::-1] for table, rows in generate_edge_case_tables(seed=1).items()
    }
    return write_source(
        tmp_path_factory.mktemp("reordered"), files_per_table=2, **reversed_tables
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given rows for each table to a new source directory."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Iterator[str]:
    """Yield a new warehouse path, releasing its namespaces on teardown so that the next test can reuse them."""
    yield str(tmp_path / "warehouse")
    for (namespace,) in spark.sql("SHOW NAMESPACES").collect():
        release_namespace(spark, namespace)
