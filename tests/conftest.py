"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.loyalty.tables import MEMBERS, MENU, ORDERS, SCHEMAS
from tallyhouse.plans import parallelism
from tallyhouse.plans.scratch import remove_scratch
from tallyhouse.session import build_session
from tests.awkward_data import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    remove_scratch(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, Path(sample_dir))
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(output_dir, Path(sample_dir))
    return str(output_dir)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Sequence[Sequence]], DataFrame]:
    """Build a small DataFrame from a DDL schema and rows."""

    def create_df(ddl: str, rows: Sequence[Sequence]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins and AQE to expose partition skew."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)


@pytest.fixture
def task_rows(monkeypatch: pytest.MonkeyPatch) -> int:
    """Lower the rows-per-task limit for sorts and aggregations so small tables need many tasks."""
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 200, raising=False)
    return 200


@pytest.fixture
def busy_diner(spark: SparkSession, table: Callable, task_rows: int) -> list[DataFrame]:
    """Build orders, menu and members sized for three tasks per core, with one order per member."""
    customers = list(
        map(str, range(3 * spark.sparkContext.defaultParallelism * task_rows))
    )
    rows_by_table = {
        ORDERS: [(customer, date(2021, 2, 1), 1) for customer in customers],
        MENU: [(1, "sushi", 10)],
        MEMBERS: [(customer, date(2021, 1, 20)) for customer in customers],
    }
    return [table(SCHEMAS[name], rows) for name, rows in rows_by_table.items()]
