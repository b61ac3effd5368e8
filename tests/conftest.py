"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmstrata.concurrency import run_concurrently
from filmstrata.session import get_session
from tests.made_up_tables import to_arrow_table, generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Small jobs finish before the optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_session("filmstrata-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a schema and rows. Single-column rows may be scalars."""

    def create_df(schema: StructType | str, rows: Iterable) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        return spark.createDataFrame(to_arrow_table(schema, tuples), schema)

    return create_df


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at scale factors 0.001, 0.01 and 0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def on_all_data(
    spark: SparkSession, sample_dir: str, odd_dir: str, empty_dir: str
) -> Callable[[Callable[[str], None]], None]:
    """Return a helper that runs a check concurrently on the sample, edge-case and empty tables."""

    def check_dataset(check: Callable[[str], None], data_dir: str) -> None:
        try:
            check(data_dir)
        except Exception as error:
            error.add_note(f"over the tables in {data_dir}")
            raise

    def check_all_datasets(check: Callable[[str], None]) -> None:
        folders = (sample_dir, odd_dir, empty_dir)
        run_concurrently(
            spark, {folder: partial(check_dataset, check, folder) for folder in folders}
        )

    return check_all_datasets
