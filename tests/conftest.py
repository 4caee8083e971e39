"""Shared fixtures for the Spark session and sample data directories."""

import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from cartscore.models.checkpoint import Checkpoint
from cartscore.plans.inputs import get_active_checkpoint, model_path
from cartscore.session import build_session
from tests.rows import generate_dirty_tables, write_data_dir


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cartscore-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def checkpoint(spark: SparkSession, tiny_dir: str) -> Checkpoint:
    return get_active_checkpoint(spark, tiny_dir)


@pytest.fixture(scope="session")
def checkpoint_rows(tiny_dir: str) -> list[dict]:
    return pq.read_table(model_path(tiny_dir)).to_pylist()


@pytest.fixture(scope="session")
def odd_dir(
    tmp_path_factory: pytest.TempPathFactory, checkpoint_rows: list[dict]
) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    return write_data_dir(
        data_dir, model_checkpoints=checkpoint_rows, **generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(
    tmp_path_factory: pytest.TempPathFactory, checkpoint_rows: list[dict]
) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("empty"), model_checkpoints=checkpoint_rows[:1]
    )
