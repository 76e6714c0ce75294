"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from adtally.session import create_session, settings
from adtally.sources.tables import Store, Table
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    LARGE_SCALE_SETTINGS,
    SimulatedStop,
    lower_hot_key_threshold,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_session(
        "adtally tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Force small test tables to use the query plans chosen for large tables."""
    with lower_hot_key_threshold(), settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Record the DataFrame behind every output and scratch table written during the test."""
    original_save = DataFrameWriter.save
    saved_dfs = []

    def recording_save(writer, *args, **kwargs):
        saved_dfs.append(writer._df)
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", recording_save)
    return saved_dfs


@pytest.fixture
def stop_at(monkeypatch) -> Callable[..., None]:
    """Return a function that injects a one-time failure before or after a table's next write."""

    def inject_failure(table_name: str, *, after: bool = False) -> None:
        original_write, failed_tables = Table._write, []

        def failing_write(table, *args):
            if failed_tables or not table.location.endswith(f"output/{table_name}"):
                return original_write(table, *args)
            failed_tables.append(table_name)
            if after:
                original_write(table, *args)
            raise SimulatedStop(table_name)

        monkeypatch.setattr(Table, "_write", failing_write)

    return inject_failure
