"""Shared fixtures for the Spark session and the raw table directories."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import create_literal_df
from martwright.session import build_session
from martwright.sources.catalog import create_scratch_database
from martwright.sources.releases import TableStore
from tests import awkward
from tests.support import get_sample_data_dir, write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session that retries failed tasks once and uses a non-UTC zone to expose time zone dependence."""
    session_dir = tmp_path_factory.mktemp("session")
    session = build_session(
        "martwright tests",
        {
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write raw tables that consist mostly of edge cases and return their directory."""
    return write_raw_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def data_dirs(awkward_dir: str, tmp_path_factory: pytest.TempPathFactory) -> list[str]:
    """Return the directories of the sample, edge-case and empty datasets."""
    return [
        get_sample_data_dir("sf0.001"),
        awkward_dir,
        write_raw_tables(tmp_path_factory.mktemp("empty"), {}),
    ]


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    """Create an empty table store."""
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(create_literal_df, spark)


@pytest.fixture
def namespace(spark: SparkSession) -> str:
    """Create an empty database in the catalog and return its name."""
    return create_scratch_database(spark, "test")
