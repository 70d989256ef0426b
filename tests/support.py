"""Test helpers for building small inputs and comparing results with each other or with DuckDB."""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.session import run_concurrently
from martwright.sources import files
from martwright.sources.raw import SCHEMAS


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of the sample raw tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_raw_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write literal rows as raw Parquet tables and return the directory. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the raw tables in a directory and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """All rows in a fixed order, with instants as UTC times without a zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert the rows are equal as multisets. Floats use a tolerance because summation order can vary."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert the result has the same column names, types and rows as the statement run in DuckDB."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def check_each_data_dir(
    spark: SparkSession, data_dirs: Iterable[str], check: Callable[[str], None]
) -> None:
    """Run a check concurrently on several raw data directories, adding the directory to any exception raised."""

    def run_check(data_dir: str) -> None:
        try:
            check(data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(spark, *(partial(run_check, data_dir) for data_dir in data_dirs))


def get_physical_plan(result: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def disable_broadcast_joins(spark: SparkSession):
    """Return a context manager that disables automatic broadcast joins."""
    return override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but force a retry by failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@contextmanager
def fail_before_publish() -> Iterator[None]:
    """Make the enclosed job fail after writing its data but before publishing its release, and expect that error."""
    failing_publish_patch = mock.patch.object(
        files, "create_text", side_effect=OSError("stopped")
    )
    with failing_publish_patch, pytest.raises(Exception, match="stopped"):
        yield


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return 1, float(f"{value:.8g}") if isinstance(value, float) else value


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.sub(r", tz=[^\]]*", "", str(field.type)))
        for field in table.schema
    ]
