"""Output file layouts for the country extract, and row-count reconciliation across them."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from martwright.operators.frames import union_all
from martwright.plans.people.exports import EXTRACT_SEPARATOR
from martwright.scratch import materialize
from martwright.session import run_concurrently
from martwright.sources.csv_files import read_csv, write_csv

_DATE_COLUMN = "reg_date"


@dataclass(frozen=True)
class Layout:
    """How rows are distributed across write tasks, and whether the output is partitioned by registration date.

    Each file is written by a single task. A layout that guarantees one file, overall or per partition,
    is therefore only suitable when the extract, or each day of it, is small enough for a single file.
    """

    arrange: Callable[[DataFrame], DataFrame]
    by_day: bool


def _rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance by date, splitting skewed days into several files without writing a small file from every task."""
    return rows.hint("rebalance", _DATE_COLUMN)


def _repartition_by_day_and_coalesce(rows: DataFrame) -> DataFrame:
    """Repartition by date, then coalesce to halve the write parallelism. Each day stays in one partition."""
    num_writers = max(1, rows.sparkSession.sparkContext.defaultParallelism // 2)
    return rows.repartition(2 * num_writers, _DATE_COLUMN).coalesce(num_writers)


def _repartition_by_day(rows: DataFrame) -> DataFrame:
    """Repartition by date so that each day is written by one task and all cores write in parallel."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, _DATE_COLUMN
    )


LAYOUTS = {
    "no_control": Layout(lambda rows: rows, by_day=False),
    "one_file": Layout(lambda rows: rows.repartition(1), by_day=False),
    "partitioned": Layout(_rebalance_by_day, by_day=True),
    "partitioned_repart": Layout(_repartition_by_day, by_day=True),
    "partitioned_coalesce": Layout(_repartition_by_day_and_coalesce, by_day=True),
}


def write_layout(extract: DataFrame, folder: str, name: str) -> None:
    """Write the extract in one of the ``LAYOUTS``."""
    layout = LAYOUTS[name]
    write_csv(
        layout.arrange(extract),
        folder,
        EXTRACT_SEPARATOR,
        [_DATE_COLUMN] if layout.by_day else [],
    )


def reconcile_layouts(extract: DataFrame, folder: str, day: date) -> DataFrame:
    """Write the extract in every layout, and count each one's total rows, rows for ``day``, partitions and files."""
    materialized_df = materialize(extract, "extract")
    checks = [
        partial(_write_and_count, materialized_df, f"{folder}/{name}", name, day)
        for name in LAYOUTS
    ]
    return union_all(run_concurrently(extract.sparkSession, *checks))


def _write_and_count(
    extract: DataFrame, folder: str, name: str, day: date
) -> DataFrame:
    write_layout(extract, folder, name)
    written_df = read_csv(
        extract.sparkSession,
        folder,
        EXTRACT_SEPARATOR,
        schema=extract.schema,
        multiline=True,
    )
    paths = written_df.inputFiles()
    partition_dirs = (
        {posixpath.dirname(path) for path in paths} if LAYOUTS[name].by_day else ()
    )
    # Count the day in a separate subquery so that partition pruning limits the scan to its directory.
    day_row_count = written_df.filter(col(_DATE_COLUMN) == day).agg(count("*")).scalar()
    return written_df.agg(count("*").alias("total_rows")).select(
        lit(name).alias("layout"),
        "total_rows",
        day_row_count.alias("day_rows"),
        lit(len(partition_dirs)).cast("bigint").alias("day_folders"),
        lit(len(paths)).cast("bigint").alias("data_files"),
    )
