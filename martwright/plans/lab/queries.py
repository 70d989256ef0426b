"""Lab jobs over a directory of raw tables. Any tables they write go to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.lab import report, rules
from martwright.scratch import materialize, new_scratch_path
from martwright.sources.raw import read_raw
from martwright.sources.releases import TableStore


def lab_reference_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test catalog with its locale-formatted reference ranges parsed as numbers."""
    return rules.parse_normal_ranges(read_raw(spark, data_dir, "lab_tests"))


def _write_and_read_back(df: DataFrame, table: str) -> DataFrame:
    with TableStore(
        df.sparkSession, new_scratch_path(df.sparkSession, "lab")
    ).draft() as draft:
        return draft.replace(table, df)
