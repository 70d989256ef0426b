"""Ingestion jobs over a directory of raw tables. Any tables they write go to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.frames import union_all
from martwright.plans.ingest import facilities, screening
from martwright.sources.catalog import create_scratch_database
from martwright.sources.raw import read_raw


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each not-null, allowed-value, length and date rule."""
    return screening.count_rule_violations(
        {
            name: read_raw(spark, data_dir, name)
            for name in screening.get_validation_rules()
        }
    )


def facility_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each facility registry file with too few fields, too many fields or an invalid id."""
    return facilities.count_malformed_lines(read_raw(spark, data_dir, "facility_lines"))


def facility_weekly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of open facilities and their total open minutes per district and weekday."""
    return facilities.compute_weekly_coverage(
        read_raw(spark, data_dir, "facility_lines")
    )
