"""Run the warehouse refresh on a raw data directory, writing its output to the shared scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.warehouse import refresh
from martwright.sources.catalog import create_scratch_database
from martwright.sources.raw import register_raw


def warehouse_catalog_refresh(
    spark: SparkSession, data_dir: str, calculation_date: date = date(2025, 1, 15)
) -> DataFrame:
    """Refresh the entire warehouse and return summary counts for each output table in the catalog."""
    input_tables = register_raw(
        spark, data_dir, create_scratch_database(spark, "raw"), refresh.INPUT_TABLES
    )
    database = create_scratch_database(spark, "warehouse")
    refresh.refresh_warehouse(spark, input_tables, database, calculation_date)
    return refresh.summarize_tables(spark, database)
