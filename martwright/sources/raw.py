"""Schemas and readers for the raw warehouse tables, each stored as ``<folder>/<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sources import catalog

_SCD2_COLUMNS_DDL = (
    "effective_from string, effective_to string, is_current int, version_number int"
)

SCHEMAS = {
    "retail_sales": (
        "sale_id bigint, product_id bigint, store_id bigint, customer_id bigint, sale_epoch bigint, "
        "quantity int, promo_id bigint"
    ),
    "products": (
        "product_id bigint, product_name string, category_id bigint, price decimal(10,2), brand_id bigint, "
        f"{_SCD2_COLUMNS_DDL}"
    ),
    "product_groups": f"group_id bigint, kind string, group_name string, department_id bigint, {_SCD2_COLUMNS_DDL}",
    "promotions": (
        "promo_id bigint, promo_name string, discount_percent decimal(5,2), start_date string, end_date string, "
        f"{_SCD2_COLUMNS_DDL}"
    ),
    "stores": f"store_id bigint, store_name string, city string, region string, {_SCD2_COLUMNS_DDL}",
    "shoppers": (
        "customer_id bigint, customer_name string, registration_date string, loyalty_level smallint, "
        f"phone_number string, {_SCD2_COLUMNS_DDL}"
    ),
    "source_snapshots": "id bigint, val string, update_dt timestamp_ntz, run_ts timestamp_ntz",
    "lab_results": "med_id bigint, an_id string, an_value string, workbook string, sheet string",
    "lab_tests": "id string, name string, is_simple string, min_value string, max_value string",
    "people": (
        "person_id bigint, name string, phone string, email string, country string, country_code string, "
        "job string, company string, salary string, registration_date string, birthdate string"
    ),
    "topic_records": "record_offset bigint, topic string, partition_no int, record_ts timestamp_ntz, payload binary",
    "facility_lines": "file_name string, raw_line string",
}


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table. The explicit schema skips inference, so no file is opened until an action runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def register_raw(
    spark: SparkSession, folder: str, database: str, names: Iterable[str]
) -> dict[str, str]:
    """Register raw tables as external tables in a database, and return the qualified name of each."""
    catalog.ensure_database(spark, database)
    qualified_names = {name: f"{database}.{name}" for name in names}
    for name, table in qualified_names.items():
        catalog.set_table_location(
            spark, table, StructType.fromDDL(SCHEMAS[name]), f"{folder}/{name}.parquet"
        )
    return qualified_names


def stream_raw(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table from the Parquet files that arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
