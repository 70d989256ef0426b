"""File export jobs for the people register. Existing output is never overwritten.

``sep`` is the delimiter of a job's CSV input, and ``multiline`` allows its values to contain line breaks.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from martwright.operators.frames import union_all
from martwright.operators.joins import skew_aware_join
from martwright.plans.people.register import read_people
from martwright.plans.people.reports import build_standard_reports
from martwright.session import run_concurrently
from martwright.sources import files
from martwright.sources.csv_files import read_csv, write_csv

EXTRACT_SEPARATOR = ";"

# Partition values for the salary ranges. Downstream consumers depend on the "meduim" misspelling.
LOW_RANGE = "low"
MIDDLE_RANGE = "meduim"
HIGH_RANGE = "high"


def export_standard_reports(
    input_path: str,
    output_folder: str,
    regions: DataFrame,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    sep: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Write each standard report as Parquet to a subfolder named after it, and return the ``row_count`` per report.

    The CSV input is parsed and cast once, persisted at ``storage_level``, and unpersisted after the writes.
    """
    spark = regions.sparkSession
    people = read_people(spark, input_path, sep, multiline).drop("person_id", "email")
    files.create_folder(spark, output_folder)
    try:
        people.persist(storage_level).count()
        reports = build_standard_reports(people, regions)
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{output_folder}/{name}")
                for name, df in reports.items()
            ),
        )
    finally:
        people.unpersist()
    return union_all(
        spark.read.schema(df.schema)
        .parquet(f"{output_folder}/{name}")
        .agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name, df in reports.items()
    )


def build_country_extract(people: DataFrame, country: str) -> DataFrame:
    """Return the people in ``country`` with a non-null salary, in the schema downstream consumers expect."""
    salaried_df = people.filter((col("country") == country) & col("salary").isNotNull())
    renamed_df = salaried_df.withColumnsRenamed(
        {"name": "first_name", "registration_date": "reg_date"}
    )
    return renamed_df.select(
        "salary", "job", "company", "first_name", "email", "reg_date"
    )


def export_country(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    country: str,
    sep: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Export a country's extract from the CSV input, and return a DataFrame over the written files."""
    extract = build_country_extract(
        read_people(spark, input_path, sep, multiline), country
    )
    return _write_and_read_back(extract, output_folder, sep=EXTRACT_SEPARATOR)


def salary_range(
    salary: Column, middle_min: int = 5_000, middle_max: int = 10_000
) -> Column:
    """Return the range label for a salary, or null if the salary is null."""
    return (
        when(salary > middle_max, HIGH_RANGE)
        .when(salary >= middle_min, MIDDLE_RANGE)
        .when(salary.isNotNull(), LOW_RANGE)
    )


def export_salary_ranges(
    input_path: str,
    output_folder: str,
    regions: DataFrame,
    sep: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Export all people with their region, partitioned by salary range, and return a DataFrame over the written files.

    The partition column has only four values, so rows are not shuffled by it: each task writes to every partition.
    """
    spark = regions.sparkSession
    people = read_people(spark, input_path, sep, multiline)
    enriched_df = skew_aware_join(people, regions, ["country"], "left").select(
        *people.columns, "region", salary_range(col("salary")).alias("salary_range")
    )
    return _write_and_read_back(
        enriched_df, output_folder, partition_by=["salary_range"]
    )


def _write_and_read_back(
    df: DataFrame, folder: str, sep: str = ",", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as CSV and read it back. Each file comes from a single task, so reads need not be splittable."""
    write_csv(df, folder, sep, partition_by)
    return read_csv(df.sparkSession, folder, sep, schema=df.schema, multiline=True)
