"""Ingest and analyze the public facility registry, delivered as tab-delimited text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    regexp_count,
    substring_index,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martwright.sources import catalog
from martwright.sources.text_tables import TextTable, decode_lines, get_text_table

_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# The close_flag value that marks a facility as closed.
_CLOSED = "закрыт"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]|24:00"

# Column names in file order, mapped to their catalog comments.
_COLUMN_COMMENTS = {
    "id": "Number of the facility in the register",
    "name": "Name of the facility",
    "adm_area": "Administrative area",
    "district": "District within the area",
    "location": "Street address",
    "location_clarification": "How to find it at that address",
    "close_flag": "Whether it is closed",
    "close_reason": "Why it is closed",
    **{f"hours_{day.lower()}": f"Opening hours on {day}" for day in _WEEKDAYS},
    "hours_clarification": "Notes on the opening hours",
    "disability_friendly": "Whether people with disabilities can use it",
    "balance_holder_name": "Organization that holds it",
}

FACILITY_SCHEMA = StructType(
    [
        StructField(
            name,
            LongType() if name == "id" else StringType(),
            metadata={"comment": comment},
        )
        for name, comment in _COLUMN_COMMENTS.items()
    ]
)


def register_facility_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> TextTable:
    """Register an external table over a directory of registry files. Dropping the table does not delete the files."""
    table = get_text_table(spark, table_name)
    table.attach(FACILITY_SCHEMA, input_dir)
    return table


def convert_facilities(
    spark: SparkSession, input_dir: str, external_table: str, parquet_table: str
) -> DataFrame:
    """Register the files as an external table and overwrite a Parquet table with the same columns, comments and rows."""
    catalog.replace_table(
        register_facility_table(spark, input_dir, external_table).read(), parquet_table
    )
    return spark.table(parquet_table)


def count_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Count the lines per file that schema-on-read would silently pad, truncate or parse with a null id."""
    line = col("raw_line")
    expected_field_count = len(FACILITY_SCHEMA)
    field_count = regexp_count(line, lit("\t")) + 1
    id_field = substring_index(line, "\t", 1)
    has_valid_id = (
        id_field.rlike(r"\A[+-]?[0-9]+\z") & id_field.try_cast("bigint").isNotNull()
    )
    return lines_df.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(field_count < expected_field_count).alias("short_lines"),
        count_if(field_count > expected_field_count).alias("long_lines"),
        count_if(~has_valid_id).alias("lines_without_id"),
    )


def compute_weekly_coverage(lines_df: DataFrame) -> DataFrame:
    """Return the facility count, open facility count and total open minutes per district and weekday (Monday = 1).

    Duplicate rows, rows with a null id and closed facilities are excluded. A facility is open on a day if its
    hours match ``HH:MM-HH:MM`` exactly; a closing time before the opening time is treated as overnight.
    """
    facilities_df = decode_lines(lines_df, "raw_line", FACILITY_SCHEMA)
    active_df = facilities_df.filter(
        col("id").isNotNull() & ~col("close_flag").eqNullSafe(_CLOSED)
    ).distinct()
    minutes_by_day = array(
        *(_open_minutes(col(f"hours_{day.lower()}")) for day in _WEEKDAYS)
    )
    daily_df = active_df.select(
        "adm_area", "district", posexplode(minutes_by_day).alias("day", "minutes")
    )
    return daily_df.groupBy(
        "adm_area", "district", (col("day") + 1).alias("weekday")
    ).agg(
        count("*").alias("facility_count"),
        count("minutes").alias("open_count"),
        coalesce(F.sum("minutes"), lit(0)).alias("open_minutes"),
    )


def _open_minutes(hours: Column) -> Column:
    from_hour, from_minute, to_hour, to_minute = (
        hours.substr(pos, 2).try_cast("int") for pos in (1, 4, 7, 10)
    )
    opens_at = from_hour * 60 + from_minute
    closes_at = to_hour * 60 + to_minute
    overnight_offset = when(closes_at < opens_at, 24 * 60).otherwise(0)
    return when(
        hours.rlike(rf"\A(?:{_TIME_PATTERN})-(?:{_TIME_PATTERN})\z"),
        closes_at - opens_at + overnight_offset,
    )
