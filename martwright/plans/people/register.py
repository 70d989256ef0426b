"""Read the people register and cast its columns. Unparseable values become null; no rows are dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.parsing import parse_lenient_date, parse_lenient_integer
from martwright.sources.csv_files import read_csv


def get_column_casts() -> dict[str, Column]:
    """Return the cast expression for each non-string column, keyed by column name."""
    return {
        "person_id": col("person_id").try_cast("bigint"),
        "salary": parse_lenient_integer(col("salary")),
        "registration_date": parse_lenient_date(col("registration_date")),
        "birthdate": parse_lenient_date(col("birthdate")),
    }


def cast_people_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the ID and salary to integers and both date columns to dates, skipping any missing columns."""
    return raw_df.withColumns(
        {
            name: expr
            for name, expr in get_column_casts().items()
            if name in raw_df.columns
        }
    )


def read_people(
    spark: SparkSession, path: str, sep: str = ",", multiline: bool = False
) -> DataFrame:
    """Read and cast the register from CSV files with a header row and any column order; see ``read_csv``."""
    return cast_people_columns(read_csv(spark, path, sep, multiline=multiline))
