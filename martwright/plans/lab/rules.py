"""Classify lab results: quantitative results by reference range, qualitative results by spelling lookup."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from martwright.functions.parsing import (
    is_unparseable,
    parse_localized_float,
    parse_float,
)
from martwright.operators.frames import create_literal_df
from martwright.operators.joins import skew_aware_join

# Conclusion labels as they appear in the reports.
HIGH = "Повышен"
LOW = "Понижен"
IN_RANGE = "В норме"
POSITIVE = "Положительный"
NEGATIVE = "Отрицательный"

# Known spellings that labs use for positive and negative results. Values must match exactly.
SPELLINGS = {
    POSITIVE: ("Положительный", "Положительно", "Положит.", "Пол", "+"),
    NEGATIVE: ("Отрицательный", "Отрицательно", "Отриц.", "Отр", "-"),
}

# The values of a test's is_simple flag.
QUANTITATIVE = "N"
QUALITATIVE = "Y"


def build_spelling_lookup(spark: SparkSession) -> DataFrame:
    """Build a lookup table mapping each known ``raw_value`` to its normalized ``clean_value``."""
    rows = [
        (raw_value, clean_value)
        for clean_value, spellings in SPELLINGS.items()
        for raw_value in spellings
    ]
    return create_literal_df(spark, rows, "raw_value string, clean_value string")


def parse_normal_ranges(tests: DataFrame) -> DataFrame:
    """Parse the test catalog's range bounds as floats. An unparseable bound becomes null and sets ``has_bad_bound``."""
    low, high = col("min_value"), col("max_value")
    has_bad_bound = is_unparseable(low, parse_localized_float(low)) | is_unparseable(
        high, parse_localized_float(high)
    )
    return tests.withColumns(
        {
            "min_value": parse_localized_float(low),
            "max_value": parse_localized_float(high),
            "has_bad_bound": has_bad_bound,
        }
    )


def with_clean_value(results: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add the normalized ``clean_value`` for each ``an_value``, or null if the spelling is not in the lookup."""
    return skew_aware_join(
        results,
        spellings.withColumnRenamed("raw_value", "an_value"),
        ["an_value"],
        "left",
    )


def classify_by_range(value: Column, low: Column, high: Column) -> Column:
    """Classify a value as high, low or in range. Bounds are inclusive, and a null bound is treated as unbounded."""
    return (
        when(value > high, HIGH)
        .when(value < low, LOW)
        .when(value.isNotNull(), IN_RANGE)
    )


def is_normal(conclusion: Column) -> Column:
    """Return whether the conclusion is in range or negative, or null if the conclusion is null."""
    return conclusion.isin(IN_RANGE, NEGATIVE)


def classify_results(
    results: DataFrame, tests: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Derive ``conclusion`` and ``is_normal`` for each result of a known test, with one row per matching catalog row.

    Blank values, unparseable numbers and unknown spellings get a null conclusion.
    """
    catalog_df = parse_normal_ranges(tests).withColumnRenamed("id", "an_id")
    cleaned_df = with_clean_value(
        results.select("med_id", "an_id", "an_value"), spellings
    )
    joined_df = skew_aware_join(cleaned_df, catalog_df, ["an_id"], profile=results)
    test_type = col("is_simple")
    parsed_df = joined_df.withColumn(
        "measurement", when(test_type == QUANTITATIVE, parse_float(col("an_value")))
    )
    conclusion = when(test_type == QUALITATIVE, col("clean_value")).otherwise(
        classify_by_range(col("measurement"), col("min_value"), col("max_value"))
    )
    return parsed_df.select(
        col("med_id").alias("patient_id"),
        col("an_id").alias("analysis_id"),
        col("name").alias("analysis_name"),
        conclusion.alias("conclusion"),
    ).withColumn("is_normal", is_normal(col("conclusion")))
