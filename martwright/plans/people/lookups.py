"""Default lookup tables for the people reports. The jobs accept any table with the same schema."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import create_literal_df

# Countries mapped to each world region. Unlisted countries have no region.
COUNTRIES_BY_REGION = {
    "Asia": ("Kazakhstan", "Korea", "Bhutan", "Kyrgyz Republic"),
    "Europe": ("Guernsey", "Germany", "Montenegro", "Switzerland", "Iceland"),
    "Africa": ("Equatorial Guinea", "Cote d'Ivoire", "Comoros", "Namibia"),
    "Oceania": ("Christmas Island", "Samoa", "Tuvalu"),
    "South America": ("Venezuela", "Suriname"),
    "North America": ("Canada",),
    "Caribbean": ("Barbados",),
}

# The minimum salary, maximum salary and report label of each band.
SALARY_BANDS = (
    (0, 5_000, "низкая"),
    (5_001, 10_000, "средняя"),
    (10_001, 20_000, "высокая"),
    (20_001, 999_999, "очень высокая"),
)


def build_region_lookup(spark: SparkSession) -> DataFrame:
    """Build the lookup table that maps ``country`` to ``region``."""
    rows = [
        (country, region)
        for region, countries in COUNTRIES_BY_REGION.items()
        for country in countries
    ]
    return create_literal_df(spark, rows, "country string, region string")


def build_salary_band_lookup(spark: SparkSession) -> DataFrame:
    """Build the lookup table with the ``min_salary``, ``max_salary`` and ``level`` of each band."""
    return create_literal_df(
        spark, SALARY_BANDS, "min_salary bigint, max_salary bigint, level string"
    )
