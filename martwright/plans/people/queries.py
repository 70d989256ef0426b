"""Query entry points that run the people reports on the raw ``people`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.people import exports, layouts, lookups, reports
from martwright.plans.people.register import cast_people_columns
from martwright.scratch import new_scratch_path
from martwright.sources.raw import read_raw


def high_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people who earn more than 10,000."""
    return reports.high_earners(_read_typed_people(spark, data_dir))


def registered_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people who registered after 1 June 2024."""
    return reports.filter_registered_after(_read_typed_people(spark, data_dir))


def country_low_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people in Korea who earn less than 5,000."""
    return reports.filter_country_low_earners(_read_typed_people(spark, data_dir))


def country_phone_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people in Korea whose phone number starts with 001."""
    return reports.filter_country_phone_prefix(_read_typed_people(spark, data_dir))


def country_code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people whose country code starts with H."""
    return reports.filter_country_code_prefix(_read_typed_people(spark, data_dir))


def country_extract(
    spark: SparkSession, data_dir: str, country: str = "Korea"
) -> DataFrame:
    """Return the people in ``country`` with a non-null salary, in the export schema."""
    return exports.build_country_extract(_read_typed_people(spark, data_dir), country)


def extract_layout_reconciliation(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 10)
) -> DataFrame:
    """Write the country extract in five file layouts, and count each one's rows in total and for ``day``."""
    return layouts.reconcile_layouts(
        country_extract(spark, data_dir), new_scratch_path(spark, "layouts"), day
    )


def avg_salary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average salary per country."""
    return reports.avg_salary_by_country(_read_typed_people(spark, data_dir))


def birthdate_range_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest birthdate per job."""
    return reports.birthdate_range_by_job(_read_typed_people(spark, data_dir))


def headcount_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of people per company."""
    return reports.headcount_by_company(_read_typed_people(spark, data_dir))


def region_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average salary for each country in Asia."""
    return reports.region_avg_salary(
        _read_typed_people(spark, data_dir), lookups.build_region_lookup(spark)
    )


def country_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count per country, sorted by country in descending order."""
    return reports.country_counts_sorted(_read_typed_people(spark, data_dir))


def salary_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall maximum and minimum salary."""
    return reports.salary_extremes(_read_typed_people(spark, data_dir))


def salary_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary quartiles per country, to help choose salary band boundaries."""
    return reports.salary_quartiles(_read_typed_people(spark, data_dir))


def people_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw salaries, parsed salaries and parsed registration dates."""
    return reports.get_distinct_values(read_raw(spark, data_dir, "people"))


def people_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salaries and dates that fail to parse, with the row count for each value."""
    return reports.find_unparseable_values(read_raw(spark, data_dir, "people"))


def _read_typed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_people_columns(read_raw(spark, data_dir, "people"))
