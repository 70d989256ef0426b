"""Reports on the typed people register. Strings match exactly; nulls never pass a filter and form their own group."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from martwright.functions.parsing import is_unparseable
from martwright.operators.joins import range_join, skew_aware_join
from martwright.operators.numbering import with_row_number
from martwright.plans.people.register import get_column_casts

# Groups up to this size get exact quartiles; for larger ones the rank error stays near 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def high_earners(people: DataFrame, threshold: int = 10_000) -> DataFrame:
    """Return people who earn more than ``threshold``."""
    return _select_contacts(people, col("salary") > threshold)


def filter_registered_after(
    people: DataFrame, cutoff_date: date = date(2024, 6, 1)
) -> DataFrame:
    """Return people who registered after ``cutoff_date``."""
    return _select_contacts(people, col("registration_date") > cutoff_date)


def filter_country_low_earners(
    people: DataFrame, country: str = "Korea", threshold: int = 5_000
) -> DataFrame:
    """Return people in ``country`` who earn less than ``threshold``."""
    return _select_contacts(
        people, (col("country") == country) & (col("salary") < threshold)
    )


def filter_country_phone_prefix(
    people: DataFrame, country: str = "Korea", prefix: str = "001"
) -> DataFrame:
    """Return people in ``country`` whose phone number starts with ``prefix``."""
    return _select_contacts(
        people, (col("country") == country) & col("phone").startswith(prefix)
    )


def filter_country_code_prefix(people: DataFrame, prefix: str = "H") -> DataFrame:
    """Return people whose country code starts with ``prefix``."""
    return _select_contacts(people, col("country_code").startswith(prefix))


def avg_salary_by_country(people: DataFrame) -> DataFrame:
    """Return the average salary per country, ignoring null salaries."""
    return _aggregate_by(people, "country", avg_salary=avg("salary"))


def birthdate_range_by_job(people: DataFrame) -> DataFrame:
    """Return the earliest and latest birthdate per job."""
    return _aggregate_by(
        people,
        "job",
        min_birthdate=F.min("birthdate"),
        max_birthdate=F.max("birthdate"),
    )


def headcount_by_company(people: DataFrame) -> DataFrame:
    """Return the row count per company."""
    return _aggregate_by(people, "company", count_empl=count("*"))


def region_avg_salary(
    people: DataFrame, regions: DataFrame, region: str = "Asia"
) -> DataFrame:
    """Return the average salary for each country in ``region``, as ``avg_<region>_salary``."""
    countries = regions.filter(col("region") == region).select("country")
    avg_df = avg_salary_by_country(
        skew_aware_join(
            people.select("country", "salary"), countries, ["country"], "left_semi"
        )
    )
    return avg_df.select(
        "country",
        col("avg_salary").alias(f"avg_{region.lower().replace(' ', '_')}_salary"),
    )


def build_standard_reports(
    people: DataFrame, regions: DataFrame
) -> dict[str, DataFrame]:
    """Build the nine standard reports with their default parameters, keyed by report name."""
    return {
        "high_earners": high_earners(people),
        "registered_after": filter_registered_after(people),
        "country_low_earners": filter_country_low_earners(people),
        "country_phone_prefix": filter_country_phone_prefix(people),
        "country_code_prefix": filter_country_code_prefix(people),
        "avg_salary_by_country": avg_salary_by_country(people),
        "birthdate_range_by_job": birthdate_range_by_job(people),
        "headcount_by_company": headcount_by_company(people),
        "region_avg_salary": region_avg_salary(people, regions),
    }


def country_counts_sorted(people: DataFrame) -> DataFrame:
    """Return the row count per country, sorted and numbered by country name in descending order."""
    counts = people.groupBy("country").agg(count("*").alias("total_rows"))
    return with_row_number(
        counts, [desc_nulls_last("country")], "sort_position"
    ).orderBy("sort_position")


def salary_extremes(people: DataFrame) -> DataFrame:
    """Return the maximum and minimum salary."""
    return _aggregate_by(people, max_salary=F.max("salary"), min_salary=F.min("salary"))


def salary_quartiles(people: DataFrame) -> DataFrame:
    """Estimate salary quartiles per country with mergeable KLL sketches. Each quartile is an observed salary."""
    salaried_df = people.filter(col("salary").isNotNull())
    sketches = salaried_df.groupBy("country").agg(
        count("*").alias("salary_rows"),
        kll_sketch_agg_bigint("salary", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    ranks = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    quartiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in ranks.items()
    }
    return sketches.withColumns(quartiles).drop("sketch")


def with_salary_band(people: DataFrame, bands: DataFrame) -> DataFrame:
    """Range-join each person to their salary band. The band columns are null if no band matches."""
    return range_join(people, bands, "salary", "min_salary", "max_salary")


def get_distinct_values(raw_df: DataFrame) -> DataFrame:
    """Return the distinct raw salaries, parsed salaries and parsed registration dates in the raw register."""
    parsed_cols = [
        get_column_casts()[name].cast("string").alias(name)
        for name in ("salary", "registration_date")
    ]
    values_df = raw_df.select(col("salary").alias("salary_raw"), *parsed_cols)
    return values_df.unpivot(
        [], values_df.columns, "field_name", "field_value"
    ).distinct()


def find_unparseable_values(raw_df: DataFrame) -> DataFrame:
    """Return each value in the raw register that is silently cast to null, with its row count."""
    unparseable = {
        name: when(is_unparseable(col(name), expr), col(name))
        for name, expr in get_column_casts().items()
    }
    return (
        raw_df.select(
            *(
                raw_value.cast("string").alias(name)
                for name, raw_value in unparseable.items()
            )
        )
        .unpivot([], None, "field_name", "field_value")
        .dropna()
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("row_count"))
    )


def _select_contacts(people: DataFrame, condition: Column) -> DataFrame:
    return people.filter(condition).select("name", "salary", "phone", "country")


def _aggregate_by(people: DataFrame, *group_cols: str, **metrics: Column) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return people.groupBy(*group_cols).agg(*agg_exprs).select(*metrics, *group_cols)
