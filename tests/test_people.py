"""Tests for the people export jobs, and for the people queries whose expected results cannot be expressed in SQL."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when, xxhash64

from martwright.plans.people import exports, layouts, lookups, queries, reports
from martwright.plans.people.register import read_people
from martwright.plans.people.sql import COUNTRY_EXTRACT_SQL, TYPED_PEOPLE_SQL
from martwright.sources.csv_files import write_csv
from martwright.sources.raw import read_raw
from tests.support import (
    assert_same_rows,
    check_each_data_dir,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
    override_spark_conf,
)


@pytest.fixture(scope="module")
def people_csv(spark, awkward_dir, tmp_path_factory):
    csv_dir = str(tmp_path_factory.mktemp("people") / "csv")
    people_df = read_raw(spark, awkward_dir, "people")
    write_csv(people_df.select(*reversed(people_df.columns)), csv_dir)
    return csv_dir


def test_read_people_allows_missing_id_and_extra_columns(spark, tmp_path):
    (tmp_path / "people.csv").write_text("name\tsalary\tfloor\nAnn\t12.7\t03\n")
    assert collect_sorted_rows(read_people(spark, str(tmp_path), sep="\t")) == [
        ("Ann", 12, "03")
    ]


def test_export_standard_reports_writes_reports_and_unpersists_input(
    spark, people_csv, tmp_path
):
    regions_df = lookups.build_region_lookup(spark)
    row_counts = dict(
        exports.export_standard_reports(
            people_csv, str(tmp_path / "out"), regions_df, multiline=True
        ).collect()
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert len(row_counts) == 9
    for name, expected_df in reports.build_standard_reports(
        read_people(spark, people_csv, multiline=True), regions_df
    ).items():
        actual_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(
            collect_sorted_rows(actual_df), collect_sorted_rows(expected_df)
        )
        assert row_counts[name] == actual_df.count() > 0


def test_export_partitions_by_salary_range_and_never_overwrites(
    spark, people_csv, tmp_path
):
    output_dir = tmp_path / "ranges"
    regions_df = lookups.build_region_lookup(spark)
    exported_df = exports.export_salary_ranges(
        people_csv, str(output_dir), regions_df, multiline=True
    )
    range_by_salary = dict(exported_df.select("salary", "salary_range").collect())
    assert (
        range_by_salary.items()
        >= {None: None, -1: "low", 4999: "low", 5000: "meduim"}.items()
    )
    assert (range_by_salary[10_000], range_by_salary[10_001]) == ("meduim", "high")
    assert len(list(output_dir.glob("salary_range=*"))) == 4
    assert collect_sorted_rows(
        exported_df.drop("region", "salary_range")
    ) == collect_sorted_rows(read_people(spark, people_csv, multiline=True))

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.export_salary_ranges(people_csv, str(output_dir), regions_df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.export_country(spark, people_csv, str(output_dir), "Korea")


def test_export_country_writes_semicolon_delimited_csv_with_header(
    spark, people_csv, tmp_path
):
    exported_df = exports.export_country(
        spark, people_csv, str(tmp_path / "out"), "Bhutan", multiline=True
    )
    people_df = read_people(spark, people_csv, multiline=True)
    assert (
        collect_sorted_rows(exported_df)
        == collect_sorted_rows(exports.build_country_extract(people_df, "Bhutan"))
        != []
    )
    headers = {
        file.read_text(encoding="utf-8").partition("\n")[0]
        for file in (tmp_path / "out").glob("*.csv")
    }
    assert headers == {"salary;job;company;first_name;email;reg_date"}


def test_row_counts_reconcile_across_layouts(spark, data_dirs):
    def check(data_dir):
        count_exprs = "count(*), count(*) FILTER (reg_date = DATE '2024-01-10'), count(DISTINCT [reg_date])"
        ((total_rows, rows_on_day, num_days),) = collect_sorted_rows(
            run_sql(f"SELECT {count_exprs} FROM ({COUNTRY_EXTRACT_SQL})", data_dir)
        )
        metrics_by_layout = {
            name: metrics
            for name, *metrics in collect_sorted_rows(
                queries.extract_layout_reconciliation(spark, data_dir)
            )
        }
        assert metrics_by_layout["no_control"][:3] == [total_rows, rows_on_day, 0]
        assert metrics_by_layout["one_file"] == [total_rows, rows_on_day, 0, 1]
        assert metrics_by_layout["partitioned"][:3] == [
            total_rows,
            rows_on_day,
            num_days,
        ]
        assert (
            metrics_by_layout["partitioned_repart"]
            == metrics_by_layout["partitioned_coalesce"]
            == [total_rows, rows_on_day, num_days, num_days]
        )

    check_each_data_dir(spark, data_dirs, check)


def test_layouts_control_file_counts_and_use_partition_pruning(spark, tmp_path):
    high_volume_day = date(2024, 1, 10)
    low_volume_day = date(2024, 1, 11)
    reg_date = when(col("id") % 1000 > 1, high_volume_day).when(
        col("id") % 1000 == 1, low_volume_day
    )
    extract_df = spark.range(30_000, numPartitions=3).select(
        xxhash64("id").alias("salary"), reg_date.alias("reg_date")
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        report_df = layouts.reconcile_layouts(
            extract_df, str(tmp_path), high_volume_day
        )
    file_counts = {
        name: len(list((tmp_path / name).rglob("*.csv"))) for name in layouts.LAYOUTS
    }
    assert file_counts == dict(
        no_control=3,
        one_file=1,
        partitioned=5,
        partitioned_repart=3,
        partitioned_coalesce=3,
    )
    assert (
        len(list(tmp_path.glob(f"partitioned/reg_date={high_volume_day}/*.csv"))) == 3
    )
    assert dict(report_df.select("layout", "data_files").collect()) == file_counts
    assert (
        get_physical_plan(report_df).count("PartitionFilters: [isnotnull(reg_date") == 3
    )


def assert_close_quartiles(quartiles, salaries):
    salaries_by_country = defaultdict(list)
    for country, salary in salaries:
        salaries_by_country[country].append(salary)
    assert {row[0]: row[1] for row in quartiles} == {
        country: len(values) for country, values in salaries_by_country.items()
    }
    for country, count, *estimates in quartiles:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75), estimates, strict=True):
            assert estimate in salaries_by_country[country]
            assert (
                sum(salary < estimate for salary in salaries_by_country[country])
                / count
                <= quantile + 0.01
            )
            assert (
                sum(salary <= estimate for salary in salaries_by_country[country])
                / count
                >= quantile - 0.01
            )


def test_approx_quartiles_are_observed_salaries_within_one_percent_rank_error(
    spark, data_dirs
):
    def check(data_dir):
        salaries = run_sql(
            f"SELECT country, salary FROM ({TYPED_PEOPLE_SQL}) WHERE salary IS NOT NULL",
            data_dir,
        )
        assert_close_quartiles(
            collect_sorted_rows(queries.salary_quantiles_approx(spark, data_dir)),
            collect_sorted_rows(salaries),
        )

    check_each_data_dir(spark, [*data_dirs, get_sample_data_dir("sf0.1")], check)


def test_approx_quartiles_stay_accurate_when_group_far_exceeds_sketch_size(spark):
    people_df = spark.range(200_000, numPartitions=20).selectExpr(
        "'Korea' AS country", "xxhash64(id) AS salary"
    )
    assert_close_quartiles(
        collect_sorted_rows(reports.salary_quartiles(people_df)),
        collect_sorted_rows(people_df),
    )
