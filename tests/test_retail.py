"""Tests for the retail mart, its reloads, and the retail queries that have no reference SQL equivalent."""

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, explode, lit, sequence

from martwright.operators import joins
from martwright.operators.constraints import ConstraintError
from martwright.plans.retail import (
    analysis,
    dimensions,
    mart,
    quality,
    queries,
    rollup,
    storage,
)
from martwright.plans.retail.sales import build_weighted_sales
from martwright.plans.retail.sql import PROMO_TOTALS_SQL
from martwright.plans.retail.tables import RetailTables
from martwright.sources import catalog
from martwright.sources.raw import SCHEMAS
from tests.support import (
    check_each_data_dir,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
    override_spark_conf,
    fail_before_publish,
)

CURRENT_VERSION_FIELDS = (None, None, 1, 1)
NEW_YEAR_EPOCH_SECONDS = 1_704_067_200
SECONDS_PER_DAY = 86_400
MONDAY = date(2025, 1, 13)
TUESDAY = date(2025, 1, 14)

EXAMPLE = {
    "retail_sales": [
        (1, 1, 1, 1, NEW_YEAR_EPOCH_SECONDS, 1, 1),
        (2, 2, 2, 2, NEW_YEAR_EPOCH_SECONDS, 2, 1),
        (3, 99, 1, 1, NEW_YEAR_EPOCH_SECONDS + 19 * SECONDS_PER_DAY, 3, 1),
        (4, 1, 1, 3, NEW_YEAR_EPOCH_SECONDS + 40 * SECONDS_PER_DAY, 5, None),
        (5, 1, 1, 3, None, 5, 77),
    ],
    "products": [
        (1, "Tea", 1, Decimal("10.05"), 1, *CURRENT_VERSION_FIELDS),
        (2, "Soap", 2, Decimal("20.00"), 1, *CURRENT_VERSION_FIELDS),
    ],
    "product_groups": [
        (1, "category", "Drinks", 1, *CURRENT_VERSION_FIELDS),
        (2, "category", "Care", 1, *CURRENT_VERSION_FIELDS),
        (1, "department", "Daily needs", None, *CURRENT_VERSION_FIELDS),
        (1, "brand", "House brand", None, "soon", None, 1, 1),
    ],
    "promotions": [
        (
            1,
            "January",
            Decimal("10.00"),
            "2024-01-01",
            "2024-1-10",
            *CURRENT_VERSION_FIELDS,
        ),
        (
            2,
            "February",
            Decimal("20.00"),
            "2024-02-01",
            "2024-02-05",
            *CURRENT_VERSION_FIELDS,
        ),
    ],
    "stores": [
        (1, "One", "Town", "North", *CURRENT_VERSION_FIELDS),
        (2, "Two", "Town", "South", *CURRENT_VERSION_FIELDS),
    ],
    "shoppers": [
        (1, "A", None, 1, None, *CURRENT_VERSION_FIELDS),
        (2, "B", "1.1.20", 1, None, *CURRENT_VERSION_FIELDS),
        (3, "C", None, 2, None, *CURRENT_VERSION_FIELDS),
    ],
}


@pytest.fixture
def example(table):
    return RetailTables(
        **{name: table(rows, SCHEMAS[name]) for name, rows in EXAMPLE.items()}
    )


def format_rows(df):
    return [" ".join(map(str, row)) for row in collect_sorted_rows(df)]


def test_load_mart_computes_expected_measures(example, namespace):
    mart_df = mart.load_mart(example, f"{namespace}.mart", MONDAY, etl_version=3)
    measure_cols = mart_df.columns[
        mart_df.columns.index("promo_duration_days") : mart_df.columns.index(
            "category_id"
        )
    ]
    assert format_rows(
        mart_df.select(
            "promo_id", *measure_cols, "calculation_date", "etl_version"
        ).distinct()
    ) == [
        "1 10 6 45.05 3.0000 45.0500 2 2 2 0.6667 0.9001 4.5050 2025-01-13 3",
        "2 5 None None None None None None None None None None 2025-01-13 3",
    ]
    assert format_rows(
        mart_df.select(
            *mart.GRAIN, "group_sales_quantity", "group_revenue", "group_sales_ratio"
        )
    ) == [
        "1 None North 1 3 9.05 0.5000",
        "1 None South 1 3 36.00 0.5000",
        "1 1 North 1 1 9.05 0.1667",
        "1 1 South 1 1 9.05 0.1667",
        "1 2 North 1 2 36.00 0.3333",
        "1 2 South 1 2 36.00 0.3333",
        "2 None None None None None None",
    ]


def test_reload_overwrites_only_its_date_and_reports_duplicate_grain(
    spark, example, namespace
):
    table_name = f"{namespace}.mart"
    monday_rows = collect_sorted_rows(mart.load_mart(example, table_name, MONDAY))
    mart.load_mart(example, table_name, TUESDAY)
    unsold_promo_df = example.promotions.filter("promo_id = 2")
    mart.load_mart(
        replace(example, promotions=unsold_promo_df.union(unsold_promo_df)),
        table_name,
        TUESDAY,
        etl_version=2,
    )

    mart_df = spark.table(table_name)
    assert collect_sorted_rows(mart_df.groupBy("calculation_date").count()) == [
        (MONDAY, len(monday_rows)),
        (TUESDAY, 2),
    ]
    assert mart_df.select("analysis_id").distinct().count() == len(monday_rows) + 2
    duplicates_df = spark.table(f"{table_name}_repeated_grain").select(
        "calculation_date", "promo_id", "row_count"
    )
    assert collect_sorted_rows(duplicates_df) == [(TUESDAY, 2, 2)]


def test_reload_from_empty_catalog_at_same_location_preserves_other_dates(
    spark, namespace
):
    for calculation_date, row_count in ((MONDAY, 9), (MONDAY, 2), (TUESDAY, 3)):
        mart.load_snapshot(
            spark.range(row_count), f"{namespace}.snapshots", calculation_date
        )
    spark.sql(
        f"CREATE DATABASE {namespace}_anew LOCATION '{catalog.ensure_database(spark, namespace)}'"
    )
    mart.load_snapshot(spark.range(4), f"{namespace}_anew.snapshots", TUESDAY)
    counts_df = (
        spark.table(f"{namespace}_anew.snapshots").groupBy("calculation_date").count()
    )
    assert collect_sorted_rows(counts_df) == [(MONDAY, 2), (TUESDAY, 4)]


def test_ratio_overflow_is_reported_without_falling_back_to_region_ratio(
    spark, table, example, namespace
):
    offsetting_sales_df = table(
        [
            (1, 1, 1, 1, NEW_YEAR_EPOCH_SECONDS, 500, 1),
            (2, 2, 1, 1, NEW_YEAR_EPOCH_SECONDS, -499, 1),
        ],
        SCHEMAS["retail_sales"],
    )
    mart_df = mart.load_mart(
        replace(example, retail_sales=offsetting_sales_df), f"{namespace}.mart", MONDAY
    )
    ratios_df = mart_df.filter("promo_id = 1").select(
        "group_sales_quantity", "group_sales_ratio"
    )
    assert collect_sorted_rows(ratios_df) == [(-499, None), (500, None)]
    overflow_df = spark.table(f"{namespace}.mart_overflowed_ratios").select(
        "group_sales_quantity", "total_sales_quantity"
    )
    assert collect_sorted_rows(overflow_df) == [(-499, 1), (500, 1)]


def test_breakdown_keeps_and_reports_groups_with_ratio_overflow(
    table, example, store, caplog
):
    offsetting_sales_df = table(
        [
            (1, 1, 1, 1, NEW_YEAR_EPOCH_SECONDS, 100, 1),
            (2, 2, 1, 1, NEW_YEAR_EPOCH_SECONDS, -99, 1),
        ],
        SCHEMAS["retail_sales"],
    )
    sales_df = build_weighted_sales(replace(example, retail_sales=offsetting_sales_df))
    ratios_df = mart.publish_breakdown(sales_df, "category_id", store).select(
        "group_sales_quantity", "group_sales_ratio"
    )
    assert collect_sorted_rows(ratios_df) == [(-99, Decimal(-99)), (100, None)]
    overflow_df = store.read("by_category_id_overflowed_ratios").select(
        "group_sales_quantity", "total_sales_quantity"
    )
    assert (
        collect_sorted_rows(overflow_df) == [(100, 1)]
        and "by_category_id_overflowed_ratios" in caplog.text
    )


def test_hierarchy_rollup_aggregates_each_level(example):
    assert format_rows(rollup.build_hierarchy_rollup(example)) == [
        "brand None None None 1 3 None 3 None",
        "brand 1 1 1 3 11 110.55 6 60.30",
        "brand 1 2 1 1 2 40.00 2 40.00",
        "category None None None 1 3 None 3 None",
        "category 1 1 None 3 11 110.55 6 60.30",
        "category 1 2 None 1 2 40.00 2 40.00",
        "department None None None 1 3 None 3 None",
        "department 1 None None 4 13 150.55 8 100.30",
        "total None None None 5 16 150.55 11 100.30",
    ]


def test_computes_revenue_at_historical_prices_and_finds_invalid_periods(
    table, example
):
    price_periods = [
        (1, None, "2024-1-2", 1),
        (10, "2024-01-02", "2024-01-03", 1),
        (20, "2024-01-02", "2024-01-02", 2),
        (99, "2024-01-09", "2024-01-08", 3),
    ]
    product_rows = [
        (1, "Tea", 1, Decimal(price), 1, start, end, 0, version)
        for price, start, end, version in price_periods
    ]
    sales_rows = [
        (day, 1, 1, 1, NEW_YEAR_EPOCH_SECONDS + day * SECONDS_PER_DAY, 2, 1)
        for day in range(4)
    ] + [(9, 1, 1, 1, None, 2, 7)]
    tables = replace(example, products=table(product_rows, SCHEMAS["products"]))
    revenue_df = analysis.compute_revenue_at_historical_prices(
        replace(tables, retail_sales=table(sales_rows, SCHEMAS["retail_sales"]))
    )
    assert collect_sorted_rows(revenue_df) == [
        (1, 4, 1, 2 * (1 + 20 + 10)),
        (7, 1, 1, None),
    ]
    assert collect_sorted_rows(quality.find_invalid_periods(tables)) == [
        ("product", 1, 4, 2, 1, 1)
    ]


def test_computes_quantity_uplift_over_baseline(table):
    baseline_rows = [(1, 1, None), (1, 3, None), (2, 4, None), (2, -4, None)]
    promo_rows = [(1, 5, 7), (1, 3, 7), (2, 4, 7), (3, 50, 7), (1, 0, 7), (3, 1, 8)]
    sales_df = table(
        baseline_rows + promo_rows, "product_id bigint, quantity int, promo_id bigint"
    )
    assert collect_sorted_rows(analysis.compute_quantity_uplift(sales_df)) == [
        (7, 2, 5 + 3 + 4, 2 + 2 + 4, 0.5)
    ]


def test_failed_reload_preserves_previous_snapshot(spark, namespace):
    table_name = f"{namespace}.snapshots"
    mart.load_snapshot(spark.range(2), table_name, MONDAY)
    failing_df = spark.range(8, numPartitions=4).filter(
        assert_true(col("id") < 7, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        mart.load_snapshot(failing_df, table_name, MONDAY)
    assert spark.table(table_name).count() == 2
    assert mart.load_snapshot(spark.range(3), table_name, MONDAY).count() == 3


def test_load_mart_rejects_null_etl_version(spark, example, namespace):
    with pytest.raises(ConstraintError, match="etl_version_filled"):
        mart.load_mart(example, f"{namespace}.mart", MONDAY, etl_version=None)
    assert not spark.catalog.tableExists(f"{namespace}.mart")


def test_duplicate_dimension_rows_scale_sums_without_row_fanout(example):
    duplicated_shoppers_df = example.shoppers.withColumn(
        "copy", explode(sequence(lit(1), lit(1000)))
    ).drop("copy")
    sales_df = build_weighted_sales(replace(example, shoppers=duplicated_shoppers_df))
    assert collect_sorted_rows(
        sales_df.agg(count("*"), F.sum("sale_rows"), F.sum("revenue_cents"))
    ) == [(3, 3000, 4_505_000)]


def test_publishes_typed_dimensions_and_quarantines_invalid_rows(example, store):
    dimensions.publish_dimensions(example, store)
    dimensions.publish_current_shoppers(example.shoppers, store)
    promotions_df = store.read("promotions")
    assert collect_sorted_rows(
        promotions_df.select(
            "end_date", "promo_duration_days", "effective_from", "effective_to"
        )
    ) == [
        (date(2024, 1, 10), 10, date(1900, 1, 1), date.max),
        (date(2024, 2, 5), 5, date(1900, 1, 1), date.max),
    ]
    assert collect_sorted_rows(
        store.read("product_groups", ["department", "brand"]).select("group_name")
    ) == [("Daily needs",)]
    ((dimension, member_id, raw_row),) = collect_sorted_rows(
        store.read(dimensions.DIMENSION_QUARANTINE)
    )
    assert (dimension, member_id) == (
        "brand",
        1,
    ) and '"effective_from":"soon"' in raw_row
    assert collect_sorted_rows(store.read(dimensions.SHOPPER_QUARANTINE)) == [
        EXAMPLE["shoppers"][1]
    ]


def test_repair_current_flags_is_atomic_and_idempotent(store, table):
    rows = [(1, 1, None), (1, 1, 1), (1, 1, 2), (1, 1, 2), (1, None, 0), (1, 0, 3)]
    with store.draft() as draft:
        original_rows = collect_sorted_rows(
            draft.replace(
                "members", table(rows, "id int, is_current int, version_number int")
            )
        )
    with fail_before_publish():
        dimensions.repair_current_flags(store, "members", "id")
    assert collect_sorted_rows(store.read("members")) == original_rows

    dimensions.repair_current_flags(store, "members", "id")
    repaired_df = store.read("members")
    assert collect_sorted_rows(repaired_df.filter("was_updated")) == [(1, 0, 1, True)]
    dimensions.repair_current_flags(store, "members", "id")
    assert collect_sorted_rows(store.read("members")) == collect_sorted_rows(
        repaired_df.withColumn("was_updated", lit(False))
    )


def test_archive_is_partitioned_by_month_and_reads_prune_partitions(
    spark, example, tmp_path
):
    archive_dir = tmp_path / "archive"
    storage.archive_sales(example.retail_sales, str(archive_dir))
    assert collect_sorted_rows(
        storage.read_archive(spark, str(archive_dir)).drop("sale_month")
    ) == collect_sorted_rows(example.retail_sales)
    assert len(list(archive_dir.glob("sale_month=*"))) == 3

    # Corrupt February's files so the query fails unless that partition is pruned.
    for parquet_file in Path(archive_dir, "sale_month=202402").glob("*.parquet"):
        parquet_file.write_bytes(b"not Parquet")
    january_df = storage.compute_daily_volumes(
        storage.read_archive(spark, str(archive_dir)),
        date(2024, 1, 1),
        date(2024, 1, 19),
    )
    assert collect_sorted_rows(january_df) == [(date(2024, 1, 1), 2, 2, 3)]


def test_approximate_reach_is_within_five_percent(spark, data_dirs):
    def check(data_dir):
        exact_rows = collect_sorted_rows(
            run_sql(
                f"SELECT promo_id, COLUMNS('^unique_') FROM ({PROMO_TOTALS_SQL})",
                data_dir,
            )
        )
        for approx_row, exact_row in zip(
            collect_sorted_rows(queries.promo_reach_approx(spark, data_dir)),
            exact_rows,
            strict=True,
        ):
            assert approx_row[0] == exact_row[0]
            assert approx_row[1:] == pytest.approx(exact_row[1:], rel=0.05)

    check_each_data_dir(spark, [*data_dirs, get_sample_data_dir("sf0.1")], check)


def test_repartitioning_balances_rows_preserves_counts_and_colocates_stores(
    spark, data_dirs
):
    def check(data_dir):
        ((row_count, store_count),) = collect_sorted_rows(
            run_sql(
                "SELECT count(*), count(DISTINCT [store_id]) FROM retail_sales",
                data_dir,
            )
        )
        profile = collect_sorted_rows(queries.sales_rebalance_profile(spark, data_dir))
        layouts = ("even", "merged", "by_store")
        even_sizes, merged_sizes, by_store_sizes = (
            [row[2] for row in profile if row[0] == layout] for layout in layouts
        )
        assert [row[1] for row in profile] == [0, 1, 2, 3, 0, 1, 2, 3, 0, 1, 2]
        assert (
            sum(even_sizes) == sum(by_store_sizes) == row_count
            and max(even_sizes) - min(even_sizes) <= 1
        )
        assert merged_sizes == [
            even_sizes[0] + even_sizes[1],
            even_sizes[2],
            even_sizes[3],
        ]
        assert sum(row[3] for row in profile if row[0] == "by_store") == store_count
        assert (
            sum(
                size
                for _, size in collect_sorted_rows(
                    queries.sales_partition_profile(spark, data_dir)
                )
            )
            == row_count
        )

    check_each_data_dir(spark, data_dirs, check)


def test_discount_model_generalizes_to_holdout_sales(example, table):
    rng = np.random.default_rng(1)
    promo_ids = rng.integers(1, 3, 2000)
    quantities = 2 + 3 * promo_ids + rng.integers(-1, 2, 2000)
    train_rows = [
        (
            sale_id,
            1,
            1,
            1,
            NEW_YEAR_EPOCH_SECONDS,
            int(quantities[sale_id]),
            int(promo_ids[sale_id]),
        )
        for sale_id in range(1500)
    ]
    (fit,) = analysis.fit_discount_response(
        replace(example, retail_sales=table(train_rows, SCHEMAS["retail_sales"]))
    ).collect()

    assert [fit.slope, fit.intercept] == pytest.approx(
        np.polyfit(10 * promo_ids[:1500], quantities[:1500], 1)
    )
    residuals = quantities[1500:] - fit.intercept - fit.slope * 10 * promo_ids[1500:]
    assert np.sqrt(np.mean(residuals**2)) == pytest.approx(fit.rmse, rel=0.1)


@pytest.mark.parametrize(
    "query",
    [queries.promo_summary, queries.sales_orphan_keys, queries.sales_rebalance_profile],
)
def test_plan_scans_fact_table_once_without_python_udfs_or_cross_joins(spark, query):
    plan = get_physical_plan(query(spark, get_sample_data_dir("sf0.001")))
    assert plan.count("retail_sales.parquet]") == 1
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoop")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(
        queries.promo_by_region(spark, get_sample_data_dir("sf0.001"))
    )
    assert (
        "PushedFilters: [IsNotNull(promo_id)]" in plan
        and plan.count("EqualTo(is_current,1)") == 5
    )
    assert not any(
        column in plan
        for column in ("sale_id", "sale_epoch", "customer_name", "effective_from")
    )


def test_salted_star_join_profiles_once_prunes_columns_and_adds_no_sort(spark):
    no_broadcast_conf = override_spark_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
        },
    )
    frequent_keys_patch = mock.patch.object(
        joins, "_frequent_keys", wraps=joins._frequent_keys
    )
    with no_broadcast_conf, frequent_keys_patch as frequent_keys_spy:
        result_df = queries.promo_by_region(spark, get_sample_data_dir("sf0.01"))
        plan = get_physical_plan(result_df)
        salted_rows = collect_sorted_rows(result_df)
    assert [
        len(call.args[1])
        for call in frequent_keys_spy.call_args_list
        if "store_id" in call.args[0].columns
    ] == [4]
    assert "_salt" in plan and "sale_epoch" not in plan and "sale_id" not in plan
    assert not re.search(r"Arguments: .*xxhash64.* ASC", plan)
    assert salted_rows == collect_sorted_rows(
        queries.promo_by_region(spark, get_sample_data_dir("sf0.01"))
    )
