"""Tests that the warehouse refresh resumes from its persisted tables."""

from datetime import date

from martwright.plans.history.queries import with_text_times
from martwright.plans.history.sql import HISTORY_SQL
from martwright.plans.lab.sql import FULL_REPORT_SQL
from martwright.plans.warehouse import refresh
from martwright.sources import catalog
from martwright.sources.raw import register_raw
from tests.support import assert_matches_sql, collect_sorted_rows, fail_before_publish

MONDAY = date(2025, 1, 13)
TUESDAY = date(2025, 1, 14)


def test_refresh_resumes_in_new_catalog_after_failure(spark, awkward_dir, namespace):
    raw_db = catalog.create_scratch_database(spark, "raw")
    input_tables = register_raw(spark, awkward_dir, raw_db, refresh.INPUT_TABLES) | {
        "source_snapshots": f"{raw_db}.accounts"
    }
    spark.sql(
        f"CREATE VIEW {raw_db}.accounts AS SELECT * FROM {raw_db}.source_snapshots WHERE day(run_ts) < 5"
    )
    refresh.refresh_warehouse(spark, input_tables, namespace, MONDAY)
    initial_summary = collect_sorted_rows(refresh.summarize_tables(spark, namespace))

    spark.sql(
        f"ALTER VIEW {raw_db}.accounts AS SELECT * FROM {raw_db}.source_snapshots"
    )
    with fail_before_publish():
        refresh.refresh_warehouse(spark, input_tables, namespace, TUESDAY)
    assert (
        collect_sorted_rows(refresh.summarize_tables(spark, namespace))
        == initial_summary
    )

    new_db = f"{namespace}_anew"
    spark.sql(
        f"CREATE DATABASE {new_db} LOCATION '{catalog.ensure_database(spark, namespace)}'"
    )
    refresh.refresh_warehouse(spark, input_tables, new_db, TUESDAY)
    assert_matches_sql(
        with_text_times(spark.sql(f"SELECT * FROM {new_db}.history")),
        HISTORY_SQL,
        awkward_dir,
    )
    assert_matches_sql(
        spark.sql(f"SELECT * FROM {new_db}.full_report"), FULL_REPORT_SQL, awkward_dir
    )
    assert collect_sorted_rows(
        spark.sql(f"SELECT source_schema, source_table FROM {new_db}.load_control")
    ) == [(raw_db, "accounts")]
    assert collect_sorted_rows(
        spark.sql(f"SELECT DISTINCT calculation_date FROM {new_db}.promo_mart")
    ) == [(MONDAY,), (TUESDAY,)]
