"""Tests for which data is preserved, replaced and deleted in catalog, text and database tables."""

import os
from datetime import UTC, date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from martwright.plans.ingest import facilities
from martwright.sources import catalog, files
from martwright.sources.text_tables import TextTable, get_text_table
from tests.support import collect_sorted_rows


def test_managed_text_table_stores_delimited_text_and_deletes_files_on_drop(
    spark, namespace
):
    prices_table = TextTable(spark, f"{namespace}.prices")
    schema_ddl = "id int COMMENT 'The owner\\'s id', price decimal(18,5), name string, at timestamp"
    prices_table.create(StructType.fromDDL(schema_ddl))
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 5, tzinfo=UTC)
    prices_table.append_values(
        [
            (1, Decimal("0.00001"), ' "a"\tb ', timestamp),
            (None, None, "", None),
            (3, None, "\\N", None),
        ]
    )

    location = catalog.get_table_location(spark, prices_table.lines)
    assert collect_sorted_rows(spark.read.text(location)) == list(
        zip(
            [
                '1\t0.00001\t "a" b \t2024-03-10 02:30:00.000005',
                "3\t\\N\t\\N\t\\N",
                "\\N\t\\N\t\t\\N",
            ]
        )
    )
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {prices_table.name}")) == [
        (None, None, "", None),
        (1, Decimal("0.00001"), ' "a" b ', timestamp.replace(tzinfo=None)),
        (3, None, None, None),
    ]
    assert prices_table.columns()[:2] == [
        ("id", "int", "The owner's id"),
        ("price", "decimal(18,5)", None),
    ]
    assert (
        "CREATE TABLE" in prices_table.definition()
        and "decimal(18,5)" in prices_table.definition()
    )

    prices_table.drop()
    assert (
        not files.exists(spark, location) and spark.catalog.listTables(namespace) == []
    )


def test_registering_external_table_does_not_drop_managed_table(
    spark, namespace, tmp_path
):
    notes_table = TextTable(spark, f"{namespace}.notes")
    notes_table.create(StructType.fromDDL("note string"))
    notes_table.append_values([("kept",)])
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        facilities.register_facility_table(spark, str(tmp_path), notes_table.name)
    assert collect_sorted_rows(notes_table.read()) == [("kept",)]


def test_register_facility_table_resolves_relative_path_and_rejects_missing_path(
    spark, namespace, tmp_path
):
    (tmp_path / "register.tsv").write_text("7\tPool\n")
    assert (
        facilities.register_facility_table(
            spark, os.path.relpath(tmp_path), f"{namespace}.text"
        )
        .read()
        .count()
        == 1
    )
    with pytest.raises(FileNotFoundError):
        facilities.register_facility_table(
            spark, str(tmp_path / "missing"), f"{namespace}.text"
        )


def test_facility_files_survive_drop_and_conversion_preserves_column_comments(
    spark, namespace, tmp_path
):
    (tmp_path / "register.tsv").write_text("id\tname\n\n7\tPool\t\t\\N\n")
    source_table = f"{namespace}.text"
    target_table = f"{namespace}.copy"
    facilities.register_facility_table(spark, str(tmp_path), source_table).drop()
    assert (tmp_path / "register.tsv").exists()

    for _ in range(2):
        converted_df = facilities.convert_facilities(
            spark, str(tmp_path), source_table, target_table
        )
    assert collect_sorted_rows(converted_df.select(converted_df.columns[:5])) == [
        (None, None, None, None, None),
        (None, "name", None, None, None),
        (7, "Pool", "", None, None),
    ]
    columns = catalog.describe_columns(spark, target_table)
    assert columns == catalog.describe_columns(spark, source_table)
    assert len(columns) == 18 and all(comment for _, _, comment in columns)


def test_rows_are_appended_by_name_and_values_by_position(spark, table, namespace):
    table_name = f"{namespace}.pairs"
    catalog.create_table(spark, table_name, StructType.fromDDL("low int, high int"))
    catalog.append_rows(table([(2, 1)], "high int, low int"), table_name)
    catalog.append_values(spark, table_name, [(3, 4)])
    assert collect_sorted_rows(spark.table(table_name)) == [(1, 2), (3, 4)]


def test_failed_replace_preserves_existing_table(spark, namespace):
    table_name = f"{namespace}.rows"
    catalog.replace_table(spark.range(2), table_name)
    with pytest.raises(Exception, match="stopped"):
        catalog.replace_table(
            spark.range(5).filter(assert_true(col("id") < 4, "stopped").isNull()),
            table_name,
        )
    assert spark.table(table_name).count() == 2


def test_replace_table_recovers_from_failure_between_drop_and_rename(spark, namespace):
    table_name = f"{namespace}.rows"
    original_drop = catalog.drop_table

    def drop_then_fail(session, dropped_name):
        original_drop(session, dropped_name)
        if dropped_name == table_name:
            raise OSError("stopped")

    catalog.replace_table(spark.range(2), table_name)
    with mock.patch.object(catalog, "drop_table", drop_then_fail), pytest.raises(
        OSError, match="stopped"
    ):
        catalog.replace_table(spark.range(3), table_name)
    with pytest.raises(Exception, match="stopped"):
        catalog.replace_table(
            spark.range(5).filter(assert_true(col("id") < 4, "stopped").isNull()),
            table_name,
        )
    assert spark.table(table_name).count() == 3
    catalog.replace_table(spark.range(4), table_name)
    assert [table.name for table in spark.catalog.listTables(namespace)] == [
        "rows"
    ] and spark.table(table_name).count() == 4


def test_weekly_coverage_matches_worked_example(table):
    weekly_hours = [
        "09:00-18:30",
        "22:00-02:00",
        "00:00-24:00",
        "10:00-10:00",
        "9:00-18:00",
        "23:00-24:01",
    ]
    rows = [
        ("1", "\\N", weekly_hours),
        ("+1", "\\N", weekly_hours),
        ("1", "", weekly_hours[:1]),
        ("2", "закрыт", weekly_hours),
        ("x", "", weekly_hours),
    ]
    lines = [
        "\t".join([key, "Pool", "North", "\\N", "", "", flag, "", *hours])
        for key, flag, hours in rows
    ]
    coverage_df = facilities.compute_weekly_coverage(
        table(zip(lines), "raw_line string")
    )
    expected_by_day = [(2, 1140), (1, 240), (1, 1440), (1, 0), (0, 0), (0, 0), (0, 0)]
    assert collect_sorted_rows(coverage_df) == [
        ("North", None, day, 2, *counts)
        for day, counts in enumerate(expected_by_day, start=1)
    ]


def test_hive_table_ddl_includes_types_comments_and_delimiter(spark, tmp_path):
    hive_session = mock.Mock(
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        conf={"spark.sql.catalogImplementation": "hive"},
    )
    hive_session.catalog.tableExists.return_value = False
    prices_table = get_text_table(hive_session, "shop.prices")
    schema = StructType.fromDDL("price decimal(18,5) COMMENT 'Net'")
    prices_table.create(schema)
    prices_table.attach(schema, str(tmp_path))

    managed_ddl, external_ddl = (
        call.args[0] for call in hive_session.sql.call_args_list
    )
    row_format = r"ROW FORMAT DELIMITED FIELDS TERMINATED BY '\t'"
    table_definition = (
        f"TABLE `shop`.`prices` (price DECIMAL(18,5) COMMENT 'Net') {row_format}"
    )
    assert managed_ddl.strip() == f"CREATE {table_definition} STORED AS TEXTFILE"
    assert (
        external_ddl
        == f"CREATE EXTERNAL {table_definition} STORED AS TEXTFILE LOCATION 'file:{tmp_path}'"
    )
    parser = spark._jsparkSession.sessionState().sqlParser()
    assert {
        parser.parsePlan(statement).nodeName()
        for statement in (managed_ddl, external_ddl)
    } == {"CreateTable"}
