"""Tests that each CLI command runs its job with the given options."""

from datetime import date, datetime
from pathlib import Path

import pytest

from martwright import cli
from martwright.operators.scd2 import OPEN_END
from martwright.plans.history import control
from martwright.sources.csv_files import write_csv
from martwright.sources.raw import read_raw, register_raw
from martwright.sources.workbooks import write_workbooks
from martwright.streaming import topic_jobs
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args, **options):
        cli.main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_history_load_and_retired_folders(run, table, store, tmp_path):
    snapshot_df = table(
        [(1, "a", datetime(2024, 1, 1))], "code int, val string, at timestamp_ntz"
    )
    snapshot_df.write.parquet(str(tmp_path / "rows"))
    for run_ts in ("2024-01-02", "2024-01-03T05:00+03:00"):
        run(
            "history-load",
            snapshot=tmp_path / "rows",
            store=store.root,
            run_ts=run_ts,
            keys="code",
            changed_at="at",
        )
    assert collect_sorted_rows(
        control.read_run_log(store.current()).select("run_ts", "staged_rows")
    ) == [
        (datetime(2024, 1, 2), 1),
        (datetime(2024, 1, 3, 2), 0),
    ]
    assert "2024-01-03 02:00:00" in run("history-log", store=store.root)
    assert run("retired", store=store.root).split() == store.retired_folders() != []


def test_history_import(run, table, store, tmp_path):
    schema = "id int, val string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
    table([(1, "a", datetime(2024, 1, 1), OPEN_END, "N")], schema).write.parquet(
        str(tmp_path / "old")
    )
    run(
        "history-import",
        history=tmp_path / "old",
        store=store.root,
        mark="2024-02-01",
        source="accounts",
    )
    assert collect_sorted_rows(control.read_control(store.current())) == [
        ("accounts", datetime(2024, 2, 1))
    ]


def test_promo_mart_and_dimensions(spark, run, awkward_dir, namespace, store):
    run(
        "promo-mart",
        tables=awkward_dir,
        table=f"{namespace}.mart",
        calculation_date="2025-02-01",
        etl_version=4,
    )
    audit_columns_df = (
        spark.table(f"{namespace}.mart")
        .select("calculation_date", "etl_version")
        .distinct()
    )
    assert collect_sorted_rows(audit_columns_df) == [(date(2025, 2, 1), 4)]
    run("dimensions", tables=awkward_dir, store=store.root)
    assert not store.read("stores").isEmpty()


def test_history_load_reads_and_writes_catalog_tables(
    spark, run, table, store, namespace
):
    source_table = f"{namespace}.live"
    for day, value in ((2, "a"), (3, "b")):
        snapshot_df = table(
            [(1, value, datetime(2024, 1, day))],
            "id int, val string, update_dt timestamp_ntz",
        )
        snapshot_df.write.saveAsTable(source_table, mode="overwrite")
        run(
            "history-load",
            snapshot_table=source_table,
            store=store.root,
            run_ts=f"2024-01-0{day}",
            database=namespace,
        )
    assert collect_sorted_rows(
        spark.sql(f"SELECT val FROM {namespace}.source_history")
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(
        spark.sql(f"SELECT mark FROM {namespace}.load_control")
    ) == [(datetime(2024, 1, 3),)]


def test_lab_report(spark, run, awkward_dir, namespace, tmp_path):
    columns = {name: name for name in ("med_id", "an_id", "an_value")}
    write_workbooks(
        read_raw(spark, awkward_dir, "lab_results"), str(tmp_path / "in"), columns
    )
    stdout = run(
        "lab-report",
        workbooks=tmp_path / "in",
        tables=awkward_dir,
        output=tmp_path / "out",
    )
    assert Path(stdout.strip(), "A.xlsx").exists()

    register_raw(spark, awkward_dir, namespace, ["people", "lab_tests"])
    run(
        "lab-report",
        workbooks=tmp_path / "in",
        raw_database=namespace,
        output=tmp_path / "out",
        database=namespace,
    )
    assert (
        0
        < spark.table(f"{namespace}.final_report").count()
        < spark.table(f"{namespace}.full_report").count()
    )


def test_people_exports(spark, run, awkward_dir, namespace, tmp_path):
    people_df = read_raw(spark, awkward_dir, "people")
    input_dir = str(tmp_path / "in")
    write_csv(people_df, input_dir, sep="\t")
    assert "high_earners" in run(
        "people-reports",
        "--multiline",
        input=input_dir,
        sep="tab",
        output=tmp_path / "reports",
    )
    run(
        "country-extract",
        "--multiline",
        input=input_dir,
        sep="tab",
        output=tmp_path / "extract",
        country="Bhutan",
    )
    run(
        "salary-ranges",
        "--multiline",
        input=input_dir,
        sep="tab",
        output=tmp_path / "ranges",
    )
    assert list(tmp_path.glob("extract/*.csv")) and list(
        tmp_path.glob("ranges/salary_range=low/*.csv")
    )
    stdout = run(
        "csv-load",
        "--multiline",
        "--delivery",
        "a",
        input_dir,
        "tab",
        table=f"{namespace}.rows",
    )
    assert (
        "person_id: long" in stdout
        and spark.table(f"{namespace}.rows").count() == people_df.count()
    )


def test_product_revenue(spark, run, awkward_dir, store, tmp_path):
    read_raw(spark, awkward_dir, "topic_records").write.parquet(str(tmp_path / "inbox"))
    run("product-revenue", inbox=tmp_path / "inbox", product="Пример")
    run(
        "product-revenue",
        inbox=tmp_path / "inbox",
        product="Пример",
        window="1 day",
        store=store.root,
    )
    assert collect_sorted_rows(
        store.read(topic_jobs.PRODUCT_REVENUE).select("window_start")
    ) == [(datetime(2024, 5, 17),)]


def test_named_query(spark, run, awkward_dir, tmp_path):
    assert "max_salary" in run("query", "salary_extremes", tables=awkward_dir)
    run("query", "salary_extremes", tables=awkward_dir, output=tmp_path / "result")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (2**63 - 1, -1)
    ]
    with pytest.raises(SystemExit):
        run("query", "with_text_times", tables=awkward_dir)
