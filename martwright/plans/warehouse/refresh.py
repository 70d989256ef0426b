"""Refresh the history, mart and lab reports from catalog tables, and register the results for SQL users.

All state is stored in the target database's directory, and every step re-registers it in the catalog. A run can
therefore be interrupted at any point and resumed by a later session, even one that starts with an empty catalog.
"""

from collections.abc import Mapping
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from martwright.operators.frames import union_all
from martwright.plans.history import control, loader
from martwright.plans.history.source import SourceConfig, iter_snapshots
from martwright.plans.lab import report, rules
from martwright.plans.lab.jobs import (
    FINAL_REPORT,
    FULL_REPORT,
    RESULTS_SHEET,
    expose_reports,
)
from martwright.plans.retail.mart import load_mart
from martwright.plans.retail.tables import RetailTables
from martwright.session import run_concurrently
from martwright.sources import catalog
from martwright.sources.releases import TableStore

INPUT_TABLES = (
    "source_snapshots",
    *(field.name for field in fields(RetailTables)),
    "lab_results",
    "people",
    "lab_tests",
)
# Maps each output table to its entity key column.
OUTPUT_TABLES = {
    "history": "id",
    "load_control": "source_table",
    "promo_mart": "promo_id",
    FULL_REPORT: "patient_id",
    FINAL_REPORT: "patient_name",
}


def refresh_warehouse(
    spark: SparkSession,
    input_tables: Mapping[str, str],
    database: str,
    calculation_date: date,
) -> None:
    """Refresh ``OUTPUT_TABLES`` in ``database``. ``input_tables`` maps each of ``INPUT_TABLES`` to its catalog name.

    Loads pending snapshots into the history, overwrites the mart partition for ``calculation_date`` and rebuilds
    both reports. The three steps run concurrently.
    """
    database_dir = catalog.ensure_database(spark, database)
    retail_tables = RetailTables.from_reader(
        lambda name: spark.table(input_tables[name])
    )
    run_concurrently(
        spark,
        lambda: _load_history(
            TableStore(spark, f"{database_dir}/history_store"),
            input_tables["source_snapshots"],
            database,
        ),
        lambda: load_mart(retail_tables, f"{database}.promo_mart", calculation_date),
        lambda: _rebuild_reports(
            TableStore(spark, f"{database_dir}/report_store"), input_tables, database
        ),
    )


def summarize_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count and distinct key count per output table, plus the control table's watermark (``mark``)."""
    return union_all(
        spark.table(f"{database}.{name}").agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key_column).alias("distinct_count"),
            (
                F.max("mark")
                if name == "load_control"
                else lit(None).cast("timestamp_ntz")
            ).alias("mark"),
        )
        for name, key_column in OUTPUT_TABLES.items()
    )


def _load_history(store: TableStore, source_table: str, database: str) -> None:
    source_database, _, table_name = source_table.rpartition(".")
    source = SourceConfig(table_name)
    snapshots = store.spark.table(source_table)

    def register_tables() -> None:
        release = store.current()
        release.expose(source.table(loader.HISTORY_TABLE), f"{database}.history")
        control.register_control_table(
            release,
            f"{database}.load_control",
            source_database or store.spark.catalog.currentDatabase(),
        )

    loader.create_history(store, source, snapshots.schema)
    register_tables()
    for run_ts, snapshot in iter_snapshots(
        loader.filter_pending_snapshots(store.current(), source, snapshots)
    ):
        loader.load_run(store, source, snapshot, run_ts)
        register_tables()


def _rebuild_reports(
    store: TableStore, input_tables: Mapping[str, str], database: str
) -> None:
    results, people, tests = (
        store.spark.table(input_tables[name])
        for name in ("lab_results", "people", "lab_tests")
    )
    sheet_results = results.filter(col("sheet") == RESULTS_SHEET)
    classified_results = rules.classify_results(
        sheet_results, tests, rules.build_spelling_lookup(store.spark)
    )
    with store.draft() as draft:
        full_report_df = draft.replace(
            FULL_REPORT, report.full_report(classified_results, people)
        )
        draft.replace(FINAL_REPORT, report.final_report(full_report_df))
    expose_reports(store.current(), database)
