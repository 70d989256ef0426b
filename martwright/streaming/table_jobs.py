"""Streaming versions of the batch jobs, for raw tables that receive new rows continuously.

Each micro-batch reuses the batch job's transformations, including its size-checked and salted joins.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martwright.functions.times import year_month
from martwright.operators.frames import create_literal_df
from martwright.operators.layout import hash_bucket
from martwright.plans.history import control, loader
from martwright.plans.history.source import SourceConfig, iter_snapshots
from martwright.plans.lab import report, rules
from martwright.plans.lab.jobs import RESULTS_SHEET
from martwright.plans.retail import measures
from martwright.plans.retail.sales import build_weighted_lookups, build_weighted_sales
from martwright.plans.retail.tables import RetailTables
from martwright.scratch import materialize
from martwright.sources.releases import Draft, TableStore
from martwright.streaming import sinks

PROMO_DAILY_SALES = "promo_daily_sales"
ABNORMAL_COUNTS = "abnormal_counts"
ABNORMAL_PATIENTS = "abnormal_patients"


def start_history_load(
    snapshots: DataFrame,
    store: TableStore,
    source: SourceConfig,
    restore_deleted: bool = False,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each incoming snapshot into the source's SCD Type 2 history, skipping replayed snapshots.

    Snapshots must arrive in order and atomically, for example by moving a complete directory into the input path:
    the keys in a missing file would be treated as deleted. The job fails if more rows arrive for a loaded snapshot.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        for run_ts, snapshot in iter_snapshots(batch_df):
            is_new = loader.load_run(store, source, snapshot, run_ts, restore_deleted)
            if not is_new and snapshot.count() != control.get_source_row_count(
                store.current(), source, run_ts
            ):
                raise ValueError(
                    f"The snapshot of {run_ts} came in pieces, so the history has false deletions"
                )

    loader.create_history(store, source, snapshots.schema)
    checkpoint_location = sinks.get_checkpoint_location(
        store, source.table(loader.HISTORY_TABLE)
    )
    return sinks.start(
        snapshots.writeStream.foreachBatch(merge_batch),
        checkpoint_location,
        trigger_interval,
    )


def start_promo_revenue(
    sales: DataFrame,
    tables: RetailTables,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert daily quantity and revenue per promotion into ``PROMO_DAILY_SALES``, including all late-arriving sales.

    Prices come from the dimensions in ``tables`` as of query start; the fact table in ``tables`` is not read.
    """
    lookups = {
        key: materialize(lookup_df, "lookup")
        for key, lookup_df in build_weighted_lookups(tables).items()
    }
    month_partition = coalesce(
        year_month(col("sale_date")).cast("string"), lit("undated")
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return measures.aggregate_daily_sales(
            build_weighted_sales(replace(tables, retail_sales=batch_df), lookups)
        )

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        sinks.upsert_totals(
            draft,
            PROMO_DAILY_SALES,
            aggregate_batch(batch_df),
            ["promo_id", "sale_date"],
            month_partition,
        )

    if PROMO_DAILY_SALES not in store.current():
        store.declare(
            PROMO_DAILY_SALES,
            aggregate_batch(create_literal_df(store.spark, [], sales.schema)).schema,
        )
    return sinks.start_foreach_batch_sink(
        sales, store, PROMO_DAILY_SALES, upsert_batch, trigger_interval
    )


def start_abnormal_patients(
    results: DataFrame,
    people: DataFrame,
    tests: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
    num_buckets: int = 16,
) -> StreamingQuery:
    """Maintain ``ABNORMAL_PATIENTS``, the patients with two or more abnormal results across all micro-batches.

    ``ABNORMAL_COUNTS`` also tracks patients with only one so far. Both tables are hash-partitioned by patient,
    with ``num_buckets`` fixed on the first run, and a micro-batch rewrites only the buckets of its patients.
    ``people`` and ``tests`` are snapshotted at query start.
    """
    spelling_lookup = rules.build_spelling_lookup(store.spark)
    registrations, tests = materialize(
        report.registrations(people), "registrations"
    ), materialize(tests, "tests")

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        bucket = hash_bucket(
            draft.properties.setdefault("patient_buckets", num_buckets), "patient_id"
        )
        batch_counts = report.abnormal_counts(
            rules.classify_results(batch_df, tests, spelling_lookup), registrations
        )
        total_counts = sinks.upsert_totals(
            draft, ABNORMAL_COUNTS, batch_counts, ["patient_id"], bucket
        )
        abnormal_patients = total_counts.filter(
            col("abnormal_count") >= report.MIN_ABNORMAL_RESULTS
        )
        draft.replace_parts(ABNORMAL_PATIENTS, abnormal_patients, bucket)

    for table_name in (ABNORMAL_COUNTS, ABNORMAL_PATIENTS):
        store.declare(
            table_name, StructType.fromDDL("patient_id bigint, abnormal_count bigint")
        )
    filtered_results = results.filter(col("sheet") == RESULTS_SHEET).select(
        "med_id", "an_id", "an_value"
    )
    return sinks.start_foreach_batch_sink(
        filtered_results, store, ABNORMAL_PATIENTS, upsert_batch, trigger_interval
    )
