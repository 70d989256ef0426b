"""Tests for streaming jobs across micro-batches, with late data, restarts and replays. All messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, day
from pyspark.sql.streaming import DataStreamReader

from martwright.plans.history import loader
from martwright.plans.history.queries import SOURCE, with_text_times
from martwright.plans.history.sql import HISTORY_SQL
from martwright.plans.lab import report
from martwright.plans.lab.sql import FINAL_REPORT_SQL
from martwright.plans.retail.sql import PROMO_DAILY_SALES_SQL
from martwright.plans.retail.tables import RetailTables
from martwright.sources import files, topics
from martwright.sources.raw import SCHEMAS, read_raw, stream_raw
from martwright.streaming import table_jobs, topic_jobs
from martwright.streaming.payloads import decode_sales
from tests.awkward import MALFORMED_PAYLOADS
from tests.support import assert_matches_sql, collect_sorted_rows, fail_before_publish

START = datetime(2024, 1, 1)
PRODUCT = "Gift box"


def make_sale_payload(amount, offset_seconds, product=PRODUCT):
    epoch_seconds = int(START.replace(tzinfo=UTC).timestamp()) + offset_seconds
    return json.dumps(
        {"product": product, "amount": amount, "timestamp": epoch_seconds}
    ).encode()


BATCHES = [
    [
        make_sale_payload(10, 1),
        make_sale_payload(5.5, 9),
        make_sale_payload(7, 2, "Other"),
        b"{cut",
    ],
    [make_sale_payload(2, 10), make_sale_payload(1, 4000)],
    [make_sale_payload(4, 3)],
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def send(table, inbox):
    """Return a function that appends messages to the topic archive."""
    offsets = count()

    def append_messages(payloads, topic="sales", partition=0):
        records = [
            (next(offsets), topic, partition, START, payload) for payload in payloads
        ]
        table(records, SCHEMAS["topic_records"]).coalesce(1).write.mode(
            "append"
        ).parquet(inbox)

    return append_messages


@pytest.fixture
def sales(spark, inbox):
    return topics.subscribe_archive(spark, inbox, "sales")


def collect_revenue_by_window_offset(windows_df):
    totals = collect_sorted_rows(windows_df.select("window_start", "total_revenue"))
    return {(window_start - START).seconds: revenue for window_start, revenue in totals}


def run_with_replay(start_query):
    """Fail a query right after it publishes a micro-batch, then restart it so that batch is replayed."""
    original_create_text = files.create_text

    def publish_then_fail(*args):
        original_create_text(*args)
        raise OSError("stopped")

    with mock.patch.object(files, "create_text", publish_then_fail), pytest.raises(
        Exception, match="stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_decodes_only_correctly_typed_fields(table):
    malformed = [
        *MALFORMED_PAYLOADS,
        b'{"amount": NaN, "product": "a"}',
        b'{"product": "a"}, {}',
    ]
    malformed += [
        make_sale_payload(12.5, 0) + b"] junk",
        make_sale_payload(12.5, 0) + b',{"timestamp": 0}] junk',
        make_sale_payload(12.5, 0) + b",null",
    ]
    expected = dict.fromkeys(malformed, (None, None, None))
    expected[b'{"product": "a", "amount": 1e999}'] = expected[
        b'{"product": "a", "amount": -1e999}'
    ] = ("a", None, None)
    expected[b'{"product": 7, "amount": "1", "timestamp": 1.0}'] = (None, None, None)
    expected[b'{"timestamp": -1, "x": {"amount": 1}, "product": "a\\u0020b"}\n'] = (
        "a b",
        None,
        None,
    )
    expected[b'{"amount": {"timestamp": 9}, "timestamp": 0}'] = (
        None,
        None,
        datetime(1970, 1, 1),
    )
    decoded_rows = collect_sorted_rows(
        decode_sales(table(zip(expected), "payload binary"))
    )
    assert {payload: tuple(fields) for payload, *fields in decoded_rows} == expected


def test_complete_mode_counts_late_sales_exactly_once_across_restarts(
    send, sales, store
):
    def start_query():
        return topic_jobs.start_product_revenue(sales, store, PRODUCT)

    send(BATCHES[0])
    start_query().awaitTermination()
    send(BATCHES[1])
    with fail_before_publish():
        start_query().awaitTermination()
    assert collect_revenue_by_window_offset(store.read(topic_jobs.PRODUCT_REVENUE)) == {
        0: 15.5
    }

    send(BATCHES[2])
    run_with_replay(start_query)
    assert collect_revenue_by_window_offset(store.read(topic_jobs.PRODUCT_REVENUE)) == {
        0: 19.5,
        10: 2,
        4000: 1,
    }


def test_closed_windows_are_emitted_once_and_evicted_from_state(
    spark, send, sales, tmp_path
):
    for batch in BATCHES:
        send(batch)
        query = topic_jobs.start_closed_windows(sales, str(tmp_path / "out"), PRODUCT)
        query.awaitTermination()
    closed_windows_df = topic_jobs.read_closed_windows(spark, str(tmp_path / "out"))
    assert (
        collect_revenue_by_window_offset(closed_windows_df) == {0: 15.5, 10: 2}
        and closed_windows_df.count() == 2
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_upsert_rewrites_only_changed_hourly_partitions_and_is_idempotent(
    send, sales, store
):
    send(BATCHES[0] + BATCHES[1])
    topic_jobs.start_revenue_upsert(sales, store).awaitTermination()
    initial_partition_dirs = set(store.current().folders(topic_jobs.REVENUE_BY_PRODUCT))
    send(BATCHES[2])
    run_with_replay(lambda: topic_jobs.start_revenue_upsert(sales, store))

    revenue_df = store.read(topic_jobs.REVENUE_BY_PRODUCT)
    assert collect_revenue_by_window_offset(
        revenue_df.filter(col("product_name") == PRODUCT)
    ) == {0: 19.5, 10: 2, 4000: 1}
    assert collect_revenue_by_window_offset(
        revenue_df.filter(col("product_name") == "Other")
    ) == {0: 7}
    assert (
        len(initial_partition_dirs) == 2
        and len(
            initial_partition_dirs
            & set(store.current().folders(topic_jobs.REVENUE_BY_PRODUCT))
        )
        == 1
    )


def test_counts_numeric_messages_by_arrival_time(spark, send, inbox, store):
    send([b"7", b" +8.5", b"seven", None], topic="numbers")
    send([b"9"], topic="numbers")
    send([b"1"], topic="sales")
    numbers_stream = topics.subscribe_archive(
        spark, inbox, "numbers", files_per_batch=1
    )
    topic_jobs.start_number_counts(numbers_stream, store).awaitTermination()
    assert collect_sorted_rows(store.read(topic_jobs.NUMBER_COUNTS)) == [
        (START, START + timedelta(seconds=5), 3)
    ]


def test_skips_backlog_on_first_start_and_quarantines_malformed_records(
    spark, send, inbox, store, tmp_path
):
    output_dir = str(tmp_path / "decoded")

    def run_decoding_job():
        records_stream = topics.subscribe_archive_from_latest(store, inbox, "sales")
        topic_jobs.start_sales_decoding(records_stream, output_dir).awaitTermination()

    send([make_sale_payload(1, 0), b"old"])
    run_decoding_job()
    send([make_sale_payload(2, 5), b"{cut"])
    send([make_sale_payload(None, 6)], partition=1)
    run_decoding_job()
    run_decoding_job()
    assert collect_sorted_rows(topic_jobs.read_decoded_sales(spark, output_dir)) == [
        (0, 2, PRODUCT, 2, START + timedelta(seconds=5)),
        (1, 4, PRODUCT, None, START + timedelta(seconds=6)),
    ]
    assert collect_sorted_rows(
        topic_jobs.read_quarantined_records(spark, output_dir)
    ) == [(0, 3, START, b"{cut")]


def test_kafka_and_archive_sources_produce_identical_records(spark, table):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = table(
        [(None, b"7", "sales", 2, 40, START.replace(tzinfo=UTC))], schema
    )
    with mock.patch.object(
        DataStreamReader, "load", return_value=messages_df
    ) as mock_load:
        kafka_df = topics.subscribe_kafka(spark, "broker.example:9092", "sales")
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "sales",
        "startingOffsets": "latest",
    }
    archive_df = topics.from_archive(
        table([(40, "sales", 2, START, b"7")], SCHEMAS["topic_records"]), "sales"
    )
    assert kafka_df.dtypes == archive_df.dtypes and collect_sorted_rows(
        kafka_df
    ) == collect_sorted_rows(archive_df)


@pytest.fixture
def arrive(spark, awkward_dir, inbox):
    """Return a function that streams a raw table into a job in two micro-batches and replays the second."""

    def stream_in_two_batches(table_name, is_first_batch, start_query):
        raw_df = read_raw(spark, awkward_dir, table_name)
        raw_stream = stream_raw(spark, inbox, table_name)
        raw_df.filter(is_first_batch).write.parquet(str(Path(inbox, "first")))
        start_query(raw_stream).awaitTermination()
        raw_df.filter(~is_first_batch).write.parquet(str(Path(inbox, "second")))
        run_with_replay(lambda: start_query(raw_stream))

    return stream_in_two_batches


def test_streaming_history_matches_batch_load(arrive, store, awkward_dir):
    arrive(
        "source_snapshots",
        day("run_ts") < 5,
        lambda stream: table_jobs.start_history_load(stream, store, SOURCE),
    )
    assert_matches_sql(
        with_text_times(loader.read_history(store.current(), SOURCE)),
        HISTORY_SQL,
        awkward_dir,
    )


def test_history_load_fails_on_snapshot_split_across_batches(
    spark, table, inbox, store
):
    def load_partial_snapshot(keys):
        partial_snapshot_df = table(
            [(key, "a", START, START) for key in keys], SCHEMAS["source_snapshots"]
        )
        partial_snapshot_df.write.mode("append").parquet(inbox)
        table_jobs.start_history_load(
            stream_raw(spark, inbox, "source_snapshots"), store, SOURCE
        ).awaitTermination()

    load_partial_snapshot([1, 2])
    with pytest.raises(Exception, match="came in pieces"):
        load_partial_snapshot([3])


def test_streaming_promo_revenue_matches_batch_result(
    spark, arrive, store, awkward_dir
):
    tables = RetailTables.read(spark, awkward_dir)
    arrive(
        "retail_sales",
        col("sale_id") < 150,
        lambda stream: table_jobs.start_promo_revenue(stream, tables, store),
    )
    assert_matches_sql(
        store.read(table_jobs.PROMO_DAILY_SALES), PROMO_DAILY_SALES_SQL, awkward_dir
    )


def test_streaming_abnormal_patients_match_batch_report(
    spark, arrive, store, awkward_dir
):
    people_df = read_raw(spark, awkward_dir, "people")
    lab_tests_df = read_raw(spark, awkward_dir, "lab_tests")
    is_first_batch = col("workbook") == "first.xlsx"
    arrive(
        "lab_results",
        is_first_batch,
        lambda stream: table_jobs.start_abnormal_patients(
            stream, people_df, lab_tests_df, store
        ),
    )
    expected_sql = f"SELECT patient_id, count(*) AS abnormal_count FROM ({FINAL_REPORT_SQL}) GROUP BY patient_id"
    assert_matches_sql(
        store.read(table_jobs.ABNORMAL_PATIENTS), expected_sql, awkward_dir
    )


def test_single_patient_batch_rewrites_one_bucket_without_recomputing_lookup(
    spark, table, inbox, store
):
    for patient_ids in (range(50), [7]):
        results_df = table(
            [(patient_id, "A", "9", "a.xlsx", "hard") for patient_id in patient_ids],
            SCHEMAS["lab_results"],
        )
        results_df.coalesce(1).write.mode("append").parquet(inbox)
    people_df = spark.range(50).toDF("person_id")
    lab_tests_df = table([("A", "Test", "N", "1", "2")], SCHEMAS["lab_tests"])
    with mock.patch.object(
        report, "registrations", wraps=report.registrations
    ) as registrations_spy:
        results_df = stream_raw(spark, inbox, "lab_results", files_per_batch=1)
        table_jobs.start_abnormal_patients(
            results_df, people_df, lab_tests_df, store
        ).awaitTermination()

    release = store.current()
    is_rewritten = [
        f"-{release.number:08d}-" in bucket_dir
        for bucket_dir in release.folders(table_jobs.ABNORMAL_COUNTS)
    ]
    assert (
        sum(is_rewritten) == 1
        and len(is_rewritten) > 10
        and registrations_spy.call_count == 1
    )
    assert collect_sorted_rows(release.read(table_jobs.ABNORMAL_PATIENTS)) == [(7, 2)]
