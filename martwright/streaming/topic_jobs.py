"""Streaming jobs that consume topic records from any subscription in ``sources.topics``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, floor, lit, pmod, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.releases import Draft, TableStore
from martwright.streaming import sinks, windows
from martwright.streaming.payloads import decode_sales, is_valid_sale

PRODUCT_REVENUE = "product_revenue"
REVENUE_BY_PRODUCT = "revenue_by_product"
NUMBER_COUNTS = "number_counts"

_CLOSED_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, sale_count bigint, total_revenue double"
_DECODED_SCHEMA = """
    partition_no int, record_offset bigint, product_name string, amount double, event_time timestamp,
    record_ts timestamp, payload binary, status string
"""


def start_product_revenue(
    records: DataFrame,
    store: TableStore,
    product: str,
    window_duration: str = windows.REVENUE_WINDOW,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one product's revenue per window in ``PRODUCT_REVENUE``, including all late-arriving sales."""
    revenue = windows.product_revenue(records, product, window_duration).drop(
        "sale_count"
    )
    return sinks.start_overwrite_sink(revenue, store, PRODUCT_REVENUE, trigger_interval)


def show_product_revenue(
    records: DataFrame,
    product: str,
    window_duration: str = windows.REVENUE_WINDOW,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Print one product's revenue per window after every micro-batch. State does not survive a restart."""
    revenue = windows.product_revenue(records, product, window_duration).drop(
        "sale_count"
    )
    return sinks.start_console_sink(
        revenue.orderBy(desc("window_start")), trigger_interval
    )


def start_number_counts(
    records: DataFrame,
    store: TableStore,
    window_duration: str = windows.NUMBER_WINDOW,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the count of integer messages per arrival-time window in ``NUMBER_COUNTS``."""
    return sinks.start_overwrite_sink(
        windows.number_counts(records, window_duration),
        store,
        NUMBER_COUNTS,
        trigger_interval,
    )


def start_closed_windows(
    records: DataFrame,
    output_path: str,
    product: str,
    window_duration: str = windows.REVENUE_WINDOW,
    allowed_delay_seconds: int = windows.WATERMARK_DELAY_SECONDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each of a product's revenue windows once the watermark has passed it, and evict its state.

    Sales that arrive after their window has closed are dropped; ``windows.lateness_profile`` shows how many.
    """
    revenue = windows.product_revenue(
        records, product, window_duration, allowed_delay_seconds
    )
    return sinks.start_parquet_sink(revenue, output_path, trigger_interval)


def read_closed_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the finalized windows that ``start_closed_windows`` has written so far."""
    return sinks.read_parquet_sink(spark, path, _CLOSED_WINDOW_SCHEMA)


def start_revenue_upsert(
    records: DataFrame,
    store: TableStore,
    window_duration: str = windows.REVENUE_WINDOW,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert windowed revenue into ``REVENUE_BY_PRODUCT``, rewriting only the affected hourly partitions."""
    # Producers control the event times, so hours 366 days apart share a partition to bound the partition count.
    hour_partition = pmod(floor(unix_seconds("window_start") / 3600), lit(366 * 24))

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        merge_keys = ["product_name", "window_start", "window_end"]
        sinks.upsert_totals(
            draft,
            REVENUE_BY_PRODUCT,
            windows.revenue_by_product(batch_df, window_duration),
            merge_keys,
            hour_partition,
        )

    store.declare(
        REVENUE_BY_PRODUCT, windows.revenue_by_product(records, window_duration).schema
    )
    return sinks.start_foreach_batch_sink(
        records.select("payload"),
        store,
        REVENUE_BY_PRODUCT,
        upsert_batch,
        trigger_interval,
    )


def start_sales_decoding(
    records: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write decoded sales, quarantining records that lack a product or event time along with their raw payload.

    Valid and quarantined records share one sink, so each record lands in exactly one of the two partitions.
    """
    output_df = decode_sales(records).select(
        "partition_no",
        "record_offset",
        "product_name",
        "amount",
        "event_time",
        "record_ts",
        when(~is_valid_sale(), col("payload")).alias("payload"),
        when(is_valid_sale(), "decoded").otherwise("quarantined").alias("status"),
    )
    return sinks.start_parquet_sink(
        output_df, output_path, trigger_interval, partition_by=["status"]
    )


def read_decoded_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid sales written by ``start_sales_decoding``."""
    decoded = sinks.read_parquet_sink(spark, path, _DECODED_SCHEMA).filter(
        col("status") == "decoded"
    )
    return decoded.select(
        "partition_no", "record_offset", "product_name", "amount", "event_time"
    )


def read_quarantined_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records quarantined by ``start_sales_decoding``."""
    quarantined = sinks.read_parquet_sink(spark, path, _DECODED_SCHEMA).filter(
        col("status") == "quarantined"
    )
    return quarantined.select("partition_no", "record_offset", "record_ts", "payload")
