"""Aggregations over topic records. Time windows are epoch-aligned and end-exclusive.

The functions accept both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds, when

from martwright.streaming.payloads import (
    decode_number,
    decode_sales,
    is_valid_sale,
    may_contain_product,
)

REVENUE_WINDOW = "10 seconds"
NUMBER_WINDOW = "5 seconds"
WATERMARK_DELAY_SECONDS = 30


def product_revenue(
    records: DataFrame,
    product: str,
    window_duration: str = REVENUE_WINDOW,
    allowed_delay_seconds: int | None = None,
) -> DataFrame:
    """Return one product's ``sale_count`` and ``total_revenue`` per event-time window.

    ``allowed_delay_seconds`` sets a watermark on a stream. Only this product's sales advance it and close windows.
    """
    candidates = records.filter(may_contain_product(col("payload"), product))
    sales = decode_sales(candidates).filter(
        is_valid_sale() & (col("product_name") == product)
    )
    if allowed_delay_seconds is not None:
        sales = sales.withWatermark("event_time", f"{allowed_delay_seconds} seconds")
    return _aggregate_by_window(
        sales,
        [],
        F.window("event_time", window_duration),
        _build_revenue_aggregations(),
    )


def revenue_by_product(
    records: DataFrame, window_duration: str = REVENUE_WINDOW
) -> DataFrame:
    """Return ``sale_count`` and ``total_revenue`` per product and event-time window."""
    sales = decode_sales(records).filter(is_valid_sale())
    return _aggregate_by_window(
        sales,
        ["product_name"],
        F.window("event_time", window_duration),
        _build_revenue_aggregations(),
    )


def number_counts(
    records: DataFrame, window_duration: str = NUMBER_WINDOW
) -> DataFrame:
    """Count the records with an integer payload per arrival-time window."""
    number_count = count(decode_number(col("payload")))
    return _aggregate_by_window(
        records,
        [],
        F.window("record_ts", window_duration),
        {"number_count": number_count},
    )


def lateness_profile(
    records: DataFrame, allowed_delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Summarize sales by delay from event time to arrival. The ``late`` amount is what a watermark could drop."""
    delay = col("delay")
    lateness = (
        when(delay.isNull(), "no_time")
        .when(delay < 0, "early")
        .when(delay <= allowed_delay_seconds, "timely")
        .otherwise("late")
    )
    return (
        decode_sales(records)
        .withColumn("delay", unix_seconds("record_ts") - unix_seconds("event_time"))
        .groupBy(lateness.alias("lateness"))
        .agg(
            count("*").alias("record_count"),
            F.min(delay).alias("min_delay"),
            F.max(delay).alias("max_delay"),
            F.sum("amount").alias("total_amount"),
        )
    )


def resent_sales(records: DataFrame) -> DataFrame:
    """Return the number of byte-identical duplicate messages per product, and the revenue they add.

    Sales have no ID, so identical sales in the same second also count: this is an upper bound on double counting.
    """
    duplicates = (
        records.groupBy("payload")
        .agg((count("*") - 1).alias("repeats"))
        .filter(col("repeats") > 0)
    )
    return (
        decode_sales(duplicates)
        .filter(is_valid_sale())
        .groupBy("product_name")
        .agg(
            F.sum("repeats").alias("resent_records"),
            F.sum(col("repeats") * col("amount")).alias("resent_amount"),
        )
    )


def _build_revenue_aggregations() -> dict[str, Column]:
    return {"sale_count": count("*"), "total_revenue": F.sum("amount")}


def _aggregate_by_window(
    df: DataFrame,
    group_keys: list[str],
    window: Column,
    aggregations: dict[str, Column],
) -> DataFrame:
    aggregated = df.groupBy(*group_keys, window).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return aggregated.select(
        *group_keys,
        *(col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")),
        *aggregations,
    )
