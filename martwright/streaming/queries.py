"""Batch queries over the archived records in the raw table ``topic_records``."""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.raw import read_raw
from martwright.sources.topics import from_archive
from martwright.streaming import windows


def topic_lateness_profile(
    spark: SparkSession, data_dir: str, topic: str = "sales"
) -> DataFrame:
    """Summarize how late sales events arrive and how much revenue a 30-second watermark could drop."""
    return windows.lateness_profile(
        from_archive(read_raw(spark, data_dir, "topic_records"), topic)
    )


def topic_resent_sales(
    spark: SparkSession, data_dir: str, topic: str = "sales"
) -> DataFrame:
    """Return the streamed revenue per product that may come from duplicate messages."""
    return windows.resent_sales(
        from_archive(read_raw(spark, data_dir, "topic_records"), topic)
    )
