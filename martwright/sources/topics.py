"""Streaming sources for message topics: live from Kafka, or from a directory of archived records.

Both produce the columns ``topic``, ``partition_no``, ``record_offset``, ``record_ts`` (arrival time) and
``payload``, so every streaming job can run on either source.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.functions.times import ntz_to_utc_instant
from martwright.sources.raw import SCHEMAS, stream_raw
from martwright.sources.releases import TableStore

_START_OFFSETS = "start_offsets"


def subscribe_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``starting_offsets`` only applies to a job's first run; later runs resume from the
    checkpoint. ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger``, or
    ``minPartitions`` to split a high-volume topic partition across multiple tasks.
    """
    base_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return from_kafka(
        spark.readStream.load(format="kafka", **{**base_options, **(options or {})})
    )


def subscribe_archive(
    spark: SparkSession, input_dir: str, topic: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a topic from a directory of archived records, starting at the earliest offset."""
    return from_archive(
        stream_raw(spark, input_dir, "topic_records", files_per_batch), topic
    )


def subscribe_archive_from_latest(
    store: TableStore, input_dir: str, topic: str
) -> DataFrame:
    """Stream a topic from a directory of archived records, skipping those present at the first subscription.

    Each partition's initial end offset is saved in the job's own ``store``, so a restart skips no further records.
    """
    if _START_OFFSETS not in store.current():
        backlog_df = store.spark.read.schema(SCHEMAS["topic_records"]).parquet(
            input_dir, recursiveFileLookup=True
        )
        end_offsets_df = (
            from_archive(backlog_df, topic)
            .groupBy("partition_no")
            .agg(F.max("record_offset").alias("last_offset"))
        )
        with store.draft() as draft:
            draft.replace(_START_OFFSETS, end_offsets_df)
    records_df = subscribe_archive(store.spark, input_dir, topic)
    is_new = col("last_offset").isNull() | (col("record_offset") > col("last_offset"))
    return (
        records_df.join(store.read(_START_OFFSETS), "partition_no", "left")
        .filter(is_new)
        .select(*records_df.columns)
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the common record schema."""
    return kafka_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("record_ts"),
        col("value").alias("payload"),
    )


def from_archive(archive_df: DataFrame, topic: str) -> DataFrame:
    """One topic's records from archived rows, whose arrival times are UTC without a zone."""
    return archive_df.filter(col("topic") == topic).select(
        "topic",
        "partition_no",
        "record_offset",
        ntz_to_utc_instant(col("record_ts")).alias("record_ts"),
        "payload",
    )
