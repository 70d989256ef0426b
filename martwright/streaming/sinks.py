"""Streaming sinks that persist data exactly once across restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.operators.updates import merge_running_totals
from martwright.scratch import new_scratch_path
from martwright.sources.releases import Draft, TableStore


def start(
    writer: DataStreamWriter, checkpoint_location: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or an available-now trigger if ``trigger_interval`` is ``None``."""
    configured_writer = (
        writer.trigger(availableNow=True)
        if trigger_interval is None
        else writer.trigger(processingTime=trigger_interval)
    )
    return configured_writer.option("checkpointLocation", checkpoint_location).start()


def start_console_sink(
    aggregated_df: DataFrame, trigger_interval: str | None
) -> StreamingQuery:
    """Print the first rows of an aggregation's complete result to the console after every micro-batch."""
    writer = (
        aggregated_df.writeStream.outputMode("complete")
        .format("console")
        .option("truncate", False)
    )
    return start(
        writer,
        new_scratch_path(aggregated_df.sparkSession, "console"),
        trigger_interval,
    )


def start_parquet_sink(
    df: DataFrame,
    folder: str,
    trigger_interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append new rows to Parquet files. Spark's file sink commits every micro-batch exactly once."""
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", f"{folder}/rows")
    )
    return start(writer, f"{folder}/checkpoint", trigger_interval)


def read_parquet_sink(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows committed by ``start_parquet_sink``."""
    return spark.read.schema(schema).parquet(f"{folder}/rows")


def start_overwrite_sink(
    aggregated_df: DataFrame,
    store: TableStore,
    table: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Overwrite a table with the complete result of an aggregation after every micro-batch.

    Late data is never dropped, but Spark keeps every group in state and rewrites all of them each time.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.draft() as draft:
            draft.replace(table, batch_df)

    store.declare(table, aggregated_df.schema)
    return start(
        aggregated_df.writeStream.outputMode("complete").foreachBatch(commit_batch),
        get_checkpoint_location(store, table),
        trigger_interval,
    )


def start_foreach_batch_sink(
    df: DataFrame,
    store: TableStore,
    job_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` once for each micro-batch.

    The batch ID is committed atomically with the batch's changes, so replayed batches are detected and
    skipped. The job's checkpoint and tables must stay in sync: use a new store to reprocess from scratch.
    """
    last_batch_key = f"{job_name}_last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.current().properties.get(last_batch_key, -1):
            with store.draft() as draft:
                process_batch(draft, batch_df)
                draft.properties[last_batch_key] = batch_id

    return start(
        df.writeStream.foreachBatch(commit_batch),
        get_checkpoint_location(store, job_name),
        trigger_interval,
    )


def upsert_totals(
    draft: Draft,
    table: str,
    increments_df: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
) -> DataFrame:
    """Upsert a micro-batch's sums into the stored running totals, and return the rewritten partitions.

    ``partition_expr`` must be derived from the keys and have low cardinality. Only partitions with increments
    are read and rewritten. The table replaces streaming state, so rows can arrive arbitrarily late without
    all keys being held in memory. The micro-batch's own sums are saved to ``<table>_increments``.
    """
    staged_df = draft.replace(f"{table}_increments", increments_df)
    affected_partitions = [
        name
        for (name,) in staged_df.select(partition_expr.cast("string"))
        .distinct()
        .collect()
    ]
    draft.replace_parts(
        table,
        merge_running_totals(draft.read(table, affected_partitions), staged_df, keys),
        partition_expr,
    )
    return draft.read(table, affected_partitions)


def get_checkpoint_location(store: TableStore, job_name: str) -> str:
    """Return the checkpoint directory for a job that writes to ``store``."""
    return f"{store.root}/checkpoints/{job_name}"
