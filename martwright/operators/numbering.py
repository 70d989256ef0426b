"""Consecutive row numbering without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from martwright.operators.frames import create_literal_df
from martwright.operators.joins import skew_aware_join
from martwright.operators.layout import with_stable_row_id
from martwright.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a bigint column ``output_col`` that numbers the rows from ``start``, sorted by ``order_by``.

    Rows are range-partitioned, then sorted and numbered within each partition and offset by the row
    count of the preceding partitions. Ties may span partitions, so duplicate sort keys do not cause
    skew. The sorted partitions are materialized first, so executor loss cannot change the numbering.
    """
    partitioned_df = (
        with_stable_row_id(df, "_tie")
        .repartitionByRange(*order_by, "_tie")
        .drop("_tie")
    )
    indexed_df = partitioned_df.sortWithinPartitions(*order_by).withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    ranges_df = materialize(indexed_df, "numbered")
    return ranges_df.join(
        broadcast(_compute_range_offsets(ranges_df, start)), "_range"
    ).select((col("_serial") + col("_shift")).alias(output_col), *df.columns)


def split_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int, output_col: str
) -> DataFrame:
    """Add a zero-based chunk index that splits each group into the fewest chunks of at most ``max_rows`` rows.

    Only groups above the limit are sorted. ``df`` is scanned several times, and its keys must not be null.
    """
    group_sizes_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    oversized_keys_df = materialize(
        group_sizes_df.filter(col("_rows") > max_rows).select(*keys), "oversized"
    )
    default_chunk = lit(0).cast("bigint")
    if oversized_keys_df.isEmpty():
        return df.withColumn(output_col, default_chunk)

    numbered_df = with_row_number(
        skew_aware_join(df, oversized_keys_df, keys, "left_semi"), keys, "_position"
    )
    group_starts_df = materialize(
        numbered_df.groupBy(*keys).agg(F.min("_position").alias("_start")),
        "group-starts",
    )
    chunk_index = call_function("div", col("_position") - col("_start"), lit(max_rows))
    chunked_df = skew_aware_join(numbered_df, group_starts_df, keys).select(
        *df.columns, chunk_index.alias(output_col)
    )
    return chunked_df.unionByName(
        skew_aware_join(df, oversized_keys_df, keys, "left_anti").withColumn(
            output_col, default_chunk
        )
    )


def _compute_range_offsets(ranges_df: DataFrame, start: int) -> DataFrame:
    """Return the offset to add to each range partition's row IDs, with at most one row per shuffle partition."""
    range_stats = (
        ranges_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = []
    for range_id, min_row_id, row_count in sorted(range_stats):
        offsets.append((range_id, start - min_row_id))
        start += row_count
    return create_literal_df(
        ranges_df.sparkSession, offsets, "_range int, _shift bigint"
    )
