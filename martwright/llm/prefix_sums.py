"""Prefix sums in hash order that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from martwright.session import get_shuffle_partitions


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group, ordered by ``draw`` and then ``ties``.

    ``draw`` must be a 64-bit hash, so that its leading bits split each group into evenly sized, ordered buckets.
    One window runs within each bucket and another over the bucket totals, which avoids a window over a whole group.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 2
    bucketed = df.withColumn("bucket", shiftright("draw", 64 - bucket_bits))
    bucket_keys = [*group_cols, "bucket"]

    def exclusive_sum(
        amount: Column, partition_cols: Sequence[str], *order_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum(value).alias("amount"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys, exclusive_sum(col("amount"), group_cols, "bucket").alias("before")
    )
    prefix_sum = col("before") + exclusive_sum(value, bucket_keys, "draw", *ties)
    return (
        bucketed.join(bucket_offsets, bucket_keys)
        .withColumn("before", prefix_sum)
        .drop("bucket")
    )
