"""Assign rows to buckets and measure how evenly they are distributed.

A bucket is a column value, not a Spark partition. A very large table split into four buckets is
still processed by all tasks, and ``write.partitionBy`` on that column writes one directory per bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    spark_partition_id,
    when,
    xxhash64,
)

# Physical operators whose output order depends only on their input.
_ORDER_PRESERVING_OPERATORS = {
    "FileSourceScanExec",
    "LocalTableScanExec",
    "RangeExec",
    "ProjectExec",
    "FilterExec",
    "GenerateExec",
    "UnionExec",
}


def is_shuffle_free(df: DataFrame) -> bool:
    """Return whether ``df`` is computed without a shuffle, so recomputing it is cheap and preserves row order."""
    return _has_deterministic_order(df._jdf.queryExecution().sparkPlan())


def with_stable_row_id(
    df: DataFrame, output_col: str, condition: Column | None = None
) -> DataFrame:
    """Add a row ID that is unique even across duplicate rows and is safe to use as a shuffle key.

    File scans have a deterministic order, but after a shuffle a retried task may receive its rows in
    a different order. Sending them to different partitions would lose some rows and duplicate others,
    so shuffled partitions are first sorted by row hash. If ``condition`` is given, only matching rows
    get this guarantee, which avoids the cost of sorting the rest.
    """
    if not is_shuffle_free(df):
        # Spark cannot hash maps directly, so cast them to strings.
        columns = [
            df[i].cast("string") if "map<" in dtype else df[i]
            for i, (_, dtype) in enumerate(df.dtypes)
        ]
        row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
        df = df.sortWithinPartitions(
            row_hash if condition is None else when(condition, row_hash)
        )
    return df.withColumn(output_col, monotonically_increasing_id())


def round_robin_bucket(num_buckets: int) -> Column:
    """Assign buckets round-robin. The starting bucket is offset by partition ID to spread remainders evenly.

    Use only on rows read directly from files. After a shuffle, a retried task may assign different buckets.
    """
    row_index = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    return pmod(row_index + spark_partition_id(), lit(num_buckets)).cast("int")


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Assign buckets by key hash, so rows with equal keys, including nulls, share a bucket."""
    return pmod(F.hash(*keys), lit(num_buckets))


def coalesce_buckets(bucket: Column, num_buckets: int, target_buckets: int) -> Column:
    """Merge adjacent buckets down to ``target_buckets`` without splitting any."""
    return floor(bucket * target_buckets / num_buckets).cast("int")


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each non-empty Spark partition, i.e. the input size of each task reading ``df``."""
    partition_ids_df = df.select(spark_partition_id().alias("partition_no"))
    return partition_ids_df.groupBy("partition_no").agg(count("*").alias("row_count"))


def _has_deterministic_order(plan) -> bool:
    operator = plan.getClass().getSimpleName()
    children = plan.children()
    if operator == "BroadcastHashJoinExec":
        return _has_deterministic_order(
            plan.left() if plan.buildSide().toString() == "BuildRight" else plan.right()
        )
    return operator in _ORDER_PRESERVING_OPERATORS and all(
        _has_deterministic_order(children.apply(i)) for i in range(children.size())
    )
