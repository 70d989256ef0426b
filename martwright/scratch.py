"""Working space that every executor can reach, under the folder named in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Sequence
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.session import get_shuffle_partitions
from martwright.sources.files import qualify_path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_shared_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back, truncating its lineage.

    Unlike cached data, the files survive executor loss, so non-deterministic values are never
    recomputed. They also give the optimizer accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, prefix: str, bucket_column: str) -> DataFrame:
    """Like ``materialize``, but bucket by ``bucket_column`` so later joins on it do not shuffle the data again.

    Spark supports bucketing only for catalog tables, so the files are registered as a table that is dropped
    once the DataFrame has been resolved.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid4().hex}"
    num_buckets = get_shuffle_partitions(spark)
    writer = df.repartition(num_buckets, bucket_column).write.bucketBy(
        num_buckets, bucket_column
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=qualify_path(spark, new_scratch_path(spark, prefix)),
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return the per-process temporary directory used in local mode."""
    return tempfile.mkdtemp(prefix="martwright-")
