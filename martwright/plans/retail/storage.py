"""Storage of the sales fact table: surrogate keys, a month-partitioned archive and partition size statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from martwright.functions.times import epoch_to_utc_date, year_month
from martwright.operators.constraints import ConstraintError
from martwright.operators.frames import create_literal_df
from martwright.operators.layout import (
    round_robin_bucket,
    hash_bucket,
    coalesce_buckets,
)
from martwright.operators.numbering import with_row_number
from martwright.plans.retail.sales import with_sale_date
from martwright.sources.raw import SCHEMAS

KEY_SORT_COLUMNS = ("sale_epoch", "sale_id", "product_id")


def with_surrogate_key(sales: DataFrame, start: int = 1) -> DataFrame:
    """Add a gapless ``sale_key`` ordered by ``KEY_SORT_COLUMNS``, nulls last, because sale IDs are not unique."""
    return with_row_number(
        sales, [asc_nulls_last(name) for name in KEY_SORT_COLUMNS], "sale_key", start
    )


def archive_sales(sales: DataFrame, path: str) -> None:
    """Write sales to Parquet partitioned by UTC month, and validate the archived row count.

    There is no shuffle: each task writes the months in its input, so a large month is written by many tasks.
    """
    sales_with_month = sales.withColumn(
        "sale_month", year_month(epoch_to_utc_date(col("sale_epoch")))
    )
    sales_with_month.write.partitionBy("sale_month").parquet(path)
    expected_count = sales.count()
    archived_count = read_archive(sales.sparkSession, path).count()
    if archived_count != expected_count:
        raise ConstraintError(
            f"The archive {path} holds {archived_count} of {expected_count} sales"
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived sales, including ``sale_month`` as ``YYYYMM`` (null for sales without a date)."""
    return spark.read.schema(f"{SCHEMAS['retail_sales']}, sale_month int").parquet(path)


def compute_daily_volumes(
    archive: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate daily row count, promo row count and quantity for a date range, using partition pruning on month."""
    pruned_sales = archive.filter(
        col("sale_month").between(
            year_month(lit(start_date)), year_month(lit(end_date))
        )
    )
    return (
        with_sale_date(pruned_sales)
        .filter(col("sale_date").between(start_date, end_date))
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("sale_rows"),
            F.count("promo_id").alias("promo_rows"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def assign_partitions(
    sales: DataFrame, num_partitions: int, num_coalesced: int
) -> DataFrame:
    """Add partition IDs for three layouts: round-robin (``even``), coalesced (``merged``) and hash (``by_store``)."""
    return sales.withColumn("even", round_robin_bucket(num_partitions)).withColumns(
        {
            "merged": coalesce_buckets(col("even"), num_partitions, num_coalesced),
            "by_store": hash_bucket(num_partitions, "store_id"),
        }
    )


def compute_partition_sizes(
    sales: DataFrame, num_partitions: int = 4, num_coalesced: int = 3
) -> DataFrame:
    """Count rows and distinct stores per partition of each layout in a single pass, including empty partitions."""
    partitions_by_layout = {
        "even": num_partitions,
        "merged": num_coalesced,
        "by_store": num_partitions,
    }
    store_counts = (
        assign_partitions(sales.select("store_id"), num_partitions, num_coalesced)
        .groupBy("store_id", *partitions_by_layout)
        .agg(F.count("*").alias("row_count"))
        .unpivot(
            ["store_id", "row_count"], list(partitions_by_layout), "layout", "piece_no"
        )
        .groupBy("layout", "piece_no", "store_id")
        .agg(F.sum("row_count").alias("row_count"), lit(1).alias("store_count"))
        .drop("store_id")
    )
    zero_counts = [
        (layout, partition_id, 0, 0)
        for layout, count in partitions_by_layout.items()
        for partition_id in range(count)
    ]
    return (
        store_counts.unionByName(
            create_literal_df(sales.sparkSession, zero_counts, store_counts.schema)
        )
        .groupBy("layout", "piece_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("store_count").alias("store_count"),
        )
    )
