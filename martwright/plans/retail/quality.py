"""Data quality checks for issues in the retail tables that distort the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, when

from martwright.operators.constraints import describe_duplicates
from martwright.operators.frames import union_all
from martwright.operators.periods import audit_periods
from martwright.plans.retail.dimensions import (
    DIMENSIONS,
    DEFAULT_VALIDITY_DATES,
    PRODUCTS,
    PROMOTIONS,
    SHOPPERS,
    STORES,
    current,
    with_validity_dates,
)
from martwright.plans.retail.tables import RetailTables

_MEMBER_KEYS = ["dimension", "member_id"]


def find_duplicate_keys(tables: RetailTables) -> DataFrame:
    """Find duplicate sale ids, and dimension members with multiple current rows, which fan out their sales in joins."""
    member_dfs = (
        current(dimension.raw(tables)).select(*dimension.member(), "*")
        for dimension in DIMENSIONS
    )
    member_duplicates = describe_duplicates(
        union_all(member_dfs, fill_missing=True), _MEMBER_KEYS
    )
    sale_duplicates = describe_duplicates(tables.retail_sales, ["sale_id"]).select(
        lit("sale"), "*"
    )
    return member_duplicates.union(sale_duplicates).toDF(
        "entity", "key_id", "row_count", "distinct_rows"
    )


def find_orphan_keys(tables: RetailTables) -> DataFrame:
    """Find foreign keys with no current dimension row, and their sales volume, scanning the fact table once."""
    referenced_dims = (PRODUCTS, STORES, SHOPPERS, PROMOTIONS)
    foreign_keys = [
        col(dimension.key).alias(dimension.label) for dimension in referenced_dims
    ]
    fact_keys_df = (
        tables.retail_sales.unpivot("quantity", foreign_keys, *_MEMBER_KEYS)
        .filter(col("member_id").isNotNull())
        .groupBy(*_MEMBER_KEYS)
        .agg(count("*").alias("sale_rows"), F.sum("quantity").alias("total_quantity"))
    )
    dimension_keys_df = (
        union_all(
            dimension.raw(tables).select(*dimension.member(), "is_current")
            for dimension in referenced_dims
        )
        .groupBy(*_MEMBER_KEYS)
        .agg(bool_or(col("is_current").eqNullSafe(1)).alias("has_current"))
    )
    reason = when(col("has_current").isNull(), "unknown").when(
        ~col("has_current"), "not_current"
    )
    return (
        fact_keys_df.join(dimension_keys_df, _MEMBER_KEYS, "left")
        .select(*_MEMBER_KEYS, reason.alias("reason"), "sale_rows", "total_quantity")
        .filter(col("reason").isNotNull())
    )


def find_invalid_periods(tables: RetailTables) -> DataFrame:
    """Find dimension members whose validity periods overlap, have gaps or end before they start."""
    versions_df = union_all(
        dimension.raw(tables).select(*dimension.member(), *DEFAULT_VALIDITY_DATES)
        for dimension in DIMENSIONS
    )
    audit_df = audit_periods(with_validity_dates(versions_df), _MEMBER_KEYS)
    return audit_df.filter(greatest("overlap_count", "gap_count", "inverted_count") > 0)
