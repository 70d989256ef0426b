"""Retail jobs that run on a directory of raw tables. Anything they write goes to the shared scratch space."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.operators.frames import union_all
from martwright.operators.layout import count_rows_per_partition
from martwright.plans.history import dated
from martwright.plans.retail import (
    analysis,
    dimensions,
    mart,
    measures,
    quality,
    rollup,
    sales,
    storage,
)
from martwright.plans.retail.tables import RetailTables
from martwright.scratch import materialize, new_scratch_path
from martwright.sources.catalog import create_scratch_database
from martwright.sources.raw import read_raw
from martwright.sources.releases import TableStore

_JUNE = date(2024, 6, 30)
_SEPTEMBER = date(2024, 9, 30)
_DECEMBER = date(2024, 12, 31)
# Load three quarter-end snapshots with sales through June, then restate September and clear December.
QUARTER_END_LOADS = (
    (_JUNE, _JUNE),
    (_SEPTEMBER, _JUNE),
    (_DECEMBER, _JUNE),
    (_SEPTEMBER, _SEPTEMBER),
    (_DECEMBER, None),
)


def promo_mart_load(
    spark: SparkSession,
    data_dir: str,
    calculation_date: date = date(2025, 1, 15),
    etl_version: int = 1,
) -> DataFrame:
    """Load the promotion-effectiveness mart for one date and read the snapshot back from its table."""
    table = f"{create_scratch_database(spark, 'mart')}.promo_effectiveness"
    return mart.load_mart(
        RetailTables.read(spark, data_dir), table, calculation_date, etl_version
    )


def mart_snapshot_replace(
    spark: SparkSession,
    data_dir: str,
    loads: Sequence[tuple[date, date | None]] = QUARTER_END_LOADS,
) -> DataFrame:
    """Return the promotion volumes table after a series of loads, each overwriting only its own date partition."""
    table = f"{create_scratch_database(spark, 'mart')}.promotion_volumes"
    mart.load_volume_snapshots(read_raw(spark, data_dir, "retail_sales"), table, loads)
    return spark.table(table).select(
        "calculation_date", "promo_id", "sale_rows", "total_quantity", "etl_version"
    )


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current category with its current department."""
    return dimensions.build_category_hierarchy(
        read_raw(spark, data_dir, "product_groups")
    )


def sales_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all sales by department, category and brand, with subtotals and the promoted portion of each."""
    return rollup.build_hierarchy_rollup(RetailTables.read(spark, data_dir))


def dimension_history_load(
    spark: SparkSession, data_dir: str, first_load_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Build each dimension's gapless history in two loads: rows starting before ``first_load_before``, then the rest."""
    store = TableStore(spark, new_scratch_path(spark, "dimension-histories"))
    history_dfs = []
    for dimension in dimensions.DIMENSIONS:
        source_df = read_raw(spark, data_dir, dimension.table)
        keys = [dimension.key] if dimension.label else [dimension.key, "kind"]
        tracked_cols = [
            name
            for name in source_df.columns[: source_df.columns.index("effective_from")]
            if name not in keys
        ]
        for cutoff_date in (first_load_before, None):
            dated.load_versions(
                store, dimension.table, source_df, keys, tracked_cols, cutoff_date
            )
        history_df = dated.read_versions(store.current(), dimension.table).select(
            lit(dimension.table).alias("source_table"),
            lit(None).cast("string").alias("kind") if dimension.label else "kind",
            col(dimension.key).alias("member_id"),
            "version_number",
            col(dimension.name).alias("member_name"),
            *(col(name).cast("string") for name in dimensions.DEFAULT_VALIDITY_DATES),
            "is_current",
        )
        history_dfs.append(history_df)
    return union_all(history_dfs)


def promo_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that reference a promotion, with their UTC sale date."""
    return sales.filter_promoted_sales(read_raw(spark, data_dir, "retail_sales"))


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promoted sales with their current dimension attributes and their discounted and undiscounted revenue."""
    return sales.enrich_sales(RetailTables.read(spark, data_dir))


def promo_daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each promotion's average daily quantity and revenue over the days with sales."""
    return measures.compute_daily_averages(
        measures.preaggregate_sales(_read_weighted_sales(spark, data_dir), reach=False)
    )


def promo_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity and discounted revenue by promotion and day."""
    return measures.aggregate_daily_sales(_read_weighted_sales(spark, data_dir))


def promo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity, revenue, exact reach, conversion and effectiveness for each promotion with sales."""
    tables = RetailTables.read(spark, data_dir)
    return measures.compute_totals(
        measures.preaggregate_sales(sales.build_weighted_sales(tables)), tables.shoppers
    )


def promo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current promotion with its dates and all its measures, including promotions with no sales."""
    tables = RetailTables.read(spark, data_dir)
    return measures.build_summary(
        measures.preaggregate_sales(sales.build_weighted_sales(tables)), tables
    )


def promo_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each promotion's quantity, revenue and quantity share by product category, reporting ratio overflows."""
    store = TableStore(spark, new_scratch_path(spark, "breakdown"))
    return mart.publish_breakdown(
        _read_weighted_sales(spark, data_dir), "category_id", store
    )


def promo_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each promotion's quantity, revenue and quantity share by store region."""
    return measures.compute_breakdown(_read_weighted_sales(spark, data_dir), "region")


def promo_by_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each promotion's quantity, revenue and quantity share by customer loyalty level."""
    return measures.compute_breakdown(
        _read_weighted_sales(spark, data_dir), "loyalty_level"
    )


def promo_cell_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual sales by promotion, category, region and loyalty level."""
    return measures.aggregate_cell_sales(_read_weighted_sales(spark, data_dir))


def promo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cross product of the categories, regions and loyalty levels in each promotion's sales."""
    tables = RetailTables.read(spark, data_dir)
    cells_df = materialize(
        measures.sum_sales(sales.build_weighted_sales(tables), *measures.CELL_KEYS),
        "promotion-cells",
    )
    return measures.build_grid(cells_df, tables).select(
        "promo_id", *measures.GRID_COLUMNS
    )


def promotions_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current promotions that no sale references."""
    return analysis.find_unsold_promotions(RetailTables.read(spark, data_dir))


def promo_conversion_by_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of current shoppers with at least one promoted purchase, by loyalty level."""
    return analysis.compute_conversion_by_loyalty(RetailTables.read(spark, data_dir))


def promo_sales_outside_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales dated outside their promotion's date range. The mart still includes them."""
    return analysis.find_sales_outside_promo_dates(RetailTables.read(spark, data_dir))


def promo_revenue_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each promotion's revenue using prices as of the sale date."""
    return analysis.compute_revenue_at_historical_prices(
        RetailTables.read(spark, data_dir)
    )


def promo_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of customers, products and stores per promotion."""
    return analysis.estimate_reach(RetailTables.read(spark, data_dir))


def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model purchased quantity as a function of the promotion discount for each category."""
    return analysis.fit_discount_response(RetailTables.read(spark, data_dir))


def promo_quantity_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each promotion's quantity uplift over non-promoted sales of the same products."""
    return analysis.compute_quantity_uplift(read_raw(spark, data_dir, "retail_sales"))


def promo_first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the customers acquired by each promotion and how many made a repeat purchase."""
    return analysis.summarize_first_purchases(read_raw(spark, data_dir, "retail_sales"))


def dimensions_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven dimensions and return all their versions.

    Validity dates are cast to strings because many clients cannot represent year 9999.
    """
    store = TableStore(spark, new_scratch_path(spark, "dimensions"))
    dimensions.publish_dimensions(RetailTables.read(spark, data_dir), store)
    string_casts = {
        name: col(name).cast("string") for name in dimensions.DEFAULT_VALIDITY_DATES
    }
    return dimensions.union_dimension_members(store.current()).withColumns(string_casts)


def current_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, current customer dimension, excluding rows with an unparseable registration date."""
    store = TableStore(spark, new_scratch_path(spark, "shoppers"))
    dimensions.publish_current_shoppers(read_raw(spark, data_dir, "shoppers"), store)
    return store.read(dimensions.CURRENT_SHOPPERS)


def product_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each product by ``effective_to``, including ties."""
    products = read_raw(spark, data_dir, "products")
    versions_df = products.select(
        "product_id", "price", "version_number", "is_current", "effective_to"
    )
    latest_df = dimensions.get_latest_versions(versions_df, "product_id")
    return latest_df.withColumn("effective_to", col("effective_to").cast("string"))


def stale_current_flag_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the shoppers table, clear the current flag on superseded versions, and return the result."""
    store = TableStore(spark, new_scratch_path(spark, "flag-repair"))
    with store.draft() as draft:
        draft.replace("shoppers", read_raw(spark, data_dir, "shoppers"))
    dimensions.repair_current_flags(store, "shoppers", "customer_id")
    return store.read("shoppers").select(
        "customer_id", "loyalty_level", "version_number", "is_current", "was_updated"
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sale ids and dimension members with multiple current rows."""
    return quality.find_duplicate_keys(RetailTables.read(spark, data_dir))


def sales_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys in sales that have no current dimension row, with their sales volume."""
    return quality.find_orphan_keys(RetailTables.read(spark, data_dir))


def dimension_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dimension members whose validity periods overlap, have gaps or end before they start."""
    return quality.find_invalid_periods(RetailTables.read(spark, data_dir))


def sales_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a gapless surrogate key to every sale, ordered by time, sale id and product."""
    return storage.with_surrogate_key(
        read_raw(spark, data_dir, "retail_sales").select(*storage.KEY_SORT_COLUMNS)
    )


def sales_partitioned_archive(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 6, 1),
    last: date = date(2024, 8, 31),
) -> DataFrame:
    """Archive the sales partitioned by month, then compute daily volumes for a date range from the archive."""
    archive_path = new_scratch_path(spark, "sales-archive")
    storage.archive_sales(read_raw(spark, data_dir, "retail_sales"), archive_path)
    return storage.compute_daily_volumes(
        storage.read_archive(spark, archive_path), first, last
    )


def sales_rebalance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition sizes when the sales are repartitioned evenly, into fewer partitions, and by store."""
    return storage.compute_partition_sizes(read_raw(spark, data_dir, "retail_sales"))


def sales_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input partition when scanning the sales fact table as stored."""
    return count_rows_per_partition(read_raw(spark, data_dir, "retail_sales"))


def _read_weighted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.build_weighted_sales(RetailTables.read(spark, data_dir))
