"""Build the promotion-effectiveness mart and load it into a catalog table as one dated snapshot per load."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit
from pyspark.sql.types import StructType

from martwright.operators.constraints import (
    ConstraintError,
    find_duplicate_keys,
    enforce_constraints,
)
from martwright.operators.numbering import with_row_number
from martwright.plans.retail import measures
from martwright.plans.retail.sales import filter_promoted_sales, build_weighted_sales
from martwright.plans.retail.tables import RetailTables
from martwright.scratch import materialize
from martwright.session import run_concurrently
from martwright.sources.dated_tables import DatePartitionedTable
from martwright.sources.releases import TableStore

logger = logging.getLogger(__name__)

MART_SCHEMA = """
    analysis_id bigint, promo_id bigint, promo_name string, discount_percent decimal(5,2),
    start_date date, end_date date, promo_duration_days int,
    total_sales_quantity bigint, total_revenue decimal(15,2),
    avg_daily_sales decimal(15,4), avg_daily_revenue decimal(15,4),
    unique_customers_count bigint, unique_products_count bigint, unique_stores_count bigint,
    conversion_rate decimal(6,4), effectiveness_ratio decimal(6,4), revenue_per_day decimal(15,4),
    category_id bigint, category_name string, department_id bigint, department_name string,
    region string, loyalty_level smallint,
    group_sales_quantity bigint, group_revenue decimal(15,2), group_sales_ratio decimal(6,4),
    calculation_date date, etl_version int
"""
GRAIN = ("promo_id", *measures.CELL_KEYS)
_ID_SORT_COLUMNS = (*GRAIN, "promo_name", "discount_percent", "start_date", "end_date")
_IDS_PER_DATE = 10**10


def build_mart(tables: RetailTables) -> DataFrame:
    """Join each current promotion row and its measures to its reporting grid, scanning the fact table once."""
    agg_df = materialize(
        measures.preaggregate_sales(
            build_weighted_sales(tables), cell=measures.CELL_KEYS
        ),
        "promotion-tally",
    )
    is_cell = col("is_cell")
    return measures.build_summary(agg_df.filter(~is_cell), tables).join(
        measures.build_grid(agg_df.filter(is_cell), tables), "promo_id"
    )


def load_mart(
    tables: RetailTables, table: str, calculation_date: date, etl_version: int = 1
) -> DataFrame:
    """Build the mart, overwrite the ``calculation_date`` snapshot in ``table``, and return the stored rows.

    ``analysis_id`` is the date as ``YYYYMMDD`` followed by the row number, so it is unique across
    snapshots without reading them. A promotion with multiple current rows duplicates its grid; the
    duplicate grain keys are reported under the same date in ``<table>_repeated_grain``. Group ratios that
    overflow their type are null and are reported in ``<table>_overflowed_ratios``.
    """
    for name, value in {
        "calculation_date": calculation_date,
        "etl_version": etl_version,
    }.items():
        if value is None:
            raise ConstraintError(f"All rows would break {name}_filled")
    first_id = int(calculation_date.strftime("%Y%m%d")) * _IDS_PER_DATE + 1
    mart_df = with_row_number(
        build_mart(tables),
        [asc_nulls_last(name) for name in _ID_SORT_COLUMNS],
        "analysis_id",
        first_id,
    )
    enforce_constraints(mart_df, {"promo_id_filled": col("promo_id").isNotNull()})

    def write_report(suffix: str, issues_df: DataFrame) -> None:
        if not load_snapshot(
            issues_df, f"{table}_{suffix}", calculation_date, etl_version
        ).isEmpty():
            logger.warning(
                "The mart of %s needs a look; see %s_%s",
                calculation_date,
                table,
                suffix,
            )

    schema = StructType.fromDDL(MART_SCHEMA)
    overflow_df = measures.find_overflowed_ratios(mart_df).select(
        "analysis_id", "group_sales_quantity", "total_sales_quantity"
    )
    snapshot_df, *_ = run_concurrently(
        mart_df.sparkSession,
        lambda: load_snapshot(mart_df, table, calculation_date, etl_version, schema),
        lambda: write_report("repeated_grain", find_duplicate_keys(mart_df, GRAIN)),
        lambda: write_report("overflowed_ratios", overflow_df),
    )
    logger.info("Loaded %s into %s", calculation_date, table)
    return snapshot_df.select(*schema.names)


def publish_breakdown(sales: DataFrame, group_col: str, store: TableStore) -> DataFrame:
    """Write the ``compute_breakdown`` result for weighted sales to ``by_<group_col>`` and return the stored rows.

    Groups whose ratio overflows its type are kept with a null ratio. They are also reported, along with
    their promotion's total quantity, in ``by_<group_col>_overflowed_ratios``.
    """
    table = f"by_{group_col}"
    report_table = f"by_{group_col}_overflowed_ratios"
    total_quantity = F.sum("group_sales_quantity").over(Window.partitionBy("promo_id"))
    with store.draft() as draft:
        breakdown_df = draft.replace(
            table, measures.compute_breakdown(sales, group_col)
        )
        overflow_df = draft.replace(
            report_table,
            measures.find_overflowed_ratios(
                breakdown_df.withColumn("total_sales_quantity", total_quantity)
            ),
        )
    if not overflow_df.isEmpty():
        logger.warning(
            "Some ratios do not fit their type; see %s in %s", report_table, store.root
        )
    return breakdown_df


def load_snapshot(
    df: DataFrame,
    table: str,
    calculation_date: date,
    etl_version: int = 1,
    schema: StructType | None = None,
) -> DataFrame:
    """Add audit columns to ``df``, overwrite the date's partition in ``table``, and return the stored rows.

    Other partitions are unchanged. A missing table is created with ``schema``, or the data's schema by default.
    """
    spark = df.sparkSession
    snapshot_df = _with_audit_columns(df, calculation_date, etl_version)
    target_table = DatePartitionedTable(
        spark, table, schema or snapshot_df.schema.toNullable(), "calculation_date"
    )
    target_table.replace_day(calculation_date, snapshot_df)
    return (
        spark.table(table)
        .filter(col("calculation_date") == calculation_date)
        .select(*snapshot_df.columns)
    )


def load_volume_snapshots(
    sales: DataFrame, table: str, loads: Iterable[tuple[date, date | None]]
) -> None:
    """Load lightweight snapshots of row count and quantity per promotion, scanning the sales once for all loads.

    Each load is a calculation date and an inclusive sale date cutoff. A ``None`` cutoff clears that snapshot.
    """
    daily_groups = filter_promoted_sales(sales).groupBy("promo_id", "sale_date")
    daily_df = materialize(
        daily_groups.agg(count("*").alias("rows"), F.sum("quantity").alias("quantity")),
        "daily-volumes",
    )
    for calculation_date, cutoff_date in loads:
        promo_groups = daily_df.filter(col("sale_date") <= lit(cutoff_date)).groupBy(
            "promo_id"
        )
        volumes_df = promo_groups.agg(
            F.sum("rows").alias("sale_rows"), F.sum("quantity").alias("total_quantity")
        )
        load_snapshot(volumes_df, table, calculation_date)


def _with_audit_columns(
    df: DataFrame, calculation_date: date, etl_version: int
) -> DataFrame:
    audit_cols = {
        "calculation_date": lit(calculation_date),
        "etl_version": lit(etl_version).cast("int"),
    }
    return df.withColumns(audit_cols)
