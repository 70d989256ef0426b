"""Promotion measures and the reporting grid.

Sales are heavily skewed toward a few promotions, so windows and joins keyed on promotion never run on
individual sales rows. Sales are pre-aggregated in one pass with partial aggregation, and everything else
is derived from that result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    struct,
    when,
)

from martwright.functions.money import from_cents, safe_divide, safe_ratio
from martwright.plans.retail.dimensions import (
    build_category_hierarchy,
    current,
    get_current_promotions,
)
from martwright.plans.retail.tables import RetailTables

CELL_KEYS = ("category_id", "region", "loyalty_level")
GRID_COLUMNS = (
    "category_id",
    "category_name",
    "department_id",
    "department_name",
    "region",
    "loyalty_level",
)
GROUP_MEASURES = ("group_sales_quantity", "group_revenue", "group_sales_ratio")

_ADDITIVE_MEASURES = ("sale_rows", "quantity", "revenue_cents", "potential_cents")
_REACH_COLUMNS = {
    "customer_id": "unique_customers_count",
    "product_id": "unique_products_count",
    "store_id": "unique_stores_count",
}


def sum_sales(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the additive measures of weighted or pre-aggregated sales by promotion and ``group_cols``."""
    return sales.groupBy("promo_id", *group_cols).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES)
    )


def preaggregate_sales(
    sales: DataFrame, reach: bool = True, cell: Sequence[str] = ()
) -> DataFrame:
    """Compute all the aggregates that the measures need in a single pass over the weighted sales.

    Returns one row per promotion with its sums, its counts of days with sales and, if ``reach`` is set, its
    exact distinct counts of customers, products and stores. If ``cell`` lists columns, additional rows
    flagged ``is_cell`` hold the sums grouped by promotion and those columns.
    """
    reach_keys = list(_REACH_COLUMNS) if reach else []
    grains = [
        ["sale_date"],
        *([name] for name in reach_keys),
        *([cell] if cell else []),
    ]
    grain_df = sales.groupingSets(
        [["promo_id", *grain] for grain in grains],
        "promo_id",
        "sale_date",
        *reach_keys,
        *cell,
    ).agg(
        (grouping("sale_date") == 0).alias("is_day"),
        (grouping(cell[0]) == 0 if cell else lit(False)).alias("is_cell"),
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
    )
    is_day = col("is_day")
    return grain_df.groupBy("promo_id", "is_cell", *cell).agg(
        *(
            F.sum(when(is_day | col("is_cell"), col(name))).alias(name)
            for name in _ADDITIVE_MEASURES
        ),
        count_if(is_day).alias("sale_days"),
        count_if(is_day & col("quantity").isNotNull()).alias("quantity_days"),
        count_if(is_day & col("revenue_cents").isNotNull()).alias("revenue_days"),
        *(count(name).alias(_REACH_COLUMNS[name]) for name in reach_keys),
    )


def compute_daily_averages(agg_df: DataFrame) -> DataFrame:
    """Compute each promotion's average daily quantity and revenue over the days with sales."""
    return agg_df.select("promo_id", "sale_days", *_average_columns())


def compute_totals(agg_df: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Compute each promotion's quantity, revenue, reach, conversion rate and ratio of actual to list-price revenue."""
    return agg_df.select(
        "promo_id",
        *_total_columns(),
        *_REACH_COLUMNS.values(),
        *_rate_columns(shoppers),
    )


def build_summary(agg_df: DataFrame, tables: RetailTables) -> DataFrame:
    """Return every current promotion row with all its measures, which are null rather than zero if it has no sales."""
    return (
        get_current_promotions(tables.promotions)
        .alias("promotion")
        .join(agg_df, "promo_id", "left")
        .select(
            "promotion.*",
            *_total_columns(),
            *_average_columns(),
            *_REACH_COLUMNS.values(),
            *_rate_columns(tables.shoppers),
            safe_divide(col("revenue_cents"), col("promo_duration_days") * 100).alias(
                "revenue_per_day"
            ),
        )
    )


def compute_breakdown(sales: DataFrame, group_col: str) -> DataFrame:
    """Compute each promotion's quantity, revenue and quantity share by category, region or loyalty level."""
    quantity = col("quantity")
    return sum_sales(sales, group_col).select(
        "promo_id",
        group_col,
        quantity.alias("group_sales_quantity"),
        from_cents(col("revenue_cents")).alias("group_revenue"),
        safe_ratio(
            quantity, F.sum(quantity).over(Window.partitionBy("promo_id"))
        ).alias("group_sales_ratio"),
    )


def aggregate_cell_sales(sales: DataFrame) -> DataFrame:
    """Aggregate actual sales by promotion, category, region and loyalty level. The resulting measures are additive."""
    return sum_sales(sales, *CELL_KEYS).select(
        "promo_id",
        *CELL_KEYS,
        "sale_rows",
        col("quantity").alias("cell_quantity"),
        from_cents(col("revenue_cents")).alias("cell_revenue"),
    )


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate row count, quantity and discounted revenue by promotion and day. Undated sales group under a null date."""
    return sum_sales(sales, "sale_date").select(
        "promo_id",
        "sale_date",
        "sale_rows",
        col("quantity").alias("daily_sales"),
        from_cents(col("revenue_cents")).alias("daily_revenue"),
    )


def build_grid(cells_df: DataFrame, tables: RetailTables) -> DataFrame:
    """Build the cross product of the categories, regions and loyalty levels in each current promotion's sales.

    ``cells_df`` holds the materialized sums by ``CELL_KEYS``. The grid's size depends on the cardinality of
    those attributes, not on the number of sales. A promotion with no sales gets one row of nulls.

    The group measures are non-additive: each is the value for the row's whole category, falling back to its
    region and then its loyalty level when null. The ratio always comes from the same group as the quantity.
    """
    grid_df = current(tables.promotions).select("promo_id").distinct()
    for key in CELL_KEYS:
        breakdown_df = compute_breakdown(cells_df, key).select(
            "promo_id", key, struct(*GROUP_MEASURES).alias(f"of_{key}")
        )
        grid_df = grid_df.join(breakdown_df, "promo_id", "left")
    groups = [col(f"of_{key}") for key in CELL_KEYS]
    quantity_group = coalesce(
        *(when(group["group_sales_quantity"].isNotNull(), group) for group in groups)
    )
    measure_cols = [
        quantity_group["group_sales_quantity"].alias("group_sales_quantity"),
        coalesce(*(group["group_revenue"] for group in groups)).alias("group_revenue"),
        quantity_group["group_sales_ratio"].alias("group_sales_ratio"),
    ]
    enriched_df = grid_df.join(
        build_category_hierarchy(tables.product_groups), "category_id", "left"
    )
    return enriched_df.select("promo_id", *GRID_COLUMNS, *measure_cols)


def find_overflowed_ratios(breakdown_df: DataFrame) -> DataFrame:
    """Find rows whose group ratio overflowed to null because returns bring the promotion's net quantity close to zero."""
    is_ratio_defined = col("group_sales_quantity").isNotNull() & (
        col("total_sales_quantity") != 0
    )
    return breakdown_df.filter(is_ratio_defined & col("group_sales_ratio").isNull())


def _total_columns() -> list[Column]:
    return [
        col("quantity").alias("total_sales_quantity"),
        from_cents(col("revenue_cents")).alias("total_revenue"),
    ]


def _average_columns() -> list[Column]:
    return [
        safe_divide(col("quantity"), col("quantity_days")).alias("avg_daily_sales"),
        safe_divide(col("revenue_cents"), col("revenue_days") * 100).alias(
            "avg_daily_revenue"
        ),
    ]


def _rate_columns(shoppers: DataFrame) -> list[Column]:
    shopper_count = current(shoppers).agg(count_distinct("customer_id")).scalar()
    return [
        safe_ratio(col("unique_customers_count"), shopper_count).alias(
            "conversion_rate"
        ),
        safe_ratio(col("revenue_cents"), col("potential_cents")).alias(
            "effectiveness_ratio"
        ),
    ]
