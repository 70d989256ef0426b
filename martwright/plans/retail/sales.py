"""Join promoted sales to the current dimensions and compute their revenue.

Sales join to the current dimension rows regardless of sale date, so historical sales use today's price.
A dimension member with multiple current rows fans out its sales. A key with no current row becomes null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from martwright.functions.money import apply_discount, from_cents, to_hundredths
from martwright.functions.times import epoch_to_utc_date
from martwright.operators.joins import Lookup, star_join
from martwright.plans.retail.dimensions import STORES, current
from martwright.plans.retail.tables import RetailTables


def with_sale_date(sales: DataFrame) -> DataFrame:
    """Replace ``sale_epoch`` with the UTC ``sale_date``."""
    return sales.withColumn(
        "sale_epoch", epoch_to_utc_date(col("sale_epoch"))
    ).withColumnRenamed("sale_epoch", "sale_date")


def filter_promoted_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null ``promo_id``, even if the promotion is unknown, and derive their ``sale_date``."""
    return with_sale_date(sales.filter(col("promo_id").isNotNull()))


def enrich_sales(tables: RetailTables) -> DataFrame:
    """Return one row per promoted sale and combination of current dimension rows, with revenue before and after discount."""
    joined_df = _join_lookups(
        filter_promoted_sales(tables.retail_sales), _get_current_attributes(tables)
    )
    potential_cents = col("price_cents") * col("quantity")
    return joined_df.select(
        "sale_id",
        "sale_date",
        "quantity",
        "promo_id",
        "discount_percent",
        "product_id",
        "price",
        "customer_id",
        "loyalty_level",
        "store_id",
        "region",
        "category_id",
        from_cents(apply_discount(potential_cents, col("discount_points"))).alias(
            "revenue_with_discount"
        ),
        from_cents(potential_cents).alias("potential_revenue"),
    )


def build_weighted_lookups(tables: RetailTables) -> dict[str, DataFrame]:
    """Deduplicate each dimension's current rows on the columns that sales need, adding a row count as the weight."""
    return {
        key: df.groupBy(*df.columns).agg(count("*").alias(f"{key}_copies"))
        for key, df in _get_current_attributes(tables).items()
    }


def build_weighted_sales(
    tables: RetailTables, lookups: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the enriched sales of current promotions, weighted for aggregation.

    Duplicate dimension rows are counted and joined once, and the measures ``sale_rows``, ``quantity``,
    ``revenue_cents`` and ``potential_cents`` are multiplied by those counts. Sums match those over
    ``enrich_sales``, but even a heavily duplicated dimension row causes no join fan-out.
    Jobs that call this repeatedly can pass the materialized output of ``build_weighted_lookups``.
    """
    lookups = lookups or build_weighted_lookups(tables)
    joined_df = _join_lookups(
        filter_promoted_sales(tables.retail_sales).drop("sale_id"),
        lookups,
        required="promo_id",
    )
    weight = lit(1)
    for key in lookups:
        weight *= coalesce(f"{key}_copies", lit(1))
    potential_cents = col("price_cents") * col("quantity")
    return joined_df.select(
        "promo_id",
        "sale_date",
        "product_id",
        "category_id",
        "customer_id",
        "loyalty_level",
        "store_id",
        "region",
        weight.alias("sale_rows"),
        (col("quantity") * weight).alias("quantity"),
        (apply_discount(potential_cents, col("discount_points")) * weight).alias(
            "revenue_cents"
        ),
        (potential_cents * weight).alias("potential_cents"),
    )


def _get_current_attributes(tables: RetailTables) -> dict[str, DataFrame]:
    """Map each join key to the current dimension attributes used to enrich sales."""
    categories = current(tables.product_groups).filter(col("kind") == "category")
    products = _join_lookups(
        current(tables.products).select("product_id", "category_id", "price"),
        {
            "category_id": categories.select(
                col("group_id").alias("category_id")
            ).distinct()
        },
    )
    promotions = current(tables.promotions).select("promo_id", "discount_percent")
    return {
        "promo_id": promotions.withColumn(
            "discount_points", to_hundredths(col("discount_percent"))
        ),
        "product_id": products.withColumn("price_cents", to_hundredths(col("price"))),
        "customer_id": current(tables.shoppers).select("customer_id", "loyalty_level"),
        "store_id": STORES.typed(current(tables.stores)).select("store_id", "region"),
    }


def _join_lookups(
    fact_df: DataFrame, lookups: Mapping[str, DataFrame], required: str | None = None
) -> DataFrame:
    """Join each lookup on its key. Unmatched keys become null, but rows with an unmatched ``required`` key are dropped."""
    join_specs = [
        Lookup(
            df.withColumn(f"matched_{key}", col(key)),
            [key],
            "inner" if key == required else "left",
        )
        for key, df in lookups.items()
    ]
    return (
        star_join(fact_df, join_specs)
        .drop(*lookups)
        .withColumnsRenamed({f"matched_{key}": key for key in lookups})
    )
