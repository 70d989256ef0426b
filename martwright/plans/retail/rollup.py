"""Roll up all sales, promoted or not, along the product hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    when,
)

from martwright.operators.joins import Lookup, star_join
from martwright.plans.retail.dimensions import build_category_hierarchy, current
from martwright.plans.retail.tables import RetailTables

_HIERARCHY_COLUMNS = ("department_id", "category_id", "brand_id")
# Level names, indexed by the number of hierarchy columns that are rolled up.
_LEVELS = ["brand", "category", "department", "total"]


def build_hierarchy_rollup(tables: RetailTables) -> DataFrame:
    """Roll up row count, quantity and undiscounted revenue by brand, category, department and grand total.

    Quantity and revenue are also reported for promoted sales alone. Sales are aggregated by product before
    the join, so best sellers cannot skew it. Multiple current rows for a product multiply its sales. Keys
    with no current row are grouped under null.
    """
    promo_quantity = when(col("promo_id").isNotNull(), col("quantity"))
    product_sales_df = tables.retail_sales.groupBy("product_id").agg(
        count("*").alias("sales"),
        F.sum("quantity").alias("quantity"),
        F.sum(promo_quantity).alias("promoted"),
    )
    weight = coalesce("copies", lit(1))
    price_sum = col("prices").cast("decimal(17,2)")
    measures = {
        "sale_rows": F.sum(col("sales") * weight),
        "total_quantity": F.sum(col("quantity") * weight),
        "potential_revenue": F.sum(col("quantity") * price_sum).cast("decimal(28,2)"),
        "promo_quantity": F.sum(col("promoted") * weight),
        "promo_potential_revenue": F.sum(col("promoted") * price_sum).cast(
            "decimal(28,2)"
        ),
    }
    level = lit(_LEVELS)[bit_count(grouping_id())].alias("level")
    return (
        product_sales_df.join(
            _aggregate_products_by_hierarchy(tables), "product_id", "left"
        )
        .rollup(*_HIERARCHY_COLUMNS)
        .agg(level, *(expr.alias(name) for name, expr in measures.items()))
        .select("level", *_HIERARCHY_COLUMNS, *measures)
    )


def _aggregate_products_by_hierarchy(tables: RetailTables) -> DataFrame:
    """Aggregate current rows by product and hierarchy path into a row count (``copies``) and price sum (``prices``)."""
    categories = build_category_hierarchy(tables.product_groups).withColumn(
        "category", col("category_id")
    )
    brands = current(tables.product_groups).filter(col("kind") == "brand")
    brands = brands.selectExpr("group_id AS brand", "group_id AS brand_id").distinct()
    products = current(tables.products).withColumnsRenamed(
        {"category_id": "category", "brand_id": "brand"}
    )
    joined_df = star_join(
        products,
        [Lookup(categories, ["category"], "left"), Lookup(brands, ["brand"], "left")],
    )
    return joined_df.groupBy("product_id", *_HIERARCHY_COLUMNS).agg(
        count("*").alias("copies"), F.sum("price").alias("prices")
    )
