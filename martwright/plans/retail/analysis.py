"""Promotion analyses that are not covered by the mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from martwright.functions.money import from_cents, to_hundredths, safe_ratio
from martwright.functions.times import epoch_to_utc_date
from martwright.operators.joins import skew_aware_join
from martwright.operators.periods import get_versions_as_of
from martwright.plans.retail.dimensions import (
    current,
    get_current_promotions,
    with_validity_dates,
)
from martwright.plans.retail.sales import filter_promoted_sales, build_weighted_sales
from martwright.plans.retail.tables import RetailTables


def find_unsold_promotions(tables: RetailTables) -> DataFrame:
    """Return the current promotion rows that have no matching sale."""
    sold_promo_ids = tables.retail_sales.select("promo_id").distinct()
    return (
        get_current_promotions(tables.promotions)
        .join(sold_promo_ids, "promo_id", "left_anti")
        .drop("promo_duration_days")
    )


def compute_conversion_by_loyalty(tables: RetailTables) -> DataFrame:
    """Compute the share of current shoppers per loyalty level who ever bought under a current promotion."""
    purchases = tables.retail_sales.select("promo_id", "customer_id")
    promoted_df = skew_aware_join(
        purchases,
        current(tables.promotions).select("promo_id"),
        ["promo_id"],
        "left_semi",
    )
    buyers = (
        promoted_df.select("customer_id").distinct().withColumn("has_bought", lit(True))
    )
    return (
        current(tables.shoppers)
        .select("customer_id", "loyalty_level")
        .distinct()
        .join(buyers, "customer_id", "left")
        .groupBy("loyalty_level")
        .agg(
            F.count("*").alias("shopper_count"),
            F.count("has_bought").alias("buyer_count"),
        )
        .withColumn(
            "conversion_rate", safe_ratio(col("buyer_count"), col("shopper_count"))
        )
    )


def find_sales_outside_promo_dates(tables: RetailTables) -> DataFrame:
    """Return sales dated before their promotion's start (``days_outside`` is negative) or after its end."""
    sales = filter_promoted_sales(tables.retail_sales).select(
        "sale_id", "promo_id", "sale_date"
    )
    promo_periods = get_current_promotions(tables.promotions).select(
        "promo_id", "start_date", "end_date"
    )
    days_since_start, days_since_end = (
        datediff("sale_date", bound) for bound in ("start_date", "end_date")
    )
    days_outside = when(days_since_start < 0, days_since_start).when(
        days_since_end > 0, days_since_end
    )
    return (
        skew_aware_join(sales, promo_periods, ["promo_id"])
        .select(
            *sales.columns, "start_date", "end_date", days_outside.alias("days_outside")
        )
        .filter(col("days_outside").isNotNull())
    )


def compute_revenue_at_historical_prices(tables: RetailTables) -> DataFrame:
    """Compute each promotion's undiscounted revenue at the prices as of each sale date, and count unpriced sales.

    Overlapping product versions are resolved by latest ``effective_from``, then highest version and price.
    """
    sales = filter_promoted_sales(tables.retail_sales)
    versions = with_validity_dates(tables.products).withColumn(
        "price_cents", to_hundredths(col("price"))
    )
    precedence = ["effective_from", "version_number", "price_cents"]
    prices = get_versions_as_of(
        versions, sales, ["product_id"], "sale_date", precedence
    )
    return (
        sales.groupBy("promo_id", "product_id", "sale_date")
        .agg(F.count("*").alias("sale_rows"), F.sum("quantity").alias("quantity"))
        .join(prices, ["product_id", "sale_date"], "left")
        .groupBy("promo_id")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.sum(
                when(col("price_cents").isNull(), col("sale_rows")).otherwise(0)
            ).alias("unpriced_rows"),
            from_cents(F.sum(col("price_cents") * col("quantity"))).alias(
                "potential_revenue"
            ),
        )
    )


def estimate_reach(tables: RetailTables, precision: int = 14) -> DataFrame:
    """Estimate each promotion's distinct customers, products and stores with HyperLogLog.

    Only fixed-size sketches are shuffled. At the default precision their standard error is 0.8%.
    """
    id_cols = {
        "approx_customers": "customer_id",
        "approx_products": "product_id",
        "approx_stores": "store_id",
    }
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(key, precision)).alias(name)
        for name, key in id_cols.items()
    ]
    return build_weighted_sales(tables).groupBy("promo_id").agg(*estimates)


def fit_discount_response(tables: RetailTables) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category, and return its coefficients and RMSE.

    Purchases are first aggregated to exact moments per category and discount. The fit uses
    mean-centred values, so it stays numerically stable regardless of the number of sales.
    """
    category_window = Window.partitionBy("category_id")
    row_count = col("sale_rows")
    discount = col("discount")
    mean_quantity = col("mean_quantity")

    def weighted_avg(value: Column) -> Column:
        return F.sum(row_count * value).over(category_window) / F.sum(row_count).over(
            category_window
        )

    moments_df = _compute_quantity_moments(tables).withColumns(
        {"centre": weighted_avg(discount), "level": weighted_avg(mean_quantity)}
    )
    dx = discount - col("centre")
    dy = mean_quantity - col("level")
    has_variance = F.count("*").over(category_window) > 1
    fitted_df = moments_df.withColumn(
        "slope",
        when(has_variance, try_divide(weighted_avg(dx * dy), weighted_avg(dx * dx))),
    )
    squared_error = col("scatter") + row_count * (dy - col("slope") * dx) ** 2
    return fitted_df.groupBy("category_id").agg(
        F.sum(row_count).alias("sale_rows"),
        _snap_to_zero(first(col("level") - col("slope") * col("centre"))).alias(
            "intercept"
        ),
        _snap_to_zero(first("slope")).alias("slope"),
        _snap_to_zero(sqrt(F.sum(squared_error) / F.sum(row_count))).alias("rmse"),
    )


def compute_quantity_uplift(sales: DataFrame) -> DataFrame:
    """Compute each promotion's quantity uplift over the unpromoted baseline of the same products.

    ``expected_quantity`` counts each purchase at its product's mean unpromoted quantity. Products that
    never sold without a promotion have no baseline and are excluded.
    """
    product_promo_totals = (
        sales.filter((col("quantity") > 0) & col("product_id").isNotNull())
        .groupBy("product_id", "promo_id")
        .agg(F.count("*").alias("purchases"), F.sum("quantity").alias("quantity"))
    )
    baseline_quantity = when(
        col("promo_id").isNull(), col("quantity") / col("purchases")
    )
    return (
        product_promo_totals.withColumn(
            "usual_quantity",
            F.max(baseline_quantity).over(Window.partitionBy("product_id")),
        )
        .dropna(subset=["promo_id", "usual_quantity"])
        .groupBy("promo_id")
        .agg(
            F.count("*").alias("compared_products"),
            F.sum("quantity").alias("promoted_quantity"),
            F.sum(col("purchases") * col("usual_quantity")).alias("expected_quantity"),
        )
        .withColumn("uplift", col("promoted_quantity") / col("expected_quantity") - 1)
    )


def summarize_first_purchases(sales: DataFrame) -> DataFrame:
    """Count new customers by the promotion of their first purchase, and how many bought again on a later day.

    A null ``promo_id`` groups the customers whose first purchase had no promotion.
    """
    purchases = sales.filter(col("quantity") > 0).dropna(
        subset=["customer_id", "sale_epoch"]
    )
    customers = purchases.groupBy("customer_id").agg(
        F.min(struct("sale_epoch", "sale_id", "promo_id")).alias("first"),
        F.max("sale_epoch").alias("last_epoch"),
    )
    is_returning = epoch_to_utc_date(col("last_epoch")) > epoch_to_utc_date(
        col("first.sale_epoch")
    )
    return customers.groupBy("first.promo_id").agg(
        F.count("*").alias("new_customers"),
        count_if(is_returning).alias("returning_customers"),
    )


def _snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with zero."""
    return when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


def _compute_quantity_moments(tables: RetailTables) -> DataFrame:
    """Compute the purchase count, mean quantity and sum of squared deviations per category and discount."""
    purchases = tables.retail_sales.filter(col("quantity") > 0).select(
        "promo_id", "product_id", "quantity"
    )
    discounts = (
        current(tables.promotions)
        .filter(col("discount_percent").isNotNull())
        .groupBy("promo_id", col("discount_percent").cast("double").alias("discount"))
        .agg(F.count("*").alias("promotion_copies"))
    )
    categories = (
        current(tables.products)
        .groupBy("product_id", "category_id")
        .agg(F.count("*").alias("product_copies"))
    )
    discounted_df = skew_aware_join(purchases, discounts, ["promo_id"])
    joined_df = skew_aware_join(
        discounted_df, categories, ["product_id"], profile=purchases
    )

    weight = col("promotion_copies") * col("product_copies")
    quantity = col("quantity")
    count = F.sum(weight)
    total = F.sum(weight * quantity)
    sum_squares = F.sum(weight * quantity * quantity)
    decimal_type = "decimal(19,0)"
    variance_numerator = count.cast(decimal_type) * sum_squares.cast(
        decimal_type
    ) - total.cast(decimal_type) * total.cast(decimal_type)
    return joined_df.groupBy("category_id", "discount").agg(
        count.alias("sale_rows"),
        (total / count).alias("mean_quantity"),
        (variance_numerator.cast("double") / count).alias("scatter"),
    )
