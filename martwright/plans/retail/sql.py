"""DuckDB reference SQL for the expected results of the retail queries, run on views named after the raw tables."""

from martwright.functions.sql import (
    safe_divide_sql,
    parse_strict_date_sql,
    epoch_to_utc_date_sql,
)

CATEGORY_HIERARCHY_SQL = """
SELECT c.group_id AS category_id, c.group_name[:128] AS category_name,
       d.group_id AS department_id, d.group_name[:128] AS department_name
FROM product_groups c
LEFT JOIN product_groups d ON d.kind = 'department' AND d.is_current = 1 AND d.group_id = c.department_id
WHERE c.kind = 'category' AND c.is_current = 1
QUALIFY row_number() OVER (
    PARTITION BY c.group_id ORDER BY c.version_number DESC, c.group_name[:128], d.group_id, d.group_name[:128]) = 1
"""

PROMO_SALES_SQL = f"""
SELECT sale_id, product_id, store_id, customer_id, {epoch_to_utc_date_sql("sale_epoch")} AS sale_date, quantity, promo_id
FROM retail_sales WHERE promo_id IS NOT NULL
"""

SALES_ENRICHED_SQL = f"""
SELECT s.sale_id, s.sale_date, s.quantity, m.promo_id, m.discount_percent, p.product_id, p.price,
       h.customer_id, h.loyalty_level, t.store_id, t.region[:128] AS region, c.category_id,
       CAST(round(CAST(p.price AS DECIMAL(30, 2)) * s.quantity * (100 - m.discount_percent) * 0.01, 2)
            AS DECIMAL(15, 2)) AS revenue_with_discount,
       CAST(p.price * s.quantity AS DECIMAL(15, 2)) AS potential_revenue
FROM ({PROMO_SALES_SQL}) s
LEFT JOIN (FROM promotions WHERE is_current = 1) m ON m.promo_id = s.promo_id
LEFT JOIN (FROM products WHERE is_current = 1) p ON p.product_id = s.product_id
LEFT JOIN (FROM shoppers WHERE is_current = 1) h ON h.customer_id = s.customer_id
LEFT JOIN (FROM stores WHERE is_current = 1) t ON t.store_id = s.store_id
LEFT JOIN ({CATEGORY_HIERARCHY_SQL}) c ON c.category_id = p.category_id
"""

_SOLD_CTE = f"sold AS (FROM ({SALES_ENRICHED_SQL}) WHERE promo_id IS NOT NULL)"

_CURRENT_PROMOTIONS = f"""
SELECT promo_id, promo_name[:128] AS promo_name, discount_percent,
       {parse_strict_date_sql("start_date")} AS start_date, {parse_strict_date_sql("end_date")} AS end_date
FROM promotions WHERE is_current = 1
"""

PROMO_DAILY_SALES_SQL = f"""
WITH {_SOLD_CTE}
SELECT promo_id, sale_date, count(*) AS sale_rows, CAST(sum(quantity) AS BIGINT) AS daily_sales,
       CAST(sum(revenue_with_discount) AS DECIMAL(15, 2)) AS daily_revenue
FROM sold GROUP BY promo_id, sale_date
"""

PROMO_DAILY_AVERAGES_SQL = f"""
SELECT promo_id, count(*) AS sale_days,
       {safe_divide_sql("sum(daily_sales)", "count(daily_sales)", "DECIMAL(15, 4)")} AS avg_daily_sales,
       {safe_divide_sql("sum(daily_revenue)", "count(daily_revenue)", "DECIMAL(15, 4)")} AS avg_daily_revenue
FROM ({PROMO_DAILY_SALES_SQL}) GROUP BY promo_id
"""

_SHOPPER_COUNT = (
    "(SELECT count(DISTINCT customer_id) FROM shoppers WHERE is_current = 1)"
)

PROMO_TOTALS_SQL = f"""
WITH {_SOLD_CTE}
SELECT promo_id, CAST(sum(quantity) AS BIGINT) AS total_sales_quantity,
       CAST(sum(revenue_with_discount) AS DECIMAL(15, 2)) AS total_revenue,
       len(list_distinct(list(customer_id))) AS unique_customers_count,
       len(list_distinct(list(product_id))) AS unique_products_count,
       len(list_distinct(list(store_id))) AS unique_stores_count,
       {safe_divide_sql("unique_customers_count", _SHOPPER_COUNT, "DECIMAL(6, 4)")} AS conversion_rate,
       {safe_divide_sql("sum(revenue_with_discount)", "sum(potential_revenue)", "DECIMAL(6, 4)")} AS effectiveness_ratio
FROM sold GROUP BY promo_id
"""

PROMO_SUMMARY_SQL = f"""
SELECT m.*, CAST(end_date - start_date + 1 AS INTEGER) AS promo_duration_days,
       COLUMNS('^total_'), COLUMNS('^avg_daily_'), COLUMNS('^unique_'), conversion_rate, effectiveness_ratio,
       {safe_divide_sql("total_revenue", "end_date - start_date + 1", "DECIMAL(15, 4)")} AS revenue_per_day
FROM ({_CURRENT_PROMOTIONS}) m
LEFT JOIN ({PROMO_TOTALS_SQL}) USING (promo_id)
LEFT JOIN ({PROMO_DAILY_AVERAGES_SQL}) USING (promo_id)
"""


def _breakdown_sql(group_column: str) -> str:
    return f"""
    WITH {_SOLD_CTE}, whole AS (SELECT promo_id, sum(quantity) AS all_quantity FROM sold GROUP BY promo_id)
    SELECT promo_id, {group_column}, CAST(sum(quantity) AS BIGINT) AS group_sales_quantity,
           CAST(sum(revenue_with_discount) AS DECIMAL(15, 2)) AS group_revenue,
           {safe_divide_sql("sum(quantity)", "all_quantity", "DECIMAL(6, 4)")} AS group_sales_ratio
    FROM sold JOIN whole USING (promo_id) GROUP BY promo_id, {group_column}, all_quantity
    """


PROMO_BY_CATEGORY_SQL = _breakdown_sql("category_id")
PROMO_BY_REGION_SQL = _breakdown_sql("region")
PROMO_BY_LOYALTY_SQL = _breakdown_sql("loyalty_level")

PROMO_CELL_SALES_SQL = f"""
WITH {_SOLD_CTE}
SELECT promo_id, category_id, region, loyalty_level, count(*) AS sale_rows,
       CAST(sum(quantity) AS BIGINT) AS cell_quantity,
       CAST(sum(revenue_with_discount) AS DECIMAL(15, 2)) AS cell_revenue
FROM sold GROUP BY ALL
"""

_GRID_WITH_MEASURES = f"""
SELECT promo_id, c.category_id, names.* EXCLUDE (category_id), r.region, l.loyalty_level,
       coalesce(c.group_sales_quantity, r.group_sales_quantity, l.group_sales_quantity) AS group_sales_quantity,
       coalesce(c.group_revenue, r.group_revenue, l.group_revenue) AS group_revenue,
       CASE WHEN c.group_sales_quantity IS NOT NULL THEN c.group_sales_ratio
            WHEN r.group_sales_quantity IS NOT NULL THEN r.group_sales_ratio
            ELSE l.group_sales_ratio END AS group_sales_ratio
FROM (SELECT DISTINCT promo_id FROM promotions WHERE is_current = 1)
LEFT JOIN ({PROMO_BY_CATEGORY_SQL}) c USING (promo_id)
LEFT JOIN ({PROMO_BY_REGION_SQL}) r USING (promo_id)
LEFT JOIN ({PROMO_BY_LOYALTY_SQL}) l USING (promo_id)
LEFT JOIN ({CATEGORY_HIERARCHY_SQL}) names ON names.category_id = c.category_id
"""

PROMO_GRID_SQL = f"SELECT * NOT LIKE 'group%' FROM ({_GRID_WITH_MEASURES})"

PROMO_MART_SQL = f"""
SELECT 202501150000000000 + row_number() OVER (
           ORDER BY promo_id, category_id, region, loyalty_level, promo_name, discount_percent, start_date, end_date
       ) AS analysis_id,
       *, DATE '2025-01-15' AS calculation_date, 1 AS etl_version
FROM ({PROMO_SUMMARY_SQL}) JOIN ({_GRID_WITH_MEASURES}) USING (promo_id)
"""

REPLACED_SNAPSHOTS_SQL = " UNION ALL ".join(f"""
    SELECT DATE '{snapshot_date}' AS calculation_date, promo_id, count(*) AS sale_rows,
           CAST(sum(quantity) AS BIGINT) AS total_quantity, 1 AS etl_version
    FROM ({PROMO_SALES_SQL}) WHERE sale_date <= DATE '{snapshot_date}' GROUP BY promo_id
    """ for snapshot_date in ("2024-06-30", "2024-09-30"))

PROMOTIONS_WITHOUT_SALES_SQL = (
    f"FROM ({_CURRENT_PROMOTIONS}) ANTI JOIN retail_sales USING (promo_id)"
)

PROMO_CONVERSION_BY_LOYALTY_SQL = f"""
WITH buyers AS (SELECT customer_id FROM retail_sales SEMI JOIN (FROM promotions WHERE is_current = 1) USING (promo_id))
SELECT loyalty_level, count(DISTINCT customer_id) AS shopper_count,
       count(DISTINCT CASE WHEN has_bought THEN customer_id END) AS buyer_count,
       {safe_divide_sql("buyer_count", "shopper_count", "DECIMAL(6, 4)")} AS conversion_rate
FROM (SELECT *, customer_id IN (FROM buyers) AS has_bought FROM shoppers WHERE is_current = 1)
GROUP BY loyalty_level
"""

PROMO_SALES_OUTSIDE_DATES_SQL = f"""
SELECT sale_id, promo_id, sale_date, start_date, end_date,
       CAST(sale_date - if(sale_date < start_date, start_date, end_date) AS INTEGER) AS days_outside
FROM ({PROMO_SALES_SQL}) JOIN ({_CURRENT_PROMOTIONS}) USING (promo_id)
WHERE sale_date < start_date OR sale_date > end_date
"""

_VALID_FROM = f"coalesce({parse_strict_date_sql('effective_from')}, DATE '1900-01-01')"
_VALID_TO = f"coalesce({parse_strict_date_sql('effective_to')}, DATE '9999-12-31')"

PROMO_REVENUE_PRICE_AS_OF_SQL = f"""
WITH versions AS (SELECT *, {_VALID_FROM} AS valid_from, {_VALID_TO} AS valid_to FROM products),
priced AS (
    SELECT promo_id, quantity, (
        SELECT price FROM versions v WHERE v.product_id = s.product_id AND s.sale_date BETWEEN valid_from AND valid_to
        ORDER BY valid_from DESC, version_number DESC, price DESC LIMIT 1) AS price
    FROM ({PROMO_SALES_SQL}) s)
SELECT promo_id, count(*) AS sale_rows, count(*) - count(price) AS unpriced_rows,
       CAST(sum(price * quantity) AS DECIMAL(15, 2)) AS potential_revenue
FROM priced GROUP BY promo_id
"""

DISCOUNT_RESPONSE_SQL = """
WITH bought AS (
    SELECT category_id, CAST(discount_percent AS DOUBLE) AS x, quantity AS y
    FROM retail_sales JOIN promotions m USING (promo_id) JOIN products p USING (product_id)
    WHERE quantity > 0 AND m.is_current = 1 AND p.is_current = 1 AND discount_percent IS NOT NULL),
lines AS (
    SELECT category_id, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM bought GROUP BY category_id HAVING min(x) < max(x))
SELECT b.category_id, count(*) AS sale_rows, intercept, slope, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM bought b LEFT JOIN lines l ON b.category_id IS NOT DISTINCT FROM l.category_id
GROUP BY ALL
"""

QUANTITY_UPLIFT_SQL = """
WITH purchases AS (FROM retail_sales WHERE quantity > 0),
usual AS (SELECT product_id, avg(quantity) AS usual_quantity FROM purchases WHERE promo_id IS NULL GROUP BY product_id)
SELECT promo_id, count(DISTINCT product_id) AS compared_products, CAST(sum(quantity) AS BIGINT) AS promoted_quantity,
       sum(usual_quantity) AS expected_quantity, promoted_quantity / expected_quantity - 1 AS uplift
FROM purchases JOIN usual USING (product_id) WHERE promo_id IS NOT NULL GROUP BY promo_id
"""

FIRST_PURCHASES_SQL = f"""
SELECT promo_id, count(*) AS new_customers, count(*) FILTER (days > 1) AS returning_customers
FROM (
    SELECT promo_id, count(DISTINCT {epoch_to_utc_date_sql("sale_epoch")}) OVER (PARTITION BY customer_id) AS days
    FROM retail_sales WHERE quantity > 0 AND customer_id IS NOT NULL AND sale_epoch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sale_epoch, sale_id, promo_id NULLS FIRST) = 1)
GROUP BY promo_id
"""


def _member_rows_sql(
    table: str, dimension_expr: str, key_column: str, name_column: str
) -> str:
    return f"""
    SELECT {dimension_expr} AS dimension, {key_column} AS member_id, {name_column}[:128] AS member_name,
           effective_from, effective_to, is_current, version_number, CAST(to_json({table}) AS VARCHAR) AS whole_row
    FROM {table}
    """


_MEMBER_ROWS = " UNION ALL ".join(
    [
        _member_rows_sql("products", "'product'", "product_id", "product_name"),
        _member_rows_sql("product_groups", "kind", "group_id", "group_name"),
        _member_rows_sql("promotions", "'promotion'", "promo_id", "promo_name"),
        _member_rows_sql("stores", "'store'", "store_id", "store_name"),
        _member_rows_sql("shoppers", "'shopper'", "customer_id", "customer_name"),
    ]
)


def _is_null_or_valid_date_sql(column: str) -> str:
    return f"({column} IS NULL OR {parse_strict_date_sql(column)} IS NOT NULL)"


DIMENSIONS_CONFORMED_SQL = f"""
SELECT dimension, member_id, member_name, CAST({_VALID_FROM} AS VARCHAR) AS effective_from,
       CAST({_VALID_TO} AS VARCHAR) AS effective_to, is_current, version_number
FROM ({_MEMBER_ROWS}) m WHERE {_is_null_or_valid_date_sql("m.effective_from")} AND {_is_null_or_valid_date_sql("m.effective_to")}
"""

CURRENT_SHOPPERS_SQL = f"""
SELECT customer_id, customer_name[:128] AS customer_name, {parse_strict_date_sql("registration_date")} AS registration_date,
       loyalty_level, phone_number[:20] AS phone_number
FROM shoppers WHERE is_current = 1 AND {_is_null_or_valid_date_sql("shoppers.registration_date")}
"""

PRODUCT_LATEST_VERSIONS_SQL = f"""
SELECT product_id, price, version_number, is_current, CAST(valid_to AS VARCHAR) AS effective_to,
       valid_to = DATE '9999-12-31' AS is_open
FROM (SELECT *, {_VALID_TO} AS valid_to FROM products WHERE {_is_null_or_valid_date_sql("effective_to")})
QUALIFY rank() OVER (PARTITION BY product_id ORDER BY valid_to DESC) = 1
"""

REPAIRED_CURRENT_FLAGS_SQL = """
SELECT customer_id, loyalty_level, version_number, if(was_updated, 0, is_current) AS is_current, was_updated
FROM (
    SELECT *, EXISTS (
        FROM shoppers newer WHERE newer.customer_id = s.customer_id AND newer.is_current = 1
        AND s.is_current = 1 AND newer.version_number > s.version_number) AS was_updated
    FROM shoppers s)
"""

DUPLICATE_KEYS_SQL = f"""
SELECT entity, key_id, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'sale' AS entity, sale_id AS key_id, CAST(to_json(retail_sales) AS VARCHAR) AS whole_row FROM retail_sales
    UNION ALL SELECT dimension, member_id, whole_row FROM ({_MEMBER_ROWS}) WHERE is_current = 1)
GROUP BY entity, key_id HAVING count(*) > 1
"""

SALES_ORPHAN_KEYS_SQL = f"""
WITH members AS ({_MEMBER_ROWS}),
used AS (
    SELECT unnest(['product', 'store', 'shopper', 'promotion']) AS dimension,
           unnest([product_id, store_id, customer_id, promo_id]) AS member_id, quantity
    FROM retail_sales)
SELECT dimension, member_id, if(is_known, 'not_current', 'unknown') AS reason,
       count(*) AS sale_rows, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM used
ANTI JOIN (FROM members WHERE is_current = 1) USING (dimension, member_id)
LEFT JOIN (SELECT DISTINCT dimension, member_id, true AS is_known FROM members) USING (dimension, member_id)
WHERE member_id IS NOT NULL GROUP BY ALL
"""

DIMENSION_INTERVAL_AUDIT_SQL = f"""
WITH periods AS (SELECT dimension, member_id, {_VALID_FROM} AS starts, {_VALID_TO} AS ends FROM ({_MEMBER_ROWS})),
ordered AS (SELECT *, lag(ends) OVER (PARTITION BY dimension, member_id ORDER BY starts, ends) AS earlier FROM periods)
SELECT dimension, member_id, count(*) AS version_count, count(*) FILTER (starts <= earlier) AS overlap_count,
       count(*) FILTER (starts > earlier + 1) AS gap_count, count(*) FILTER (ends < starts) AS inverted_count
FROM ordered GROUP BY dimension, member_id HAVING overlap_count + gap_count + inverted_count > 0
"""

SALES_SURROGATE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY sale_epoch, sale_id, product_id) AS sale_key, sale_epoch, sale_id, product_id
FROM retail_sales
"""

SUMMER_DAILY_VOLUMES_SQL = f"""
SELECT {epoch_to_utc_date_sql("sale_epoch")} AS sale_date, count(*) AS sale_rows, count(promo_id) AS promo_rows,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM retail_sales WHERE sale_date BETWEEN DATE '2024-06-01' AND DATE '2024-08-31' GROUP BY sale_date
"""

HIERARCHY_ROLLUP_SQL = f"""
SELECT ['brand', 'category', 'department', 'total'][1 + bit_count(grouping(c.department_id, c.category_id, b.group_id))]
           AS level,
       c.department_id, c.category_id, b.group_id AS brand_id, count(*) AS sale_rows,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price * quantity) AS DECIMAL(28, 2)) AS potential_revenue,
       CAST(sum(quantity) FILTER (promo_id IS NOT NULL) AS BIGINT) AS promo_quantity,
       CAST(sum(price * quantity) FILTER (promo_id IS NOT NULL) AS DECIMAL(28, 2)) AS promo_potential_revenue
FROM retail_sales
LEFT JOIN (FROM products WHERE is_current = 1) p USING (product_id)
LEFT JOIN ({CATEGORY_HIERARCHY_SQL}) c ON c.category_id = p.category_id
LEFT JOIN (SELECT DISTINCT group_id FROM product_groups WHERE kind = 'brand' AND is_current = 1) b
    ON b.group_id = p.brand_id
GROUP BY ROLLUP (c.department_id, c.category_id, b.group_id) HAVING count(*) > 0
"""


def _dimension_history_sql(
    table: str, key_column: str, tracked_columns: str, kind_expr: str = "NULL"
) -> str:
    columns = tracked_columns.split()
    return f"""(
    WITH dated AS (
        SELECT *, {key_column} AS member_id, CAST({kind_expr} AS VARCHAR) AS member_kind, row({", ".join(columns)}) AS state,
               if(effective_from IS NULL, DATE '1900-01-01', {parse_strict_date_sql("effective_from")}) AS starts,
               coalesce({parse_strict_date_sql("effective_to")}, DATE '9999-12-31') AS ends
        FROM {table}
    ), winners AS (
        FROM dated WHERE starts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY member_kind, member_id, starts
            ORDER BY version_number DESC, ends DESC, {" DESC, ".join(columns)} DESC) = 1
    ), opening AS (
        SELECT *, arg_max(greatest(starts, ends), starts) OVER (PARTITION BY member_kind, member_id) AS last_end
        FROM winners
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY member_kind, member_id ORDER BY starts)
    )
    SELECT '{table}' AS source_table, member_kind AS kind, member_id,
           CAST(row_number() OVER in_order AS INT) AS version_number, {columns[0]} AS member_name,
           CAST(starts AS VARCHAR) AS effective_from,
           CAST(coalesce(lead(starts) OVER in_order - 1, last_end) AS VARCHAR) AS effective_to,
           CAST(lead(starts) OVER in_order IS NULL AND last_end = DATE '9999-12-31' AS INT) AS is_current
    FROM opening WINDOW in_order AS (PARTITION BY member_kind, member_id ORDER BY starts)
    )"""


DIMENSION_HISTORIES_SQL = " UNION ALL ".join(
    [
        _dimension_history_sql(
            "products", "product_id", "product_name category_id price brand_id"
        ),
        _dimension_history_sql(
            "product_groups", "group_id", "group_name department_id", "kind"
        ),
        _dimension_history_sql(
            "promotions", "promo_id", "promo_name discount_percent start_date end_date"
        ),
        _dimension_history_sql("stores", "store_id", "store_name city region"),
        _dimension_history_sql(
            "shoppers",
            "customer_id",
            "customer_name registration_date loyalty_level phone_number",
        ),
    ]
)
