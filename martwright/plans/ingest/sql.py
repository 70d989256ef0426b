"""DuckDB reference SQL for the ingestion queries, run against views named after the raw tables."""

from martwright.functions.sql import parse_strict_date_sql

_INVALID_REGISTRATION_DATE = f"registration_date IS NOT NULL AND {parse_strict_date_sql('registration_date')} IS NULL"

CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule_name, count(*) AS checked_rows, count(*) FILTER ({violation_condition}) AS violations FROM {table}"
    for rule, table, violation_condition in [
        ("source_id_filled", "source_snapshots", "id IS NULL"),
        ("source_time_filled", "source_snapshots", "update_dt IS NULL"),
        ("source_val_length", "source_snapshots", "length(val) > 50"),
        ("lab_value_length", "lab_results", "length(an_value) > 50"),
        ("product_name_length", "products", "length(product_name) > 128"),
        ("shopper_name_length", "shoppers", "length(customer_name) > 128"),
        ("shopper_phone_length", "shoppers", "length(phone_number) > 20"),
        ("shopper_flag_allowed", "shoppers", "is_current NOT IN (0, 1)"),
        ("shopper_date_readable", "shoppers", _INVALID_REGISTRATION_DATE),
    ]
)

REPLICA_VOLUMES_SQL = """
SELECT table_name, store_id, count(*) AS row_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM (SELECT *, unnest(['base', 'replica', 'replica']) AS table_name FROM retail_sales) GROUP BY ALL
"""

FACILITY_LINE_FAULTS_SQL = """
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (len(fields) < 18) AS short_lines, count(*) FILTER (len(fields) > 18) AS long_lines,
       count(*) - count(try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT)) AS lines_without_id
FROM (SELECT file_name, string_split(raw_line, chr(9)) AS fields FROM facility_lines) GROUP BY file_name
"""

WEEKLY_COVERAGE_SQL = r"""
WITH register AS (
    SELECT DISTINCT try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS id,
           [nullif(fields[position], '\N') FOR position IN range(2, 19)] AS texts
    FROM (SELECT string_split(raw_line, chr(9)) AS fields FROM facility_lines)
), days AS (
    SELECT texts[2] AS adm_area, texts[3] AS district, CAST(weekday AS INT) AS weekday,
           if(regexp_full_match(texts[7 + weekday] || '-', '((([01]\d|2[0-3]):[0-5]\d|24:00)-){2}'),
              texts[7 + weekday], NULL) AS hours,
           (hours[7:8]::INT - hours[1:2]::INT) * 60 + hours[10:11]::INT - hours[4:5]::INT AS minutes
    FROM register, range(1, 8) AS week(weekday) WHERE id IS NOT NULL AND texts[6] IS DISTINCT FROM 'закрыт'
)
SELECT adm_area, district, weekday, count(*) AS facility_count, count(minutes) AS open_count,
       CAST(coalesce(sum(minutes + if(minutes < 0, 1440, 0)), 0) AS BIGINT) AS open_minutes
FROM days GROUP BY ALL
"""
