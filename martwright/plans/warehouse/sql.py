"""DuckDB reference SQL for the expected result of the warehouse refresh, run on views named after the raw tables."""

from martwright.plans.history.sql import HISTORY_SQL
from martwright.plans.lab.sql import FINAL_REPORT_SQL, FULL_REPORT_SQL
from martwright.plans.retail.sql import PROMO_MART_SQL

TABLE_SUMMARY_SQL = f"""
SELECT 'load_control' AS table_name, 1::BIGINT AS row_count, 1::BIGINT AS distinct_count,
       greatest(max(date_trunc('second', update_dt)), TIMESTAMP '1900-01-01') AS mark
FROM source_snapshots WHERE id IS NOT NULL
UNION ALL SELECT 'history', count(*), count(DISTINCT id), NULL FROM ({HISTORY_SQL})
UNION ALL SELECT 'promo_mart', count(*), count(DISTINCT promo_id), NULL FROM ({PROMO_MART_SQL})
UNION ALL SELECT 'full_report', count(*), count(DISTINCT patient_id), NULL FROM ({FULL_REPORT_SQL})
UNION ALL SELECT 'final_report', count(*), count(DISTINCT patient_name), NULL FROM ({FINAL_REPORT_SQL})
"""
