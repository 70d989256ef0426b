"""DuckDB reference SQL for the topic queries, run against the ``topic_records`` view."""

DECODED_SALES_SQL = """
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM topic_records WHERE topic = 'sales'),
documents AS (SELECT *, if(json_valid(text), text, NULL) AS body FROM texts),
fields AS (
    SELECT *, CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(body ->> 'timestamp' AS BIGINT) END AS sent
    FROM documents)
SELECT partition_no, record_offset, record_ts, payload,
       CASE WHEN json_type(body, '$.product') = 'VARCHAR' THEN body ->> 'product' END AS product_name,
       CASE WHEN json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(body ->> 'amount' AS DOUBLE) END AS amount,
       CASE WHEN sent BETWEEN 0 AND 253402300799 THEN make_timestamp(sent * 1000000) END AS event_time
FROM fields
"""

LATENESS_PROFILE_SQL = f"""
SELECT CASE WHEN delay < 0 THEN 'early' WHEN delay <= 30 THEN 'timely' WHEN delay > 30 THEN 'late' ELSE 'no_time' END
           AS lateness,
       count(*) AS record_count, min(delay) AS min_delay, max(delay) AS max_delay, sum(amount) AS total_amount
FROM (SELECT *, date_diff('second', event_time, date_trunc('second', record_ts)) AS delay FROM ({DECODED_SALES_SQL}))
GROUP BY lateness
"""

RESENT_SALES_SQL = f"""
SELECT product_name, count(*) AS resent_records, sum(amount) AS resent_amount
FROM (FROM ({DECODED_SALES_SQL}) QUALIFY row_number() OVER (PARTITION BY payload) > 1)
WHERE product_name IS NOT NULL AND event_time IS NOT NULL GROUP BY product_name
"""
