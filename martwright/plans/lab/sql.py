"""DuckDB reference SQL for the laboratory queries, run against views named after the raw tables."""

from martwright.functions.sql import parse_localized_float_sql, parse_float_sql

_CLEAN_VALUE = """CASE
    WHEN an_value IN ('Положительный', 'Положительно', 'Положит.', 'Пол', '+') THEN 'Положительный'
    WHEN an_value IN ('Отрицательный', 'Отрицательно', 'Отриц.', 'Отр', '-') THEN 'Отрицательный' END"""

NORMAL_RANGES_SQL = f"""
SELECT id, name, is_simple, low AS min_value, high AS max_value,
       (t.min_value IS NOT NULL AND low IS NULL) OR (t.max_value IS NOT NULL AND high IS NULL) AS has_bad_bound
FROM (SELECT *, {parse_localized_float_sql("min_value")} AS low, {parse_localized_float_sql("max_value")} AS high FROM lab_tests) t
"""

SPELLING_USAGE_SQL = f"""
SELECT an_value AS raw_value, {_CLEAN_VALUE} AS clean_value, count(*) AS result_rows
FROM lab_results WHERE sheet = 'hard' AND an_id IN (SELECT id FROM lab_tests WHERE is_simple = 'Y')
GROUP BY an_value
"""

FULL_REPORT_SQL = f"""
SELECT person_id AS patient_id, phone AS patient_phone, people.name AS patient_name,
       an_id AS analysis_id, tests.name AS analysis_name,
       CASE WHEN is_simple = 'Y' THEN {_CLEAN_VALUE}
            WHEN is_simple = 'N' AND measured IS NOT NULL
            THEN if(measured > max_value, 'Повышен', if(measured < min_value, 'Понижен', 'В норме')) END AS conclusion,
       conclusion IN ('В норме', 'Отрицательный') AS is_normal
FROM (SELECT *, {parse_float_sql("an_value")} AS measured FROM lab_results WHERE sheet = 'hard')
JOIN people ON person_id = med_id
JOIN ({NORMAL_RANGES_SQL}) tests ON tests.id = an_id
"""

FINAL_REPORT_SQL = f"""
SELECT * EXCLUDE (is_normal) FROM ({FULL_REPORT_SQL})
WHERE NOT is_normal QUALIFY count(*) OVER (PARTITION BY patient_id) > 1
"""

ABNORMAL_RATES_SQL = f"""
SELECT analysis_id, count(*) AS result_rows, count(*) FILTER (conclusion = 'Повышен') AS high_rows,
       count(*) FILTER (conclusion = 'Понижен') AS low_rows,
       count(*) FILTER (conclusion = 'Положительный') AS positive_rows,
       count(DISTINCT patient_id) FILTER (NOT is_normal) AS abnormal_patients,
       (high_rows + low_rows + positive_rows) / result_rows AS abnormal_rate
FROM ({FULL_REPORT_SQL}) GROUP BY analysis_id
"""

EXPORTED_WORKBOOKS_SQL = f"""
SELECT analysis_id, CAST(ceil(count(*) / 1048575) AS BIGINT) AS workbook_count, count(*) AS data_rows
FROM ({FINAL_REPORT_SQL}) GROUP BY analysis_id
"""

UNCLASSIFIED_RESULTS_SQL = f"""
FROM (
    SELECT workbook, med_id, an_id, an_value, CASE
        WHEN NOT EXISTS (FROM people WHERE person_id = med_id) THEN 'unknown_patient'
        WHEN NOT EXISTS (FROM lab_tests WHERE id = an_id) THEN 'unknown_test'
        WHEN an_value IS NULL THEN 'blank_value'
        WHEN an_id NOT IN (SELECT id FROM lab_tests WHERE is_simple IN ('N', 'Y')) THEN 'unknown_kind'
        WHEN an_id IN (SELECT id FROM lab_tests WHERE is_simple = 'N') AND {parse_float_sql("an_value")} IS NULL
            THEN 'unreadable_number'
        WHEN an_id IN (SELECT id FROM lab_tests WHERE is_simple = 'Y') AND {_CLEAN_VALUE} IS NULL
            THEN 'unmapped_token' END AS reason
    FROM lab_results WHERE sheet = 'hard')
WHERE reason IS NOT NULL
"""

WORKBOOK_QUALITY_SQL = f"""
SELECT *, unclassified_rows / result_rows AS unclassified_rate
FROM (
    SELECT workbook, count(*) AS result_rows,
           (SELECT count(*) FROM ({UNCLASSIFIED_RESULTS_SQL}) u WHERE u.workbook = r.workbook) AS unclassified_rows
    FROM lab_results r WHERE sheet = 'hard' GROUP BY workbook)
"""

DATABASE_RESULTS_SQL = """
SELECT med_id, an_id, an_value FROM lab_results
WHERE sheet = 'hard' AND greatest(length(an_id), length(an_value), 0) <= 50
"""
