"""DuckDB reference SQL for the people queries, run against the ``people`` view."""

from martwright.functions.sql import parse_lenient_date_sql, parse_lenient_integer_sql

TYPED_PEOPLE_SQL = f"""
SELECT * REPLACE (
    {parse_lenient_integer_sql("salary")} AS salary,
    {parse_lenient_date_sql("registration_date")} AS registration_date,
    {parse_lenient_date_sql("birthdate")} AS birthdate)
FROM people
"""

_CONTACTS = f"SELECT name, salary, phone, country FROM ({TYPED_PEOPLE_SQL})"

HIGH_EARNERS_SQL = f"{_CONTACTS} WHERE salary > 10000"
REGISTERED_AFTER_SQL = f"{_CONTACTS} WHERE registration_date > DATE '2024-06-01'"
COUNTRY_LOW_EARNERS_SQL = f"{_CONTACTS} WHERE country = 'Korea' AND salary < 5000"
COUNTRY_PHONE_PREFIX_SQL = f"{_CONTACTS} WHERE country = 'Korea' AND phone LIKE '001%'"
COUNTRY_CODE_PREFIX_SQL = f"{_CONTACTS} WHERE country_code LIKE 'H%'"

COUNTRY_EXTRACT_SQL = f"""
SELECT salary, job, company, name AS first_name, email, registration_date AS reg_date
FROM ({TYPED_PEOPLE_SQL}) WHERE country = 'Korea' AND salary IS NOT NULL
"""

AVG_SALARY_BY_COUNTRY_SQL = f"SELECT avg(salary) AS avg_salary, country FROM ({TYPED_PEOPLE_SQL}) GROUP BY country"

BIRTHDATE_RANGE_BY_JOB_SQL = f"""
SELECT min(birthdate) AS min_birthdate, max(birthdate) AS max_birthdate, job FROM ({TYPED_PEOPLE_SQL}) GROUP BY job
"""

HEADCOUNT_BY_COMPANY_SQL = (
    "SELECT count(*) AS count_empl, company FROM people GROUP BY company"
)

REGION_AVG_SALARY_SQL = f"""
SELECT country, avg_salary AS avg_asia_salary FROM ({AVG_SALARY_BY_COUNTRY_SQL})
WHERE country IN ('Kazakhstan', 'Korea', 'Bhutan', 'Kyrgyz Republic')
"""

COUNTRY_COUNTS_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY country DESC NULLS LAST) AS sort_position, country, count(*) AS total_rows
FROM people GROUP BY country ORDER BY sort_position
"""

SALARY_EXTREMES_SQL = f"SELECT max(salary) AS max_salary, min(salary) AS min_salary FROM ({TYPED_PEOPLE_SQL})"

DISTINCT_VALUES_SQL = f"""
SELECT 'salary_raw' AS field_name, salary AS field_value FROM people
UNION SELECT 'salary', CAST(salary AS VARCHAR) FROM ({TYPED_PEOPLE_SQL})
UNION SELECT 'registration_date', CAST(registration_date AS VARCHAR) FROM ({TYPED_PEOPLE_SQL})
"""

UNPARSEABLE_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, {name} AS field_value, count(*) AS row_count
    FROM people WHERE {name} IS NOT NULL AND {parse_sql(name)} IS NULL GROUP BY {name}
    """
    for name, parse_sql in [
        ("salary", parse_lenient_integer_sql),
        ("registration_date", parse_lenient_date_sql),
        ("birthdate", parse_lenient_date_sql),
    ]
)
