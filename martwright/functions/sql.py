"""DuckDB equivalents of the parsing and rounding rules, used in the reference SQL for the queries."""


def parse_lenient_integer_sql(text: str, data_type: str = "BIGINT") -> str:
    """Return SQL that parses an optionally signed integer, truncating any fractional part."""
    return rf"""CASE WHEN regexp_full_match({text}, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
        THEN try_cast(split_part({text}, '.', 1) AS {data_type}) END"""


def parse_strict_date_sql(text: str) -> str:
    """Return SQL that parses a valid YYYY-M-D date with no surrounding characters."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {text} NOT LIKE '0000%'
        THEN try_cast({text} AS DATE) END"""


def parse_lenient_date_sql(text: str) -> str:
    """Return SQL that parses a date, allowing a missing day or month, or a trailing time."""
    full_date = (
        rf"regexp_extract({text}, '(?s)^\s*([0-9]+-[0-9]+-[0-9]+)([ T].*)?\s*$', 1)"
    )
    month = rf"regexp_extract({text}, '^\s*([0-9]+-[0-9]+)\s*$', 1) || '-1'"
    year = rf"regexp_extract({text}, '^\s*([0-9]+)\s*$', 1) || '-1-1'"
    return f"coalesce({parse_strict_date_sql(full_date)}, {parse_strict_date_sql(month)}, {parse_strict_date_sql(year)})"


def parse_float_sql(text: str) -> str:
    """Return SQL that parses a decimal number as a 32-bit float."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast({text} AS FLOAT) END"""


def parse_localized_float_sql(text: str) -> str:
    """Return SQL that parses a number with a decimal comma and no-break spaces as a 32-bit float."""
    return parse_float_sql(f"translate({text}, ',' || chr(160), '.')")


def epoch_to_utc_date_sql(epoch_seconds: str) -> str:
    """Return SQL that converts Unix epoch seconds to a UTC date."""
    return f"CAST(make_timestamp({epoch_seconds} * 1000000) AS DATE)"


def safe_divide_sql(dividend: str, divisor: str, data_type: str) -> str:
    """Return SQL for the exact quotient of values with up to two decimal places, rounded to four.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    numer, denom = (
        f"CAST(({value}) * 100 AS HUGEINT)"
        for value in (dividend, f"nullif({divisor}, 0)")
    )
    scaled_quotient = f"sign({numer}) * sign({denom}) * ((abs({numer}) * 20000 + abs({denom})) // (2 * abs({denom})))"
    return (
        f"try_cast(CAST({scaled_quotient} AS DECIMAL(30, 0)) * 0.0001 AS {data_type})"
    )
