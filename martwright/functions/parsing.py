"""Parse numbers and dates from string columns.

Each parser accepts one documented format and returns null for anything else, regardless of ANSI mode.
Use ``is_unparseable`` to distinguish a parse failure from a null input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate, when

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_STRICT_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9]{{1,2}}-[0-9]{{1,2}}\z"
_LENIENT_DATE_PATTERN = (
    rf"(?s)\A\s*{_YEAR_PATTERN}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?\s*\z"
)
_LENIENT_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"
_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

DECIMAL_NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_lenient_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, trimming whitespace and truncating any fraction: ``' +7.9 '`` becomes 7."""
    return regexp_extract(text, _LENIENT_INTEGER_PATTERN, 1).try_cast(data_type)


def parse_lenient_date(text: Column) -> Column:
    """Parse a ``YYYY-M-D`` date, ignoring outer whitespace and a trailing time. A missing day or month defaults to 1."""
    return when(text.rlike(_LENIENT_DATE_PATTERN), text.try_cast("date"))


def parse_strict_date(text: Column) -> Column:
    """Parse a ``YYYY-M-D`` date with no surrounding characters. Leading zeros are optional."""
    return when(text.rlike(_STRICT_DATE_PATTERN), text.try_cast("date"))


def parse_float(text: Column) -> Column:
    """Parse a dot-decimal number to the nearest 32-bit float. An exponent and surrounding spaces are allowed."""
    return when(
        text.rlike(rf"\A *{DECIMAL_NUMBER_PATTERN} *\z"), text.try_cast("float")
    )


def parse_localized_float(text: Column) -> Column:
    """Like ``parse_float``, for numbers with a decimal comma and no-break spaces as thousands separators."""
    return parse_float(translate(text, "," + _NO_BREAK_SPACE, "."))


def is_unparseable(text: Column, parsed: Column) -> Column:
    """Return true where a non-null input failed to parse."""
    return text.isNotNull() & parsed.isNull()
