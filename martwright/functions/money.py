"""Exact money arithmetic.

Amounts are joined and aggregated as 64-bit integer cents, which Spark sums much faster than high-precision
decimals, and are converted to decimals only for output. All rounding is half away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullif, when


def to_hundredths(value: Column) -> Column:
    """Convert a decimal with scale 2 to an integer: a price to cents, or a percentage to basis points."""
    return (value * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a ``decimal(15,2)`` amount."""
    return (cents.cast("decimal(19,0)") * lit(Decimal("0.01"))).cast("decimal(15,2)")


def apply_discount(cents: Column, basis_points: Column) -> Column:
    """Return the discounted amount, rounded to cents."""
    scaled = cents * (10_000 - basis_points)
    rounding_offset = when(scaled < 0, -5_000).otherwise(5_000)
    return call_function("div", scaled + rounding_offset, lit(10_000))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient of two integers as ``decimal(15,4)``, or null if the divisor is zero."""
    return _divide_truncated(dividend, divisor).cast("decimal(15,4)")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two integers as ``decimal(6,4)``.

    The result is null if the denominator is zero or the ratio overflows (a magnitude of 100 or more),
    which can happen when product returns bring the denominator close to zero.
    """
    return _divide_truncated(numerator, denominator).try_cast("decimal(6,4)")


def _divide_truncated(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate to five decimal places. Decimal division followed by the final cast would round twice."""
    scaled_quotient = call_function(
        "div", dividend.cast("decimal(19,0)") * 100_000, nullif(divisor, lit(0))
    )
    return scaled_quotient.cast("decimal(19,0)") * lit(Decimal("0.00001"))
