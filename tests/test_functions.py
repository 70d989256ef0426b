"""Boundary-value tests for the parsing, money and time expressions."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from martwright.functions import money, parsing, times
from tests.support import collect_sorted_rows, override_spark_conf


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def parse(request, spark, table):
    """Yield a helper that maps each input string to its parsed value, with ANSI mode on and off."""

    def apply_parser(parser, inputs):
        return dict(
            table(zip(inputs), "text string")
            .select("text", parser(col("text")))
            .collect()
        )

    with override_spark_conf(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply_parser


def reference_round(value: Fraction, places: int) -> Decimal:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(-units if value < 0 else units).scaleb(-places)


def test_parse_lenient_integer(parse):
    expected = {
        " +007 ": 7,
        "4999.99": 4999,
        "-0.9": 0,
        "-12.": -12,
        "9223372036854775807": 2**63 - 1,
    }
    expected |= dict.fromkeys(
        [None, "", ".5", "1e4", "7,300", "1 2", "1.2.3", "9223372036854775808"]
    )
    assert parse(parsing.parse_lenient_integer, expected) == expected


def test_parse_lenient_date(parse):
    valid_inputs = [
        "2024-1-1",
        " 2024-01-01 ",
        "2024-01-01T23:59",
        "2024-1-1 9:30",
        "2024-1",
        "2024",
    ]
    expected = dict.fromkeys(valid_inputs, date(2024, 1, 1))
    expected |= dict.fromkeys(
        [None, "", "01.01.2024", "2023-02-29", "+2024-01-01", "20240101", "0000-01-01"]
    )
    assert parse(parsing.parse_lenient_date, expected) == expected


def test_parse_strict_date(parse):
    expected = {"2024-2-29": date(2024, 2, 29), "9999-12-31": date.max}
    expected |= dict.fromkeys(
        [
            None,
            "2024-01",
            " 2024-01-01",
            "2024-01-01\n",
            "2024-01-01 10:00",
            "2024-13-01",
        ]
    )
    assert parse(parsing.parse_strict_date, expected) == expected


def test_parse_float(parse):
    expected = {
        " 5.5 ": 5.5,
        "-.25": -0.25,
        "+2.": 2.0,
        "5.120E+02": 512.0,
        "5.5000000001": 5.5,
    }
    expected |= dict.fromkeys(
        [None, "", "5,5", "<0.1", "NaN", "Infinity", "1f", "0x1p3", "e3"]
    )
    assert parse(parsing.parse_float, expected) == expected


def test_parse_localized_float(parse):
    expected = {
        "1\N{NO-BREAK SPACE}250,5": 1250.5,
        "2.5": 2.5,
        "1 250,5": None,
        "1,250,5": None,
    }
    assert parse(parsing.parse_localized_float, expected) == expected


def test_apply_discount_rounds_half_away_from_zero(table):
    rng = random.Random(1)
    pairs = [
        (1005, 1000),
        (-1005, 1000),
        (1, 5000),
        (-1, 5000),
        (999, 10_000),
        (999, -500),
    ]
    pairs += [
        (rng.randint(-(10**12), 10**12), rng.randint(0, 10_000)) for _ in range(300)
    ]
    amounts_df = table(pairs, "cents bigint, points bigint")
    for cents, basis_points, net_cents in amounts_df.select(
        "*", money.apply_discount(col("cents"), col("points"))
    ).collect():
        assert net_cents == reference_round(
            Fraction(cents * (10_000 - basis_points), 10_000), 0
        )


def test_safe_divide_avoids_double_rounding(table):
    just_below_half = (5 * 10**13 - 1, 10**18)
    pairs = [
        (1, 20_000),
        (-1, 20_000),
        (1, -20_000),
        (2, 3),
        (10**15, 10**5 + 1),
        just_below_half,
    ]
    quotients_df = table(pairs, "a bigint, b bigint").select(
        "*", money.safe_divide(col("a"), col("b"))
    )
    for numerator, denominator, result in quotients_df.collect():
        assert result == reference_round(Fraction(numerator, denominator), 4)


def test_safe_ratio_returns_null_on_zero_denominator_or_overflow(table):
    pairs_df = table([(1, 0), (99, 1), (100, 1)], "part bigint, whole bigint")
    ratios_df = pairs_df.select("part", money.safe_ratio(col("part"), col("whole")))
    assert collect_sorted_rows(ratios_df) == [(1, None), (99, 99), (100, None)]


@pytest.mark.parametrize(
    "moment",
    [datetime(2024, 3, 10, 2, 30, 1, 999_999), datetime(1899, 12, 31, 23, 59, 59, 5)],
)
def test_ntz_timestamps_ignore_session_timezone(spark, moment):
    ts_col = times.timestamp_ntz_lit(moment)
    assert collect_sorted_rows(
        spark.range(1).select(
            ts_col.alias("a"),
            times.truncate_to_seconds(ts_col),
            times.ntz_to_utc_instant(ts_col),
        )
    ) == [(moment, moment.replace(microsecond=0), moment)]


def test_timestamp_ntz_lit_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_ntz_lit(datetime(2024, 1, 1, tzinfo=UTC))


def test_epoch_to_utc_date_rolls_over_at_utc_midnight(table):
    dates_df = table(zip([-1, 0, 86_399, 86_400]), "epoch bigint").select(
        times.epoch_to_utc_date(col("epoch"))
    )
    assert collect_sorted_rows(dates_df) == list(
        zip([date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), date(1970, 1, 2)])
    )
