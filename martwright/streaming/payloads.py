"""Decode message payloads. These functions work on both streaming and batch DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    schema_of_variant,
    timestamp_seconds,
    try_validate_utf8,
    when,
    xxhash64,
)

from martwright.functions.parsing import parse_lenient_integer

# Parse the product as a variant to preserve its JSON type. A string field would coerce any JSON value to text.
SALE_PAYLOAD_SCHEMA = "product variant, amount double, timestamp bigint"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_EPOCH_SECONDS = 253_402_300_799


def decode_sales(records_df: DataFrame) -> DataFrame:
    """Add ``product_name``, ``amount`` and ``event_time`` from each record's JSON payload.

    Fields that are missing or invalid for their type are null. All three are null if the payload is malformed.
    """
    # from_json ignores trailing content after the first value. To detect it, wrap the payload in an array followed by
    # a sentinel it cannot spoof (its own hash). The payload is well-formed only if the sentinel is the second element.
    sentinel = xxhash64("payload")
    wrapped_json = concat(
        lit("["),
        _decode_utf8(col("payload")),
        lit(',{"timestamp":'),
        sentinel,
        lit("}]"),
    )
    parsed_df = records_df.withColumn(
        "_values",
        from_json(
            wrapped_json, f"array<struct<{SALE_PAYLOAD_SCHEMA}>>", _STRICT_JSON_OPTIONS
        ),
    )
    sale_array = when(
        get("_values", 1)["timestamp"] == sentinel, F.slice("_values", 1, 1)
    )
    # The explode blocks predicate pushdown on the parsed fields, so each payload is parsed only once.
    sales_df = parsed_df.select(
        *records_df.columns, explode_outer(sale_array).alias("_sale")
    )

    product = col("_sale.product")
    amount = col("_sale.amount")
    epoch_seconds = col("_sale.timestamp")
    return sales_df.select(
        *records_df.columns,
        when(schema_of_variant(product) == "STRING", product.cast("string")).alias(
            "product_name"
        ),
        when(F.abs(amount) < float("inf"), amount).alias("amount"),
        when(
            epoch_seconds.between(0, _MAX_EPOCH_SECONDS),
            timestamp_seconds(epoch_seconds),
        ).alias("event_time"),
    )


def may_contain_product(payload: Column, product: str) -> Column:
    """Return a cheap prefilter that avoids parsing most payloads.

    A matching payload must contain either the literal product name or a JSON escape sequence.
    """
    text = payload.cast("string")
    return text.contains(product) | text.contains("\\")


def is_valid_sale() -> Column:
    """Return a predicate that checks a decoded record has both a product name and an event time."""
    return col("product_name").isNotNull() & col("event_time").isNotNull()


def decode_number(payload: Column) -> Column:
    """Parse a text payload as a 32-bit integer, truncating any fractional part after a dot. Return null if invalid."""
    return parse_lenient_integer(_decode_utf8(payload), "int")


def _decode_utf8(payload: Column) -> Column:
    return try_validate_utf8(payload.cast("string"))
