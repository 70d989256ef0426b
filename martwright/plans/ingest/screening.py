"""Data quality rules for raw tables, checked before loading."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martwright.operators.constraints import has_max_length, count_violations
from martwright.operators.frames import union_all
from martwright.plans.lab.jobs import DATABASE_TEXT_LENGTH
from martwright.plans.retail.dimensions import (
    MAX_NAME_LENGTH,
    MAX_PHONE_LENGTH,
    is_null_or_valid_date,
)

MAX_TRACKED_VALUE_LENGTH = 50


def get_validation_rules() -> dict[str, dict[str, Column]]:
    """Return the validation rules keyed by raw table and rule name. Tables without rules are omitted."""
    return {
        "source_snapshots": {
            "source_id_filled": col("id").isNotNull(),
            "source_time_filled": col("update_dt").isNotNull(),
            "source_val_length": has_max_length("val", MAX_TRACKED_VALUE_LENGTH),
        },
        "lab_results": {
            "lab_value_length": has_max_length("an_value", DATABASE_TEXT_LENGTH)
        },
        "products": {
            "product_name_length": has_max_length("product_name", MAX_NAME_LENGTH)
        },
        "shoppers": {
            "shopper_name_length": has_max_length("customer_name", MAX_NAME_LENGTH),
            "shopper_phone_length": has_max_length("phone_number", MAX_PHONE_LENGTH),
            "shopper_flag_allowed": col("is_current").isin(0, 1),
            "shopper_date_readable": is_null_or_valid_date("registration_date"),
        },
    }


def count_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each rule, scanning each table once."""
    rules = get_validation_rules()
    return union_all(count_violations(df, rules[name]) for name, df in tables.items())
