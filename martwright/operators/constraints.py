"""Constraint checks and violation reports, since Parquet tables do not enforce constraints.

A rule is a boolean column. As with a SQL ``CHECK``, only false is a violation; null passes.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length

from martwright.operators.joins import skew_aware_join
from martwright.scratch import materialize


class ConstraintError(ValueError):
    """Raised when rows violate a rule that must hold before they are loaded."""


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a rule requiring all of the columns to be non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def has_max_length(column: str, max_length: int) -> Column:
    """Return a rule limiting a string column to ``max_length`` code points."""
    return length(column) <= max_length


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return ``rule_name``, ``checked_rows`` and ``violations`` for each rule, computed in a single pass."""
    violation_counts = [count_if(~rule).alias(name) for name, rule in rules.items()]
    return (
        df.agg(count("*").alias("checked_rows"), *violation_counts)
        .unpivot("checked_rows", list(rules), "rule_name", "violations")
        .select("rule_name", "checked_rows", "violations")
    )


def enforce_constraints(df: DataFrame, rules: Mapping[str, Column]) -> None:
    """Raise ``ConstraintError`` listing each violated rule, unless all rows pass."""
    violated_rules = count_violations(df, rules).filter(col("violations") > 0).collect()
    if violated_rules:
        raise ConstraintError(
            "; ".join(
                f"{rule.violations} rows break {rule.rule_name}"
                for rule in violated_rules
            )
        )


def split_by_rule(df: DataFrame, rule: Column) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows. Every row appears in exactly one of the two."""
    is_violation = rule.eqNullSafe(False)
    return df.filter(~is_violation), df.filter(is_violation)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Nulls compare as equal."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def describe_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and ``distinct_rows`` for each duplicate key that contains no nulls.

    ``distinct_rows`` is 1 for exact duplicates. Only the key columns are shuffled for the full dataset;
    whole rows are compared only for duplicate keys.
    """
    duplicate_keys = materialize(
        find_duplicate_keys(df, keys).select(*keys), "repeated-keys"
    )
    return (
        skew_aware_join(df, duplicate_keys, keys, "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
    )
