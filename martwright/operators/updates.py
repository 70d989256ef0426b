"""``UPDATE`` and ``MERGE`` equivalents for immutable tables. Each returns the full updated table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from martwright.operators.joins import skew_aware_join


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    flag_col: str | None = None,
) -> DataFrame:
    """Apply ``assignments`` where ``condition`` is true. All expressions are evaluated against the old values.

    ``flag_col`` names an optional boolean column that marks the updated rows.
    """
    updates = {
        name: when(condition, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    if flag_col is not None:
        updates[flag_col] = condition.eqNullSafe(True)
    return df.withColumns(updates)


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    assignments: Mapping[str, Column],
    flag_col: str | None = None,
) -> DataFrame:
    """Apply ``update_where`` to rows with a match in ``source_df``. Expressions may reference source columns.

    ``source_df`` must have one row per key and share no non-key column names with ``target_df``.
    """
    flagged_source_df = source_df.withColumn("_matched", lit(True))
    joined_df = skew_aware_join(target_df, flagged_source_df, keys, "left")
    updated_df = update_where(
        joined_df, col("_matched") & condition, assignments, flag_col
    )
    extra_cols = [] if flag_col is None or flag_col in target_df.columns else [flag_col]
    return updated_df.select(*target_df.columns, *extra_cols)


def merge_running_totals(
    totals_df: DataFrame, increments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add increments to the running totals by summing every non-key column per key."""
    sums = [
        F.sum(f.name).cast(f.dataType).alias(f.name)
        for f in totals_df.schema
        if f.name not in keys
    ]
    return totals_df.unionByName(increments_df).groupBy(*keys).agg(*sums)
