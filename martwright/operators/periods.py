"""Audits and as-of lookups for rows valid from ``effective_from`` to ``effective_to``, both dates inclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lag,
)

from martwright.operators.joins import skew_aware_join
from martwright.operators.latest import get_max_per_key


def audit_periods(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each key's versions, overlaps, gaps and inverted periods (those that end before they start).

    Versions are ordered by start, then end, and each is compared with the previous one. Versions with
    the same start are aggregated first, so the window holds at most one row per key and calendar day.
    """
    start = col("effective_from")
    end = col("effective_to")
    last_end = col("last_end")

    def has_overlap(earlier_end: Column) -> Column:
        return start <= earlier_end

    def has_gap(earlier_end: Column) -> Column:
        return datediff(start, earlier_end) > 1

    counts_by_start_df = versions_df.groupBy(*keys, "effective_from").agg(
        count("*").alias("version_count"),
        count_if(has_overlap(end)).alias("overlap_count"),
        count_if(has_gap(end)).alias("gap_count"),
        count_if(end < start).alias("inverted_count"),
        F.max(end).alias("last_end"),
    )
    # The counts above assume each version is followed by another with the same start. The last one
    # is not, so replace its contribution with a comparison against the previous start's latest end.
    previous_end = lag(last_end).over(Window.partitionBy(*keys).orderBy(start))
    adjusted_df = counts_by_start_df.withColumns(
        {
            name: col(name)
            - predicate(last_end).cast("int")
            + predicate(previous_end).eqNullSafe(True).cast("int")
            for name, predicate in (
                ("overlap_count", has_overlap),
                ("gap_count", has_gap),
            )
        }
    )
    count_cols = ("version_count", "overlap_count", "gap_count", "inverted_count")
    return adjusted_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def get_versions_as_of(
    versions_df: DataFrame,
    key_dates_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    precedence: Sequence[str],
) -> DataFrame:
    """Return the version valid for each key and date in ``key_dates_df``, with at most one row per pair.

    If versions overlap, the one with the highest ``precedence`` values is selected. The result has the
    keys, ``date_col`` and the ``precedence`` columns. Versions are deduplicated per period and joined to
    one array of distinct dates per key, which is bounded by the calendar, instead of to every fact row.
    """
    period_cols = ("effective_from", "effective_to")
    deduplicated_df = get_max_per_key(
        versions_df,
        [*keys, *period_cols],
        [name for name in precedence if name not in period_cols],
    )
    dates_by_key_df = key_dates_df.groupBy(*keys).agg(
        collect_set(date_col).alias("_days")
    )
    dates_in_period = F.filter(
        "_days", lambda date: date.between(col("effective_from"), col("effective_to"))
    )
    candidates_df = skew_aware_join(
        deduplicated_df, dates_by_key_df, keys, profile=versions_df
    ).withColumn(date_col, explode(dates_in_period))
    return get_max_per_key(candidates_df, [*keys, date_col], precedence)
