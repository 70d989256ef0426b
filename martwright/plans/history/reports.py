"""Reporting queries over a fully loaded SCD2 history table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from martwright.functions.times import seconds, timestamp_ntz_lit
from martwright.operators import scd2
from martwright.operators.joins import skew_aware_join
from martwright.plans.history.source import SourceConfig


def get_current_state(history: DataFrame, source: SourceConfig) -> DataFrame:
    """Return each key's latest version (live or tombstone) and its ``version_count``."""
    latest_version = max_by(
        struct(*source.tracked, "effective_from", "deleted_flg"), "effective_from"
    )
    aggregated_df = history.groupBy(*source.keys).agg(
        latest_version.alias("last"), count("*").alias("version_count")
    )
    return aggregated_df.select(*source.keys, "last.*", "version_count")


def get_state_as_of(
    history: DataFrame, source: SourceConfig, as_of_ts: datetime
) -> DataFrame:
    """Return the rows that were live at ``as_of_ts``, with their ``effective_from``."""
    is_effective = timestamp_ntz_lit(as_of_ts.replace(microsecond=0)).between(
        col("effective_from"), col("effective_to")
    )
    return history.filter(is_effective & scd2.is_live()).select(
        *source.keys, *source.tracked, "effective_from"
    )


def detect_source_drift(
    history: DataFrame, snapshot: DataFrame, source: SourceConfig
) -> DataFrame:
    """Return snapshot keys that differ from the history, labeled ``never_loaded``, ``still_deleted`` or ``stale_value``."""
    history_cols = [f"history_{name}" for name in source.tracked]
    current_versions_df = history.filter(scd2.is_open()).select(
        *source.keys,
        "deleted_flg",
        *(col(name).alias(alias) for name, alias in zip(source.tracked, history_cols)),
    )
    source_df = snapshot.filter(source.has_key()).select(*source.keys, *source.tracked)
    drift_type = (
        when(col("deleted_flg").isNull(), "never_loaded")
        .when(~scd2.is_live(), "still_deleted")
        .when(~col("is_confirmed"), "stale_value")
    )
    return (
        skew_aware_join(source_df, current_versions_df, source.keys, "left")
        .groupBy(*current_versions_df.columns)
        .agg(
            bool_or(struct(*source.tracked) == struct(*history_cols)).alias(
                "is_confirmed"
            )
        )
        .select(*source.keys, drift_type.alias("problem"), *history_cols)
        .filter(col("problem").isNotNull())
    )


def summarize_daily_activity(history: DataFrame) -> DataFrame:
    """Count new keys, value changes and deletions per day.

    Every version except a key's first starts when the previous one ends, so counting start and end
    events avoids grouping by key.
    """
    start_event = struct(
        col("effective_from").alias("at"), col("deleted_flg").alias("event")
    )
    end_event = struct(
        (col("effective_to") + seconds(1)).alias("at"), lit("ended").alias("event")
    )
    events_df = history.select(
        inline(
            when(scd2.is_open(), array(start_event)).otherwise(
                array(start_event, end_event)
            )
        )
    )
    live_count, deleted_count, ended_count = (
        count_if(col("event") == event) for event in (scd2.LIVE, scd2.DELETED, "ended")
    )
    return events_df.groupBy(col("at").cast("date").alias("activity_date")).agg(
        (live_count + deleted_count - ended_count).alias("new_keys"),
        (ended_count - deleted_count).alias("changes"),
        deleted_count.alias("deletions"),
    )
