"""Build SCD Type 2 history from changes and deletions.

A history table has the key and value columns of its source, plus ``effective_from``, ``effective_to``
and ``deleted_flg``. Timestamps have second precision and both bounds are inclusive, so a version ends
one second before the next begins. A key's latest version ends at ``OPEN_END``. A deleted key ends
with a tombstone: a version flagged ``Y`` that carries the last known values.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from martwright.functions.times import seconds, timestamp_ntz_lit, truncate_to_seconds
from martwright.operators.constraints import all_not_null
from martwright.operators.joins import skew_aware_join
from martwright.operators.latest import get_max_per_key

OPEN_END = datetime(9999, 12, 31, 23, 59, 59)
LIVE, DELETED = "N", "Y"
VERSION_COLUMNS = ("effective_from", "effective_to", "deleted_flg")


def is_open() -> Column:
    """Return a predicate matching the latest version of each key."""
    return col("effective_to") == timestamp_ntz_lit(OPEN_END)


def is_live() -> Column:
    """Return a predicate matching versions that are not tombstones."""
    return col("deleted_flg") == LIVE


def build_versions(
    states_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Build SCD2 versions from state records, dropping consecutive duplicates.

    A state record has the keys, the value columns, ``effective_from`` and ``deleted_flg``. Records with
    the same key and second are deduplicated by highest ``precedence``, then by highest values.

    To avoid skew, no window partition holds all rows of a hot key. Rows are first sequenced within
    each day, then only the rows at day boundaries are sequenced across days.
    """
    effective_date = col("effective_from").cast("date")
    state = struct(*value_cols, "deleted_flg")

    def drop_consecutive_duplicates(
        df: DataFrame, window: WindowSpec, can_drop: Column
    ) -> DataFrame:
        is_duplicate = can_drop & state.eqNullSafe(lag(state).over(window))
        return df.withColumn("_repeats", is_duplicate).filter(~col("_repeats"))

    deduplicated_df = get_max_per_key(
        states_df, [*keys, "effective_from"], [*precedence, *value_cols, "deleted_flg"]
    )
    daily_window = Window.partitionBy(*keys, "_day").orderBy("effective_from")
    daily_df = drop_consecutive_duplicates(
        deduplicated_df.withColumn("_day", effective_date), daily_window, lit(True)
    ).withColumns(
        {
            "_place": row_number().over(daily_window),
            "_next": lead("effective_from").over(daily_window),
        }
    )

    # A day's first row is dropped if it duplicates the previous state, so the second is also a boundary row.
    is_interior_row = (col("_place") > 2) & col("_next").isNotNull()
    cross_day_window = Window.partitionBy(*keys, "_inside").orderBy("effective_from")
    versions_df = drop_consecutive_duplicates(
        daily_df.withColumn("_inside", when(is_interior_row, effective_date)),
        cross_day_window,
        col("_place") == 1,
    )

    next_start = coalesce("_next", lead("effective_from").over(cross_day_window))
    end = coalesce(next_start - seconds(1), timestamp_ntz_lit(OPEN_END))
    return versions_df.withColumn("effective_to", end).select(
        *keys, *value_cols, *VERSION_COLUMNS
    )


def add_tombstones(versions_df: DataFrame, deleted_at: Column) -> DataFrame:
    """Close each open, live version where ``deleted_at`` is not null, and append a tombstone.

    A version that starts at or after its deletion time stays valid for one second, so no period is inverted.
    """

    def build_period(*columns: Column) -> Column:
        return struct(
            *(column.alias(name) for column, name in zip(columns, VERSION_COLUMNS))
        )

    start, end, deleted_flag = (col(name) for name in VERSION_COLUMNS)
    tombstone_start = greatest(truncate_to_seconds(deleted_at), start + seconds(1))
    periods = when(
        is_open() & is_live() & deleted_at.isNotNull(),
        array(
            build_period(start, tombstone_start - seconds(1), deleted_flag),
            build_period(tombstone_start, end, lit(DELETED)),
        ),
    ).otherwise(array(build_period(start, end, deleted_flag)))
    return versions_df.select(
        *(name for name in versions_df.columns if name not in VERSION_COLUMNS),
        inline(periods),
    )


def find_invalid_history_keys(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose history has gaps, overlaps, invalid versions or not exactly one open version.

    Each start counts as +1 and each end as -1, so the boundaries of adjacent versions cancel out. A valid
    history leaves exactly two unmatched boundaries (``loose_ends``): the first start and the open end.
    This avoids sorting each key's versions.
    """
    start, end, deleted_flag = (col(name) for name in VERSION_COLUMNS)
    is_valid = ((start <= end) & deleted_flag.isin(LIVE, DELETED)).eqNullSafe(True)
    delta = col("_step")
    is_start = delta == 1
    return (
        history_df.withColumn("_step", explode(lit([1, -1])))
        .groupBy(*keys, when(is_start, start - seconds(1)).otherwise(end))
        .agg(
            F.sum(delta).alias("balance"),
            count_if(is_start & is_open()).alias("open_versions"),
            count_if(is_start & ~is_valid).alias("invalid_versions"),
        )
        .groupBy(*keys)
        .agg(
            F.sum(F.abs("balance")).alias("loose_ends"),
            F.sum("open_versions").alias("open_versions"),
            F.sum("invalid_versions").alias("invalid_versions"),
        )
        .filter("loose_ends != 2 OR open_versions != 1 OR invalid_versions > 0")
    )


def merge_changes(
    open_versions_df: DataFrame,
    changes_df: DataFrame,
    live_keys_df: DataFrame,
    keys: Sequence[str],
    run_ts: datetime,
    *,
    revive: bool = False,
    busy_keys: bool = True,
) -> DataFrame:
    """Return the versions that replace ``open_versions_df`` after one load. Closed versions are not needed.

    ``changes_df`` holds live state records in the ``build_versions`` input format, each later than its
    key's open live version. ``live_keys_df`` has one row per source key, with a ``changed_rows`` count.
    Unchanged keys skip the window functions. A deleted key stays deleted unless ``revive`` is set, in
    which case its first change after the deletion opens a live version.

    Set ``busy_keys`` to False if there are no hot keys, so versions are built with a single shuffle by key.
    """
    value_cols = [
        name
        for name in open_versions_df.columns
        if name not in (*keys, *VERSION_COLUMNS)
    ]
    has_changes = col("changed_rows") > 0
    # Both joins below use the same input rows and columns, so Spark reuses the shuffle.
    current_states_df = open_versions_df.drop("effective_to").filter(all_not_null(keys))

    unchanged_df = current_states_df.join(live_keys_df, list(keys), "left").filter(
        ~has_changes.eqNullSafe(True)
    )
    deleted_at = when(has_changes.isNull(), timestamp_ntz_lit(run_ts))
    carried_forward_df = add_tombstones(
        unchanged_df.withColumn("effective_to", timestamp_ntz_lit(OPEN_END)), deleted_at
    )

    deletions_df = open_versions_df.filter(~is_live()).select(
        *keys, col("effective_from").alias("_deleted_at")
    )
    should_apply = col("_deleted_at").isNull()
    if revive:
        should_apply |= col("effective_from") > col("_deleted_at")
    accepted_changes_df = (
        skew_aware_join(changes_df, deletions_df, keys, "left")
        .filter(should_apply)
        .drop("_deleted_at")
    )
    states_df = current_states_df.join(
        live_keys_df.filter(has_changes), list(keys), "left_semi"
    ).unionByName(accepted_changes_df)
    new_versions_df = build_versions(
        states_df if busy_keys else states_df.repartition(*keys), keys, value_cols
    )
    return carried_forward_df.select(*open_versions_df.columns).unionByName(
        new_versions_df
    )
