"""Process all retained snapshots in one batch, with a fixed number of passes regardless of snapshot count.

Rows are aggregated per key and snapshot before any window is applied, so each window partition
holds at most one row per load.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from martwright.operators import scd2
from martwright.operators.joins import skew_aware_join
from martwright.operators.latest import get_max_per_key
from martwright.plans.history.source import SourceConfig, build_run_calendar
from martwright.scratch import materialize


def replay_history(snapshots_df: DataFrame, source: SourceConfig) -> DataFrame:
    """Build the same history as loading the snapshots incrementally, with deleted keys staying deleted."""
    snapshots_df = source.in_whole_seconds(snapshots_df)
    keyed_df = snapshots_df.filter(source.has_key())
    is_staged = (col(source.changed_at) > col("mark_before")).alias("is_staged")
    flagged_df = skew_aware_join(
        keyed_df, build_run_calendar(snapshots_df, source), ["run_ts"]
    ).select(*keyed_df.columns, "next_run", is_staged)

    staged_df = skew_aware_join(
        flagged_df.filter("is_staged"),
        _find_first_deletions(flagged_df, source),
        source.keys,
        "left",
        profile=keyed_df,
    )
    applied_df = staged_df.filter(
        col("deleted_at").isNull() | (col("run_ts") < col("deleted_at"))
    )
    # deleted_at is constant per key, so adding it to the key passes it through without changing the grouping.
    grouping_keys = [*source.keys, "deleted_at"]
    return _with_tombstones(
        scd2.build_versions(
            source.live_states(applied_df, "deleted_at"), grouping_keys, source.tracked
        )
    )


def rebuild_history(snapshots_df: DataFrame, source: SourceConfig) -> DataFrame:
    """Rebuild the history from all snapshots, including backdated changes that a watermark would miss.

    If snapshots conflict for the same change timestamp, the later snapshot takes precedence. Only keys
    missing from the latest snapshot get a tombstone, effective from the first load after they were last seen.
    """
    snapshots_df = source.in_whole_seconds(snapshots_df)
    keyed_df = snapshots_df.filter(source.has_key())
    last_seen_df = keyed_df.groupBy(*source.keys).agg(F.max("run_ts").alias("run_ts"))
    deleted_keys_df = skew_aware_join(
        last_seen_df,
        build_run_calendar(snapshots_df, source).filter(col("next_run").isNotNull()),
        ["run_ts"],
    )
    deletions_df = materialize(
        deleted_keys_df.select(*source.keys, col("next_run").alias("deleted_at")),
        "deletions",
    )

    timestamped_df = keyed_df.filter(col(source.changed_at).isNotNull())
    versions_df = scd2.build_versions(
        source.live_states(timestamped_df, "run_ts"),
        source.keys,
        source.tracked,
        ["run_ts"],
    )
    return _with_tombstones(
        skew_aware_join(
            versions_df, deletions_df, source.keys, "left", profile=timestamped_df
        )
    )


def diff_snapshots(snapshots_df: DataFrame, source: SourceConfig) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots, with old and new values.

    Each snapshot is deduplicated to the most recently changed row per key.
    """
    keyed_df = snapshots_df.filter(source.has_key())
    deduplicated_df = get_max_per_key(
        keyed_df, [*source.keys, "run_ts"], [source.changed_at, *source.tracked]
    )
    run_window = _key_window_by_run(source)
    state = struct(*source.tracked)
    compared_df = skew_aware_join(
        deduplicated_df, build_run_calendar(snapshots_df, source), ["run_ts"]
    ).withColumns(
        {
            "before": when(
                lag("run_ts").over(run_window) == col("previous_run"),
                lag(state).over(run_window),
            ),
            "misses_next_run": _is_absent_from_next_run(source),
        }
    )
    previous_state = col("before")
    null_state = lit(None).cast(compared_df.schema["before"].dataType)
    upsert_event = struct("run_ts", previous_state.alias("old"), state.alias("new"))
    delete_event = struct(
        col("next_run").alias("run_ts"), state.alias("old"), null_state.alias("new")
    )
    change_events = array(
        when(
            col("previous_run").isNotNull() & ~previous_state.eqNullSafe(state),
            upsert_event,
        ),
        when(col("misses_next_run"), delete_event),
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return compared_df.select(
        *source.keys, inline(array_compact(change_events))
    ).select(
        "run_ts",
        *source.keys,
        change_type.alias("change_type"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in source.tracked
        ),
    )


def _key_window_by_run(source: SourceConfig) -> WindowSpec:
    return Window.partitionBy(*source.keys).orderBy("run_ts")


def _is_absent_from_next_run(source: SourceConfig) -> Column:
    """Return whether a next load exists and the key is missing from it. Expects one row per key and load."""
    return ~lead("run_ts").over(_key_window_by_run(source)).eqNullSafe(col("next_run"))


def _find_first_deletions(df: DataFrame, source: SourceConfig) -> DataFrame:
    """Return each key's ``deleted_at``: the first load it was missing from after entering the history."""
    is_loaded = bool_or("is_staged").over(_key_window_by_run(source))
    deletions_df = (
        df.groupBy(*source.keys, "run_ts", "next_run")
        .agg(bool_or("is_staged").alias("is_staged"))
        .withColumn("disappears", is_loaded & _is_absent_from_next_run(source))
        .filter("disappears")
    )
    return materialize(
        deletions_df.groupBy(*source.keys).agg(F.min("next_run").alias("deleted_at")),
        "deletions",
    )


def _with_tombstones(versions_df: DataFrame) -> DataFrame:
    return scd2.add_tombstones(versions_df, col("deleted_at")).drop("deleted_at")
