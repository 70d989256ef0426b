"""History jobs over the raw ``source_snapshots`` table. Any tables they write go to the shared scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.frames import union_all
from martwright.plans.history import backfill, control, loader, mirror, reports, staging
from martwright.plans.history.source import (
    SourceConfig,
    iter_snapshots,
    get_latest_snapshot,
)
from martwright.scratch import new_scratch_path
from martwright.sources.raw import read_raw
from martwright.sources.releases import Release, TableStore

SOURCE = SourceConfig()


def scd2_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each snapshot incrementally and return the SCD2 history. Deleted keys are never reactivated."""
    return _load_history(spark, data_dir, revive=False)


def scd2_load_with_revival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SCD2 history incrementally, opening a new live version when a deleted key reappears."""
    return _load_history(spark, data_dir, revive=True)


def scd2_staged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows staged by each load, i.e. those changed since the previous watermark."""
    return union_all(
        release.read(SOURCE.table(staging.CHANGES))
        for release in _capture_releases(spark, data_dir)
    )


def scd2_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's metrics: source rows, live keys, staged rows and the watermark before and after."""
    return control.read_run_log(_capture_releases(spark, data_dir)[-1]).drop(
        "source_table", "busiest_key_changes"
    )


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same history as the incremental load from all snapshots in a single batch."""
    return with_text_times(
        backfill.replay_history(_read_snapshots(spark, data_dir), SOURCE)
    )


def scd2_rebuild_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from all snapshots, including late-arriving changes that the watermark filters out."""
    return with_text_times(
        backfill.rebuild_history(_read_snapshots(spark, data_dir), SOURCE)
    )


def scd2_open_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's current version (live or tombstone) and its version count."""
    return reports.get_current_state(
        backfill.replay_history(_read_snapshots(spark, data_dir), SOURCE), SOURCE
    )


def scd2_state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 3, 4, 12)
) -> DataFrame:
    """Return the point-in-time state of the source at ``moment``, based on the fully loaded history."""
    return reports.get_state_as_of(
        backfill.replay_history(_read_snapshots(spark, data_dir), SOURCE),
        SOURCE,
        moment,
    )


def scd2_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys in the latest snapshot that do not match the incrementally loaded history."""
    snapshots = _read_snapshots(spark, data_dir)
    return reports.detect_source_drift(
        backfill.replay_history(snapshots, SOURCE),
        get_latest_snapshot(snapshots),
        SOURCE,
    )


def scd2_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new keys, updates and deletions in the history per day."""
    return reports.summarize_daily_activity(
        backfill.replay_history(_read_snapshots(spark, data_dir), SOURCE)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    return backfill.diff_snapshots(_read_snapshots(spark, data_dir), SOURCE)


def source_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots in order and return the current-state mirror of the source."""
    store = TableStore(spark, new_scratch_path(spark, "mirror"))
    mirror.merge_snapshots(store, SOURCE, _read_snapshots(spark, data_dir))
    return mirror.read_mirror(store.current(), SOURCE)


def with_text_times(history: DataFrame) -> DataFrame:
    """Cast the effective timestamps to ``YYYY-MM-DD HH:MM:SS`` strings, since the year 9999 end date overflows pandas."""
    return history.withColumns(
        {name: col(name).cast("string") for name in ("effective_from", "effective_to")}
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "source_snapshots")


def _load_history(spark: SparkSession, data_dir: str, revive: bool) -> DataFrame:
    store = TableStore(spark, new_scratch_path(spark, "history"))
    loader.load_runs(store, SOURCE, _read_snapshots(spark, data_dir), revive)
    return with_text_times(loader.read_history(store.current(), SOURCE))


def _capture_releases(spark: SparkSession, data_dir: str) -> list[Release]:
    """Stage all snapshots in a new store and return its initial release plus the release after each snapshot."""
    store = TableStore(spark, new_scratch_path(spark, "staging"))
    snapshots = _read_snapshots(spark, data_dir)
    staging.create_staging(store, SOURCE, snapshots.schema)
    releases = [store.current()]
    for run_ts, snapshot in iter_snapshots(snapshots):
        staging.capture_changes(store, SOURCE, snapshot, run_ts)
        releases.append(store.current())
    return releases
