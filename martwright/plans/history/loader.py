"""Incremental SCD Type 2 load that merges one snapshot at a time into a stored history.

Open and closed versions are stored in separate partitions. Each load overwrites the open versions and
appends the newly closed ones, so its cost scales with the size of the source, not of the history.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from martwright.functions.times import timestamp_ntz_lit
from martwright.operators import scd2
from martwright.operators.constraints import ConstraintError, enforce_constraints
from martwright.plans.history import control, staging
from martwright.plans.history.source import SourceConfig, iter_snapshots
from martwright.sources.releases import Draft, Release, TableStore

logger = logging.getLogger(__name__)

HISTORY_TABLE = "history"
_OPEN_PART = "open"
# A key with more changes than this in one run is treated as a hot key and spread across several tasks.
_BUSY_KEY_CHANGES = 10_000


def create_history(store: TableStore, source: SourceConfig, schema: StructType) -> None:
    """Create the history table, staging tables and control row for a source with ``schema`` if they do not exist."""
    staging.create_staging(store, source, schema)
    store.declare(source.table(HISTORY_TABLE), _build_history_schema(source, schema))


def import_history(
    store: TableStore, source: SourceConfig, history: DataFrame, mark: datetime
) -> None:
    """Import a history and its watermark from another system, so incremental loads resume from that point.

    A history with gaps, overlaps or multiple open versions per key is rejected. Use
    ``scd2.find_invalid_history_keys`` to list the affected keys.
    """
    if source.table(HISTORY_TABLE) in store.current():
        raise ValueError(f"{store.root} already has a history of '{source.name}'")
    versions_df = history.to(_build_history_schema(source, history.schema))
    is_within_watermark = ~scd2.is_live() | (
        col("effective_from") <= timestamp_ntz_lit(mark)
    )
    enforce_constraints(
        versions_df,
        {"key_filled": source.has_key(), "change_not_after_mark": is_within_watermark},
    )
    if invalid_key_count := scd2.find_invalid_history_keys(
        versions_df, source.keys
    ).count():
        raise ConstraintError(
            f"The versions of {invalid_key_count} keys do not form a chain"
        )
    with store.draft() as draft:
        control.register_source(draft, source, mark)
        _write_versions(draft, source, versions_df)


def load_run(
    store: TableStore,
    source: SourceConfig,
    snapshot: DataFrame,
    run_ts: datetime,
    revive: bool = False,
) -> bool:
    """Merge the snapshot taken at ``run_ts`` into the history.

    Changes are effective from the source's change timestamp, and deletions from ``run_ts``. The history,
    watermark, staging tables and run log are published atomically as one release, so a failed run is
    safe to retry. Return False without changing anything if the run has already been loaded.
    """
    create_history(store, source, snapshot.schema)
    if control.is_run_loaded(store.current(), source, run_ts):
        logger.info("'%s' already has the run of %s", source.name, run_ts)
        return False
    with store.draft() as draft:
        run = staging.stage_snapshot(
            draft, source, source.in_whole_seconds(snapshot), run_ts
        )
        versions_df = scd2.merge_changes(
            read_open_versions(draft, source),
            source.live_states(draft.read(source.table(staging.CHANGES))),
            draft.read(source.table(staging.LIVE_KEYS)),
            source.keys,
            run_ts,
            revive=revive,
            busy_keys=run.busiest_key_changes > _BUSY_KEY_CHANGES,
        )
        _write_versions(draft, source, versions_df)
    logger.info(
        "Loaded '%s' as of %s: %d of %d rows staged",
        source.name,
        run_ts,
        run.staged_rows,
        run.source_rows,
    )
    return True


def load_runs(
    store: TableStore,
    source: SourceConfig,
    snapshots_df: DataFrame,
    revive: bool = False,
) -> None:
    """Load all pending snapshots in chronological order."""
    create_history(store, source, snapshots_df.schema)
    for run_ts, snapshot in iter_snapshots(
        filter_pending_snapshots(store.current(), source, snapshots_df)
    ):
        load_run(store, source, snapshot, run_ts, revive)


def filter_pending_snapshots(
    release: Release, source: SourceConfig, snapshots_df: DataFrame
) -> DataFrame:
    """Return the snapshots that have not been loaded into the history yet."""
    return snapshots_df.filter(
        ~col("run_ts").isin(
            [*map(timestamp_ntz_lit, control.list_loaded_runs(release, source))]
        )
    )


def read_history(release: Release, source: SourceConfig) -> DataFrame:
    """Read all versions of all keys."""
    return release.read(source.table(HISTORY_TABLE))


def read_open_versions(release: Release, source: SourceConfig) -> DataFrame:
    """Read each key's latest version, including tombstones, without scanning closed versions."""
    return release.read(source.table(HISTORY_TABLE), [_OPEN_PART])


def _build_history_schema(source: SourceConfig, schema: StructType) -> StructType:
    scd2_fields = StructType.fromDDL(
        "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
    )
    return StructType(
        [*(schema[name] for name in (*source.keys, *source.tracked)), *scd2_fields]
    )


def _write_versions(draft: Draft, source: SourceConfig, versions_df: DataFrame) -> None:
    """Overwrite the open versions and append the closed versions as a new partition."""
    partition = when(scd2.is_open(), _OPEN_PART).otherwise(f"closed-{draft.number}")
    draft.replace_parts(source.table(HISTORY_TABLE), versions_df, partition)
