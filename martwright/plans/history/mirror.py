"""Maintain a current-state mirror of a source table by merging in each snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from martwright.functions.times import timestamp_ntz_lit
from martwright.operators.latest import get_max_per_key
from martwright.plans.history.source import SourceConfig, iter_snapshots
from martwright.sources.releases import Release, TableStore

MIRROR_TABLE = "mirror"


def create_mirror(store: TableStore, source: SourceConfig, snapshot: DataFrame) -> None:
    """Create an empty mirror table if it does not exist. Only the snapshot's schema is used."""
    if source.table(MIRROR_TABLE) not in store.current():
        with store.draft() as draft:
            draft.declare(
                source.table(MIRROR_TABLE),
                _prepare_merge_source(snapshot, source, datetime.min).schema,
            )


def merge_snapshot(
    store: TableStore, source: SourceConfig, snapshot: DataFrame, run_ts: datetime
) -> bool:
    """Insert new keys, update keys with a strictly later change timestamp, and delete keys missing from the snapshot.

    ``processed_dt`` is the timestamp of the run that last wrote a row. Returns False without making
    changes if the snapshot is not newer than the last one merged.
    """
    create_mirror(store, source, snapshot)
    checkpoint_key = source.table("mirrored_run")
    last_run_ts = store.current().properties.get(checkpoint_key)
    if last_run_ts is not None and run_ts <= datetime.fromisoformat(last_run_ts):
        return False

    payload = struct(*source.tracked, source.changed_at, "processed_dt")
    incoming_df = _prepare_merge_source(snapshot, source, run_ts).select(
        *source.keys, payload.alias("offered")
    )
    incoming_ts, existing_ts = (
        col(side)[source.changed_at] for side in ("offered", "stored")
    )
    is_newer = (incoming_ts > existing_ts) | (
        incoming_ts.isNotNull() & existing_ts.isNull()
    )
    merged_payload = when(col("stored").isNull() | is_newer, col("offered")).otherwise(
        col("stored")
    )
    with store.draft() as draft:
        existing_df = read_mirror(draft, source).select(
            *source.keys, payload.alias("stored")
        )
        merged_df = incoming_df.join(existing_df, list(source.keys), "left").withColumn(
            "chosen", merged_payload
        )
        draft.replace(
            source.table(MIRROR_TABLE), merged_df.select(*source.keys, "chosen.*")
        )
        draft.properties[checkpoint_key] = run_ts.isoformat()
    return True


def merge_snapshots(
    store: TableStore, source: SourceConfig, snapshots: DataFrame
) -> None:
    """Merge the snapshots in chronological order, skipping those already merged."""
    create_mirror(store, source, snapshots)
    for run_ts, snapshot in iter_snapshots(snapshots):
        merge_snapshot(store, source, snapshot, run_ts)


def read_mirror(release: Release, source: SourceConfig) -> DataFrame:
    """Read the mirror table, which has one row per key in the last merged snapshot."""
    return release.read(source.table(MIRROR_TABLE))


def _prepare_merge_source(
    snapshot: DataFrame, source: SourceConfig, run_ts: datetime
) -> DataFrame:
    latest_df = get_max_per_key(
        snapshot.filter(source.has_key()),
        source.keys,
        [source.changed_at, *source.tracked],
    )
    return latest_df.select(
        *source.keys,
        *source.tracked,
        source.changed_at,
        timestamp_ntz_lit(run_ts).alias("processed_dt")
    )
