"""Source table configuration and snapshot helpers.

A snapshot is a full extract of the table at load time, so deletes can only be inferred from missing
rows. Retained snapshots are stored together and identified by their load timestamp, ``run_ts``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from martwright.functions.times import timestamp_ntz_lit, truncate_to_seconds
from martwright.operators import scd2
from martwright.operators.constraints import all_not_null
from martwright.operators.frames import create_literal_df
from martwright.scratch import materialize

INITIAL_WATERMARK = datetime(1900, 1, 1)


@dataclass(frozen=True)
class SourceConfig:
    """A source table's name, business key, tracked columns and change timestamp column (``timestamp_ntz``)."""

    name: str = "source"
    keys: tuple[str, ...] = ("id",)
    tracked: tuple[str, ...] = ("val",)
    changed_at: str = "update_dt"

    def table(self, suffix: str) -> str:
        """Return a table name prefixed with the source name, so that several sources can share a store."""
        return f"{self.name}_{suffix}"

    def has_key(self) -> Column:
        """Return whether all key columns are non-null. History cannot be tracked for rows with a null key."""
        return all_not_null(self.keys)

    def in_whole_seconds(self, df: DataFrame) -> DataFrame:
        """Truncate the change timestamp to seconds, the precision of the history table."""
        return df.withColumn(self.changed_at, truncate_to_seconds(col(self.changed_at)))

    def live_states(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Convert source rows to the live state records that SCD2 versions are built from, keeping ``extra_cols``."""
        effective_from = col(self.changed_at).alias("effective_from")
        deleted_flag = lit(scd2.LIVE).alias("deleted_flg")
        return df.select(
            *self.keys, *self.tracked, effective_from, deleted_flag, *extra_cols
        )


def iter_snapshots(snapshots: DataFrame) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield ``(run_ts, snapshot)`` pairs, oldest first.

    Spark does not push ``timestamp_ntz`` filters down to Parquet, so reading one snapshot would scan them
    all. Multiple snapshots are therefore rewritten partitioned by ``run_ts``, unless they already are.
    """
    run_timestamps = sorted(
        run_ts for (run_ts,) in snapshots.select("run_ts").distinct().collect()
    )
    is_partitioned = any("/run_ts=" in path for path in snapshots.inputFiles())
    if len(run_timestamps) > 1 and not is_partitioned:
        snapshots = materialize(snapshots, "snapshots", partition_by=["run_ts"])
    for run_ts in run_timestamps:
        yield run_ts, snapshots.filter(col("run_ts") == timestamp_ntz_lit(run_ts)).drop(
            "run_ts"
        )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the most recent snapshot."""
    return snapshots.filter(
        col("run_ts") == snapshots.agg(F.max("run_ts")).scalar()
    ).drop("run_ts")


def build_run_calendar(snapshots: DataFrame, source: SourceConfig) -> DataFrame:
    """Return one row per load with its ``run_ts``, the previous and next run timestamps, and its starting watermark."""
    runs = sorted(
        snapshots.groupBy("run_ts")
        .agg(F.max(when(source.has_key(), col(source.changed_at))))
        .collect()
    )
    padded_timestamps = [None, *(run_ts for run_ts, _ in runs), None]
    calendar_rows, watermark = [], INITIAL_WATERMARK
    for previous_run, (run_ts, max_changed_at), next_run in zip(
        padded_timestamps, runs, padded_timestamps[2:]
    ):
        calendar_rows.append((run_ts, previous_run, next_run, watermark))
        watermark = max(watermark, max_changed_at or watermark)
    schema = "run_ts timestamp_ntz, previous_run timestamp_ntz, next_run timestamp_ntz, mark_before timestamp_ntz"
    return create_literal_df(snapshots.sparkSession, calendar_rows, schema)
