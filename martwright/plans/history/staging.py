"""Watermark-based change data capture from source snapshots.

The watermark is the latest change timestamp staged so far. Only strictly later rows are staged, so
backdated changes and those with a null timestamp are missed, although their keys still count as
present. Each source has three staging tables:

* ``changes``: the distinct rows changed since the watermark, overwritten on every run;
* ``live_keys``: every key in the snapshot with its count of changed rows, overwritten on every run;
* ``quarantine``: rows with a null key and their occurrence counts, accumulated across runs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType, TimestampNTZType

from martwright.functions.times import timestamp_ntz_lit
from martwright.plans.history import control
from martwright.plans.history.source import SourceConfig
from martwright.sources.releases import Draft, TableStore

CHANGES = "changes"
LIVE_KEYS = "live_keys"
QUARANTINE = "quarantine"


def create_staging(store: TableStore, source: SourceConfig, schema: StructType) -> None:
    """Create the empty staging tables and control row for a source with the given schema, if they do not exist."""
    if not isinstance(schema[source.changed_at].dataType, TimestampNTZType):
        raise TypeError(f"'{source.changed_at}' must be a timestamp_ntz column")
    if source.table(CHANGES) not in store.current():
        with store.draft() as draft:
            control.register_source(draft, source)
            _create_empty_staging_tables(draft, source, schema)


def capture_changes(
    store: TableStore, source: SourceConfig, snapshot: DataFrame, run_ts: datetime
) -> bool:
    """Stage one snapshot and advance the watermark, for consumers that need the changes but not the history.

    Returns False without making changes if this run has already been captured.
    """
    create_staging(store, source, snapshot.schema)
    if control.is_run_loaded(store.current(), source, run_ts):
        return False
    with store.draft() as draft:
        stage_snapshot(draft, source, snapshot, run_ts)
    return True


def stage_snapshot(
    draft: Draft, source: SourceConfig, snapshot: DataFrame, run_ts: datetime
) -> control.RunRecord:
    """Load a snapshot into the staging tables, log the run and advance the watermark.

    All three tables and the metrics come from one scan, so they are consistent even if the source is a live table.
    """
    watermark = control.get_watermark(draft, source)
    observation = Observation()
    staged_df = _build_staging_rows(snapshot, source, watermark).withColumn(
        "processed_dt", timestamp_ntz_lit(run_ts)
    )
    _create_empty_staging_tables(draft, source, snapshot.schema)
    draft.distribute(
        staged_df.observe(observation, *_run_metrics(source, watermark)), col("_table")
    )

    metrics = dict(observation.get)
    new_watermark = datetime.fromisoformat(metrics.pop("mark_after"))
    run = control.RunRecord(
        run_ts, mark_before=watermark, mark_after=new_watermark, **metrics
    )
    control.record_run(draft, source, run)
    return run


def _build_staging_rows(
    snapshot: DataFrame, source: SourceConfig, watermark: datetime
) -> DataFrame:
    """Build all staging rows, tagged with their target ``_table``. Changed rows go to ``changes`` and ``live_keys``."""
    is_changed = col(source.changed_at) > timestamp_ntz_lit(watermark)
    target_tables = (
        when(~source.has_key(), lit([source.table(QUARANTINE)]))
        .when(is_changed, lit([source.table(LIVE_KEYS), source.table(CHANGES)]))
        .otherwise(lit([source.table(LIVE_KEYS)]))
    )
    payload_cols = (*source.tracked, source.changed_at)
    needs_payload = col("_table") != source.table(LIVE_KEYS)
    return (
        snapshot.select(
            *source.keys,
            *payload_cols,
            is_changed.alias("_is_changed"),
            explode(target_tables).alias("_table"),
        )
        .withColumns({name: when(needs_payload, col(name)) for name in payload_cols})
        .groupBy("_table", *source.keys, *payload_cols)
        .agg(
            count("*").alias("source_rows"),
            count_if("_is_changed").alias("changed_rows"),
        )
    )


def _run_metrics(source: SourceConfig, watermark: datetime) -> list[Column]:
    """Return the aggregates for the run log. They are observed in the write tasks, which Spark counts exactly once."""

    def col_for_table(suffix: str, col_name: str) -> Column:
        return when(col("_table") == source.table(suffix), col(col_name))

    valid_rows, rejected_rows = (
        zeroifnull(F.sum(col_for_table(suffix, "source_rows")))
        for suffix in (LIVE_KEYS, QUARANTINE)
    )
    change_ts = col_for_table(CHANGES, source.changed_at)
    changes_per_key = col_for_table(LIVE_KEYS, "changed_rows")
    return [
        (valid_rows + rejected_rows).alias("source_rows"),
        rejected_rows.alias("rejected_rows"),
        count(changes_per_key).alias("live_keys"),
        count(change_ts).alias("staged_rows"),
        coalesce(F.max(change_ts), timestamp_ntz_lit(watermark))
        .cast("string")
        .alias("mark_after"),
        zeroifnull(F.max(changes_per_key)).alias("busiest_key_changes"),
    ]


def _create_empty_staging_tables(
    draft: Draft, source: SourceConfig, schema: StructType
) -> None:
    key_fields = [schema[name] for name in source.keys]
    payload_fields = [schema[name] for name in (*source.tracked, source.changed_at)]
    processed_dt_field, source_rows_field, changed_rows_field = StructType.fromDDL(
        "processed_dt timestamp_ntz, source_rows long, changed_rows long"
    )
    draft.reset(
        source.table(CHANGES),
        StructType([*key_fields, *payload_fields, processed_dt_field]),
    )
    draft.reset(source.table(LIVE_KEYS), StructType([*key_fields, changed_rows_field]))
    draft.declare(
        source.table(QUARANTINE),
        StructType(
            [*key_fields, *payload_fields, processed_dt_field, source_rows_field]
        ),
    )
