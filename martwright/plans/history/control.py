"""The control table, with one watermark per source table, and the run log.

Both hold only a few values per load, so they are stored in the release file. This means they are
committed atomically with the data they describe.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from martwright.operators.frames import create_literal_df
from martwright.plans.history.source import INITIAL_WATERMARK, SourceConfig
from martwright.sources import catalog
from martwright.sources.releases import Draft, Release

_CONTROL, _RUN_LOG = "control", "run_log"
_CONTROL_SCHEMA = "source_table string, mark timestamp_ntz"
_RUN_LOG_SCHEMA = """
    source_table string, run_ts timestamp_ntz, source_rows bigint, rejected_rows bigint, live_keys bigint,
    staged_rows bigint, mark_before timestamp_ntz, mark_after timestamp_ntz, busiest_key_changes bigint
"""


@dataclass(frozen=True)
class RunRecord:
    """Metrics and watermarks for one load. ``busiest_key_changes`` is the maximum number of changed rows per key."""

    run_ts: datetime
    source_rows: int
    rejected_rows: int
    live_keys: int
    staged_rows: int
    mark_before: datetime
    mark_after: datetime
    busiest_key_changes: int


def register_source(
    draft: Draft, source: SourceConfig, watermark: datetime = INITIAL_WATERMARK
) -> None:
    """Initialize a source's watermark and run log if they do not exist."""
    draft.properties.setdefault(_CONTROL, {}).setdefault(source.name, str(watermark))
    draft.properties.setdefault(_RUN_LOG, {}).setdefault(source.name, [])


def get_watermark(release: Release, source: SourceConfig) -> datetime:
    """Return the latest change timestamp staged from a source."""
    return datetime.fromisoformat(release.properties[_CONTROL][source.name])


def find_watermark(release: Release, source_name: str) -> datetime | None:
    """Return the watermark of a source table, or None if it has none yet."""
    watermark = release.properties.get(_CONTROL, {}).get(source_name)
    return None if watermark is None else datetime.fromisoformat(watermark)


def set_watermark(draft: Draft, source_name: str, watermark: datetime) -> None:
    """Set the watermark of one source table, leaving the others unchanged."""
    draft.properties.setdefault(_CONTROL, {})[source_name] = str(watermark)


def list_loaded_runs(release: Release, source: SourceConfig) -> list[datetime]:
    """Return the timestamps of the runs loaded from a source."""
    return [
        datetime.fromisoformat(entry["run_ts"])
        for entry in release.properties[_RUN_LOG][source.name]
    ]


def is_run_loaded(release: Release, source: SourceConfig, run_ts: datetime) -> bool:
    """Return whether a run has been loaded. Raise for an out-of-order run, which would undo later deletions."""
    loaded_runs = list_loaded_runs(release, source)
    if run_ts not in loaded_runs and run_ts < max(loaded_runs, default=run_ts):
        raise ValueError(
            f"The run of {run_ts} comes too late: '{source.name}' is loaded up to {max(loaded_runs)}"
        )
    return run_ts in loaded_runs


def get_source_row_count(
    release: Release, source: SourceConfig, run_ts: datetime
) -> int:
    """Return the snapshot row count of a completed run."""
    (entry,) = (
        entry
        for entry in release.properties[_RUN_LOG][source.name]
        if entry["run_ts"] == str(run_ts)
    )
    return int(entry["source_rows"])


def record_run(draft: Draft, source: SourceConfig, run: RunRecord) -> None:
    """Append a run to the log and advance its source's watermark, leaving other sources unchanged."""
    draft.properties[_RUN_LOG][source.name].append(
        {name: str(value) for name, value in asdict(run).items()}
    )
    set_watermark(draft, source.name, run.mark_after)


def read_control(release: Release) -> DataFrame:
    """Return the control table with the watermark (``mark``) of each ``source_table``."""
    rows = [
        {"source_table": name, "mark": watermark}
        for name, watermark in release.properties.get(_CONTROL, {}).items()
    ]
    return _create_typed_df(release, rows, _CONTROL_SCHEMA)


def register_control_table(
    release: Release, table_name: str, source_schema: str | None = None
) -> None:
    """Expose this release's watermarks to SQL as the catalog table ``table_name``, with a ``source_schema`` column."""
    watermarks_df = read_control(release).select(
        lit(source_schema).cast("string").alias("source_schema"), "*"
    )
    path = f"{release.root}/control/{release.number:08d}-{uuid4().hex[:12]}"
    watermarks_df.write.parquet(path)
    catalog.set_table_location(release.spark, table_name, watermarks_df.schema, path)


def read_run_log(release: Release) -> DataFrame:
    """Return one row per load with its ``source_table`` and ``RunRecord`` fields."""
    run_log = release.properties.get(_RUN_LOG, {})
    rows = [
        {"source_table": name, **run} for name, runs in run_log.items() for run in runs
    ]
    return _create_typed_df(release, rows, _RUN_LOG_SCHEMA)


def _create_typed_df(
    release: Release, rows: Iterable[dict[str, str]], ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    values = ([row[name] for name in schema.names] for row in rows)
    string_df = create_literal_df(
        release.spark, values, ", ".join(f"{name} string" for name in schema.names)
    )
    return string_df.select(*(col(field.name).cast(field.dataType) for field in schema))
