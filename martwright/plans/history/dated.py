"""SCD Type 2 history for sources that provide their own validity dates, such as the mart's dimensions.

These sources have ``effective_from`` and ``effective_to`` as strings, plus a ``version_number``. Source periods may
have overlaps or gaps. The resulting history has neither, and adds a version only when a tracked value changes.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    first,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from martwright.operators.constraints import split_by_rule
from martwright.operators.latest import get_max_per_key
from martwright.plans.history import control
from martwright.plans.retail.dimensions import (
    DEFAULT_VALIDITY_DATES,
    is_null_or_valid_date,
    with_validity_dates,
)
from martwright.sources.releases import Release, TableStore

_LATEST_PART = "last"


def load_versions(
    store: TableStore,
    source_name: str,
    source_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    cutoff_date: date | None = None,
) -> bool:
    """Merge the source rows that start after the watermark, and before ``cutoff_date`` if given, into the history.

    Rows with an unparseable start date are quarantined. The history, watermark and quarantine table are published
    atomically, and other sources in the store are unaffected. Only each key's latest version is read and rewritten.
    Return False without changing anything if there is no new data.
    """
    release = store.current()
    history_table = f"{source_name}_history"
    quarantine_table = f"{source_name}_quarantine"
    valid_df, rejected_df = split_by_rule(
        source_df, is_null_or_valid_date("effective_from")
    )
    pending_df = with_validity_dates(valid_df)
    start = col("effective_from")
    if watermark := control.find_watermark(release, source_name):
        pending_df = pending_df.filter(start > watermark.date())
    if cutoff_date:
        pending_df = pending_df.filter(start < cutoff_date)
    max_start_date = pending_df.agg(F.max(start)).first()[0]
    has_new_rejects = (
        quarantine_table not in release
        or not rejected_df.exceptAll(release.read(quarantine_table)).isEmpty()
    )
    if max_start_date is None and not has_new_rejects:
        return False

    deduplicated_df = get_max_per_key(
        pending_df,
        [*keys, "effective_from"],
        ["version_number", "effective_to", *tracked_cols],
    )
    states_df = deduplicated_df.withColumn("version_number", lit(1))
    if history_table in release:
        states_df = states_df.unionByName(
            release.read(history_table, [_LATEST_PART]).drop("is_current")
        )
    versions_df = _build_dated_versions(states_df, keys, tracked_cols)
    with store.draft() as draft:
        partition = when(col("is_last"), _LATEST_PART).otherwise(
            f"closed-{draft.number}"
        )
        draft.replace_parts(history_table, versions_df, partition, omit=["is_last"])
        if has_new_rejects:
            draft.replace(quarantine_table, rejected_df)
        if max_start_date:
            control.set_watermark(
                draft, source_name, datetime.combine(max_start_date, time())
            )
    return True


def read_versions(release: Release, source_name: str) -> DataFrame:
    """Read a source's history: keys, tracked columns, 1-based ``version_number``, validity dates and ``is_current``."""
    return release.read(f"{source_name}_history")


def read_quarantine(release: Release, source_name: str) -> DataFrame:
    """Read the source rows quarantined for an unparseable start date."""
    return release.read(f"{source_name}_quarantine")


def _build_dated_versions(
    states_df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build versions from one state per key and start date, which limits each window to one row per day."""
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("effective_from")
    tracked_values = struct(*tracked_cols)
    flagged_df = states_df.withColumns(
        {
            "_repeats": tracked_values.eqNullSafe(
                lag(tracked_values).over(ordered_window)
            ),
            "_last_end": max_by(
                greatest("effective_from", "effective_to"), "effective_from"
            ).over(key_window),
        }
    )
    next_start = lead("effective_from").over(ordered_window)
    end = coalesce(date_sub(next_start, 1), "_last_end")
    return flagged_df.filter(~col("_repeats")).select(
        *keys,
        *tracked_cols,
        (
            first("version_number").over(ordered_window)
            + row_number().over(ordered_window)
            - 1
        ).alias("version_number"),
        "effective_from",
        end.alias("effective_to"),
        (end == DEFAULT_VALIDITY_DATES["effective_to"]).cast("int").alias("is_current"),
        next_start.isNull().alias("is_last"),
    )
