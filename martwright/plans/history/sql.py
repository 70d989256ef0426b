"""DuckDB reference SQL for the history queries, run against the ``source_snapshots`` view."""

_SNAPSHOTS_TRUNCATED_TO_SECONDS = "(SELECT * REPLACE (date_trunc('second', update_dt) AS update_dt) FROM source_snapshots)"


def _watermarks_sql(snapshots: str) -> str:
    return f"""
    SELECT run_ts, greatest(TIMESTAMP '1900-01-01', (
        SELECT max(update_dt) FROM {snapshots} s WHERE s.id IS NOT NULL AND s.run_ts < r.run_ts)) AS mark_before
    FROM (SELECT DISTINCT run_ts FROM source_snapshots) r
    """


def _staged_sql(snapshots: str) -> str:
    return f"""
    SELECT DISTINCT id, val, update_dt, run_ts AS processed_dt
    FROM {snapshots} JOIN ({_watermarks_sql(snapshots)}) USING (run_ts)
    WHERE id IS NOT NULL AND update_dt > mark_before
    """


STAGED_CHANGES_SQL = _staged_sql("source_snapshots")

RUN_LOG_SQL = f"""
SELECT run_ts, count(*) AS source_rows, count(*) - count(id) AS rejected_rows, count(DISTINCT id) AS live_keys,
       count(DISTINCT (id, val, update_dt)) FILTER (id IS NOT NULL AND update_dt > mark_before) AS staged_rows,
       mark_before, greatest(mark_before, max(update_dt) FILTER (id IS NOT NULL)) AS mark_after
FROM source_snapshots JOIN ({_watermarks_sql("source_snapshots")}) USING (run_ts)
GROUP BY run_ts, mark_before
"""

# Append to a WITH clause that defines the CTEs states (id, val, update_dt) and deletions (id, deleted_at).
_VERSIONS_FROM_STATES = """
live AS (
    SELECT id, val, update_dt AS effective_from, 'N' AS deleted_flg FROM states
    WINDOW by_time AS (PARTITION BY id ORDER BY update_dt)
    QUALIFY row_number() OVER by_time = 1 OR val IS DISTINCT FROM lag(val) OVER by_time),
tombstones AS (
    SELECT id, val, greatest(date_trunc('second', deleted_at), effective_from + INTERVAL 1 SECOND), 'Y'
    FROM live JOIN deletions USING (id) QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_from DESC) = 1)
SELECT id, val, effective_from,
       coalesce(lead(effective_from) OVER (PARTITION BY id ORDER BY effective_from) - INTERVAL 1 SECOND,
                TIMESTAMP '9999-12-31 23:59:59') AS effective_to,
       deleted_flg
FROM (FROM live UNION ALL FROM tombstones)
"""

_HISTORY_BASE_SQL = f"""
WITH staged AS ({_staged_sql(_SNAPSHOTS_TRUNCATED_TO_SECONDS)}),
deletions AS (
    SELECT id, min(run_ts) AS deleted_at
    FROM (SELECT id, min(processed_dt) AS loaded_at FROM staged GROUP BY id)
    JOIN (SELECT DISTINCT run_ts FROM source_snapshots) ON run_ts > loaded_at
    ANTI JOIN source_snapshots USING (id, run_ts)
    GROUP BY id),
states AS (
    SELECT id, update_dt, max(val) AS val FROM staged LEFT JOIN deletions USING (id)
    WHERE deleted_at IS NULL OR processed_dt < deleted_at GROUP BY id, update_dt),
{_VERSIONS_FROM_STATES}
"""

_REBUILT_HISTORY_BASE_SQL = f"""
WITH states AS (
    FROM {_SNAPSHOTS_TRUNCATED_TO_SECONDS} WHERE id IS NOT NULL AND update_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, update_dt ORDER BY run_ts DESC, val DESC) = 1),
deletions AS (
    SELECT id, min(run_ts) AS deleted_at
    FROM (SELECT id, max(run_ts) AS last_seen FROM source_snapshots GROUP BY id)
    JOIN (SELECT DISTINCT run_ts FROM source_snapshots) ON run_ts > last_seen
    GROUP BY id),
{_VERSIONS_FROM_STATES}
"""

_COLUMNS_WITH_STRING_TIMESTAMPS = (
    "id, val, CAST(COLUMNS('^effective_') AS VARCHAR), deleted_flg"
)

HISTORY_SQL = f"SELECT {_COLUMNS_WITH_STRING_TIMESTAMPS} FROM ({_HISTORY_BASE_SQL})"

REBUILT_HISTORY_SQL = (
    f"SELECT {_COLUMNS_WITH_STRING_TIMESTAMPS} FROM ({_REBUILT_HISTORY_BASE_SQL})"
)

OPEN_VERSIONS_SQL = f"""
SELECT id, val, effective_from, deleted_flg, count(*) OVER (PARTITION BY id) AS version_count
FROM ({_HISTORY_BASE_SQL}) QUALIFY effective_from = max(effective_from) OVER (PARTITION BY id)
"""

STATE_AS_OF_SQL = f"""
SELECT id, val, effective_from FROM ({_HISTORY_BASE_SQL}) WHERE effective_from <= TIMESTAMP '2024-03-04 12:00:00'
QUALIFY effective_from = max(effective_from) OVER (PARTITION BY id) AND deleted_flg = 'N'
"""

SOURCE_DRIFT_SQL = f"""
SELECT id,
       CASE WHEN deleted_flg IS NULL THEN 'never_loaded' WHEN deleted_flg = 'Y' THEN 'still_deleted'
            WHEN bool_and(s.val IS DISTINCT FROM h.val) THEN 'stale_value' END AS problem,
       h.val AS history_val
FROM source_snapshots s LEFT JOIN ({OPEN_VERSIONS_SQL}) h USING (id)
WHERE id IS NOT NULL AND run_ts = (SELECT max(run_ts) FROM source_snapshots)
GROUP BY id, deleted_flg, h.val HAVING problem IS NOT NULL
"""

DAILY_ACTIVITY_SQL = f"""
SELECT CAST(effective_from AS DATE) AS activity_date, count(*) FILTER (place = 1) AS new_keys,
       count(*) FILTER (place > 1 AND deleted_flg = 'N') AS changes, count(*) FILTER (deleted_flg = 'Y') AS deletions
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY effective_from) AS place FROM ({_HISTORY_BASE_SQL}))
GROUP BY activity_date
"""

_DEDUPLICATED_SNAPSHOTS = """
FROM source_snapshots WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_ts, id ORDER BY update_dt DESC, val DESC) = 1
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH settled AS ({_DEDUPLICATED_SNAPSHOTS}),
steps AS (
    SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS earlier FROM (SELECT DISTINCT run_ts FROM source_snapshots)
    QUALIFY earlier IS NOT NULL),
old AS (SELECT steps.run_ts, id, val FROM steps JOIN settled ON settled.run_ts = earlier),
new AS (SELECT run_ts, id, val FROM steps JOIN settled USING (run_ts))
SELECT run_ts, id,
       CASE WHEN old.id IS NULL THEN 'insert' WHEN new.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       old.val AS old_val, new.val AS new_val
FROM old FULL JOIN new USING (run_ts, id)
WHERE change_type <> 'update' OR old.val IS DISTINCT FROM new.val
"""

# For each key, keep the row with the latest update_dt since the key was last absent. Ties go to the earliest run.
SOURCE_UPSERT_SQL = f"""
WITH absences AS (
    SELECT id, max(run_ts) AS last_absent
    FROM (SELECT id, min(run_ts) AS first_seen FROM source_snapshots GROUP BY id)
    JOIN (SELECT DISTINCT run_ts FROM source_snapshots) ON run_ts > first_seen
    ANTI JOIN source_snapshots USING (id, run_ts)
    GROUP BY id)
SELECT id, val, update_dt, run_ts AS processed_dt
FROM ({_DEDUPLICATED_SNAPSHOTS}) LEFT JOIN absences USING (id) WHERE last_absent IS NULL OR run_ts > last_absent
QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_dt DESC, run_ts) = 1
"""
