"""Tests for the SCD Type 2 load: a worked example, a row-by-row reference model, failure recovery and idempotency."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from martwright.operators import scd2
from martwright.operators.constraints import ConstraintError
from martwright.plans.history import (
    backfill,
    control,
    dated,
    loader,
    mirror,
    queries,
    reports,
    staging,
)
from martwright.plans.history.source import (
    INITIAL_WATERMARK,
    SourceConfig,
    iter_snapshots,
    get_latest_snapshot,
)
from martwright.sources.raw import SCHEMAS, read_raw
from tests import awkward
from tests.support import (
    check_each_data_dir,
    fail_first_task_attempt,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    override_spark_conf,
    fail_before_publish,
    disable_broadcast_joins,
)

SOURCE = SourceConfig()
SECOND = timedelta(seconds=1)


def make_timestamp(day, hour, minute=0):
    return datetime(2024, 1, day, hour, minute)


INITIAL_SNAPSHOT = [
    (1, "a", make_timestamp(1, 10)),
    (2, "b", make_timestamp(1, 10)),
    (2, "b", make_timestamp(1, 10)),
    (3, None, make_timestamp(1, 10)),
    (4, "d", make_timestamp(1, 10)),
]
NEXT_SNAPSHOT = [
    (1, "a2", make_timestamp(2, 9)),
    (2, "b", make_timestamp(2, 9, 30)),
    (3, "c", make_timestamp(2, 9)),
    (5, "e", make_timestamp(1, 10)),
    (None, "x", make_timestamp(9, 0)),
]
HISTORY_SCHEMA = "id int, val string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
EXPECTED_HISTORY = [
    (1, "a", make_timestamp(1, 10), make_timestamp(2, 9) - SECOND, "N"),
    (1, "a2", make_timestamp(2, 9), scd2.OPEN_END, "N"),
    (2, "b", make_timestamp(1, 10), scd2.OPEN_END, "N"),
    (3, None, make_timestamp(1, 10), make_timestamp(2, 9) - SECOND, "N"),
    (3, "c", make_timestamp(2, 9), scd2.OPEN_END, "N"),
    (4, "d", make_timestamp(1, 10), make_timestamp(2, 12) - SECOND, "N"),
    (4, "d", make_timestamp(2, 12), scd2.OPEN_END, "Y"),
]


def build_history_rows(versions_by_key):
    """Build sorted SCD2 rows from each key's list of (value, effective_from, deleted_flg)."""
    rows = []
    for key, versions in versions_by_key.items():
        end_times = [start - SECOND for _, start, _ in versions[1:]] + [scd2.OPEN_END]
        rows += [
            (key, value, start, end, deleted_flag)
            for (value, start, deleted_flag), end in zip(versions, end_times)
        ]
    return sort_rows(rows)


def reference_history(snapshots, revive):
    """Compute the expected history by applying the SCD2 load rules row by row."""
    versions_by_key, watermark = defaultdict(list), INITIAL_WATERMARK
    for run_ts in sorted({row[3] for row in snapshots}):
        rows = [
            row
            for row in sort_rows(snapshots)
            if row[3] == run_ts and row[0] is not None
        ]
        changes = {
            (changed_at.replace(microsecond=0), key): value
            for key, value, changed_at, _ in rows
            if changed_at is not None
        }
        staged_changes = sorted(change for change in changes if change[0] > watermark)
        for changed_at, key in staged_changes:
            value = changes[changed_at, key]
            last_value, last_start, deleted_flag = (
                versions_by_key[key][-1] if versions_by_key[key] else (None, None, None)
            )
            if (
                deleted_flag is None
                or (deleted_flag == "N" and value != last_value)
                or (deleted_flag == "Y" and revive and changed_at > last_start)
            ):
                versions_by_key[key].append((value, changed_at, "N"))
            watermark = changed_at
        for key in set(versions_by_key) - {row[0] for row in rows}:
            value, start, deleted_flag = versions_by_key[key][-1]
            if deleted_flag == "N":
                versions_by_key[key].append((value, max(run_ts, start + SECOND), "Y"))
    return build_history_rows(versions_by_key)


@pytest.fixture
def snapshot(table):
    return lambda rows: table(rows, "id int, val string, update_dt timestamp_ntz")


def collect_history(store):
    return collect_sorted_rows(loader.read_history(store.current(), SOURCE))


def test_incremental_load_matches_worked_example(store, snapshot):
    loader.load_run(store, SOURCE, snapshot(INITIAL_SNAPSHOT), make_timestamp(1, 12))
    loader.load_run(store, SOURCE, snapshot(NEXT_SNAPSHOT), make_timestamp(2, 12))
    closed_dirs = set(store.current().folders("source_history")) - set(
        store.current().folders("source_history", ["open"])
    )
    loader.load_run(
        store,
        SOURCE,
        snapshot([*NEXT_SNAPSHOT, (4, "back", make_timestamp(3, 8))]),
        make_timestamp(3, 12),
    )

    release = store.current()
    assert collect_history(store) == EXPECTED_HISTORY
    assert closed_dirs and closed_dirs < set(release.folders("source_history"))
    assert collect_sorted_rows(control.read_control(release)) == [
        ("source", make_timestamp(3, 8))
    ]
    assert collect_sorted_rows(release.read("source_changes")) == [
        (4, "back", make_timestamp(3, 8), make_timestamp(3, 12))
    ]
    assert collect_sorted_rows(release.read("source_live_keys")) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 0),
    ]
    assert collect_sorted_rows(release.read("source_quarantine")) == [
        (None, "x", make_timestamp(9, 0), make_timestamp(day, 12), 1) for day in (2, 3)
    ]


def test_load_run_is_atomic_and_idempotent(store, snapshot):
    loader.load_run(store, SOURCE, snapshot(INITIAL_SNAPSHOT), make_timestamp(1, 12))
    history_before = collect_history(store)
    with fail_before_publish():
        loader.load_run(store, SOURCE, snapshot(NEXT_SNAPSHOT), make_timestamp(2, 12))
    assert (collect_history(store), control.get_watermark(store.current(), SOURCE)) == (
        history_before,
        make_timestamp(1, 10),
    )

    assert loader.load_run(
        store,
        SOURCE,
        fail_first_task_attempt(snapshot(NEXT_SNAPSHOT)),
        make_timestamp(2, 12),
    )
    published_release = store.current()
    assert not loader.load_run(store, SOURCE, snapshot([]), make_timestamp(2, 12))
    assert not loader.load_run(
        store, SOURCE, snapshot(INITIAL_SNAPSHOT), make_timestamp(1, 12)
    )
    assert (
        store.current() == published_release
        and collect_history(store) == EXPECTED_HISTORY
    )
    with pytest.raises(ValueError, match="comes too late"):
        loader.load_run(
            store, SOURCE, snapshot(INITIAL_SNAPSHOT), make_timestamp(1, 18)
        )


def test_empty_snapshot_soft_deletes_all_keys_without_inverting_intervals(
    store, snapshot
):
    loader.load_run(
        store,
        SOURCE,
        snapshot([(1, "ahead", make_timestamp(5, 0))]),
        make_timestamp(1, 12),
    )
    loader.load_run(store, SOURCE, snapshot([]), make_timestamp(2, 12))
    assert collect_history(store) == build_history_rows(
        {
            1: [
                ("ahead", make_timestamp(5, 0), "N"),
                ("ahead", make_timestamp(5, 0) + SECOND, "Y"),
            ]
        }
    )


def test_sources_with_different_keys_share_store_with_separate_watermarks(
    store, table, snapshot
):
    prices_source = SourceConfig(
        "prices", keys=("shop", "item"), tracked=("price", "unit"), changed_at="changed"
    )
    schema = "shop int, item string, price int, unit string, ignored int, changed timestamp_ntz"
    staging.capture_changes(
        store, SOURCE, snapshot(INITIAL_SNAPSHOT), make_timestamp(1, 12)
    )
    first_batch = [
        (1, "a", 5, None, 0, make_timestamp(2, 1)),
        (1, "b", 5, "kg", 0, make_timestamp(2, 1)),
    ]
    second_batch = [
        (1, "a", 5, "kg", 0, make_timestamp(3, 1)),
        (1, "b", 5, "kg", 1, make_timestamp(3, 1)),
    ]
    loader.load_run(
        store, prices_source, table(first_batch, schema), make_timestamp(2, 2)
    )
    loader.load_run(
        store, prices_source, table(second_batch, schema), make_timestamp(3, 2)
    )

    assert collect_sorted_rows(
        loader.read_open_versions(store.current(), prices_source).select(
            "item", "effective_from"
        )
    ) == [
        ("a", make_timestamp(3, 1)),
        ("b", make_timestamp(2, 1)),
    ]
    assert collect_sorted_rows(control.read_control(store.current())) == [
        ("prices", make_timestamp(3, 1)),
        ("source", make_timestamp(1, 10)),
    ]


def test_load_resumes_from_imported_history(store, table, snapshot):
    loader.import_history(
        store,
        SOURCE,
        table(EXPECTED_HISTORY, HISTORY_SCHEMA),
        mark=make_timestamp(2, 9, 30),
    )
    loader.load_run(
        store,
        SOURCE,
        snapshot([*NEXT_SNAPSHOT, (6, "f", make_timestamp(3, 8))]),
        make_timestamp(3, 12),
    )
    assert collect_history(store) == [
        *EXPECTED_HISTORY,
        (6, "f", make_timestamp(3, 8), scd2.OPEN_END, "N"),
    ]
    with pytest.raises(ValueError, match="already has a history"):
        loader.import_history(
            store,
            SOURCE,
            table(EXPECTED_HISTORY, HISTORY_SCHEMA),
            mark=make_timestamp(9, 0),
        )


def test_import_rejects_invalid_history(store, table):
    intervals_by_case = {
        "gap": [
            (make_timestamp(1, 0), make_timestamp(1, 5)),
            (make_timestamp(1, 6), scd2.OPEN_END),
        ],
        "overlap": [
            (make_timestamp(1, 0), make_timestamp(1, 6)),
            (make_timestamp(1, 6), scd2.OPEN_END),
        ],
        "two open": [
            (make_timestamp(1, 0), scd2.OPEN_END),
            (make_timestamp(1, 6), scd2.OPEN_END),
        ],
        "none open": [(make_timestamp(1, 0), make_timestamp(1, 5))],
        "inverted": [
            (make_timestamp(1, 7), make_timestamp(1, 6) - SECOND),
            (make_timestamp(1, 6), scd2.OPEN_END),
        ],
    }
    invalid_rows = [
        (key, case_name, *interval, "N")
        for key, case_name in enumerate(intervals_by_case, start=10)
        for interval in intervals_by_case[case_name]
    ]
    history_df = table(EXPECTED_HISTORY + invalid_rows, HISTORY_SCHEMA)
    assert collect_sorted_rows(
        scd2.find_invalid_history_keys(history_df, ["id"]).select("id")
    ) == list(zip(range(10, 15)))
    with pytest.raises(ConstraintError, match="5 keys"):
        loader.import_history(store, SOURCE, history_df, mark=make_timestamp(9, 0))
    with pytest.raises(ConstraintError, match="change_not_after_mark"):
        loader.import_history(
            store,
            SOURCE,
            table(EXPECTED_HISTORY, HISTORY_SCHEMA),
            mark=make_timestamp(1, 10),
        )


def test_change_timestamp_must_be_timestamp_ntz(store, table):
    with pytest.raises(TypeError, match="timestamp_ntz"):
        loader.load_run(
            store,
            SOURCE,
            table([], "id int, val string, update_dt timestamp"),
            make_timestamp(1, 12),
        )


@pytest.mark.parametrize("runs", [6, 12])
def test_iter_snapshots_uses_partition_pruning(table, runs):
    run_timestamps = [
        datetime(2024, 3, day, 2, 30, 0, 500) for day in range(1, runs + 1)
    ]
    snapshots = list(
        iter_snapshots(
            table(
                [(run_ts, run_ts.day) for run_ts in reversed(run_timestamps)],
                "run_ts timestamp_ntz, id int",
            )
        )
    )
    assert [(run_ts, collect_sorted_rows(df)) for run_ts, df in snapshots] == [
        (run_ts, [(run_ts.day,)]) for run_ts in run_timestamps
    ]
    assert "PartitionFilters: [isnotnull(run_ts" in get_physical_plan(snapshots[0][1])


def test_iter_snapshots_does_not_copy_partitioned_or_single_snapshot_input(
    spark, table, tmp_path
):
    df = table(
        [(make_timestamp(1, 2), 1), (make_timestamp(2, 2), 2)],
        "run_ts timestamp_ntz, id int",
    )
    df.write.partitionBy("run_ts").parquet(str(tmp_path / "both"))
    df.limit(1).write.parquet(str(tmp_path / "one"))
    for name in ("both", "one"):
        (_, first_df), *_ = iter_snapshots(
            spark.read.schema(df.schema).parquet(str(tmp_path / name))
        )
        assert collect_sorted_rows(first_df) == [(1,)] and all(
            str(tmp_path) in path for path in first_df.inputFiles()
        )


def test_diff_drift_and_rebuild_match_worked_example(table):
    rows_by_run = {
        make_timestamp(2, 0): [
            (1, "a", make_timestamp(1, 10)),
            (2, "b", make_timestamp(1, 12)),
            (3, "c", make_timestamp(1, 10)),
        ],
        # Key 1's update and key 4's insert arrive late, behind the watermark. Key 2 is missing from this snapshot only.
        make_timestamp(3, 0): [
            (1, "late", make_timestamp(1, 11)),
            (3, "c", make_timestamp(2, 5)),
            (4, "d", make_timestamp(1, 9)),
        ],
        make_timestamp(4, 0): [
            (1, "late", make_timestamp(1, 11)),
            (2, "b", make_timestamp(1, 12)),
            (4, "d", make_timestamp(1, 9)),
        ],
    }
    snapshots_df = table(
        [(*row, run_ts) for run_ts, rows in rows_by_run.items() for row in rows],
        SCHEMAS["source_snapshots"],
    )
    assert collect_sorted_rows(
        backfill.diff_snapshots(snapshots_df, SourceConfig())
    ) == [
        (make_timestamp(3, 0), 1, "update", "a", "late"),
        (make_timestamp(3, 0), 2, "delete", "b", None),
        (make_timestamp(3, 0), 4, "insert", None, "d"),
        (make_timestamp(4, 0), 2, "insert", None, "b"),
        (make_timestamp(4, 0), 3, "delete", "c", None),
    ]
    drift_df = reports.detect_source_drift(
        backfill.replay_history(snapshots_df, SourceConfig()),
        get_latest_snapshot(snapshots_df),
        SourceConfig(),
    )
    assert collect_sorted_rows(drift_df) == [
        (1, "stale_value", "a"),
        (2, "still_deleted", "b"),
        (4, "never_loaded", None),
    ]
    assert collect_sorted_rows(
        backfill.rebuild_history(snapshots_df, SourceConfig())
    ) == [
        (1, "a", make_timestamp(1, 10), make_timestamp(1, 11) - SECOND, "N"),
        (1, "late", make_timestamp(1, 11), scd2.OPEN_END, "N"),
        (2, "b", make_timestamp(1, 12), scd2.OPEN_END, "N"),
        (3, "c", make_timestamp(1, 10), make_timestamp(4, 0) - SECOND, "N"),
        (3, "c", make_timestamp(4, 0), scd2.OPEN_END, "Y"),
        (4, "d", make_timestamp(1, 9), scd2.OPEN_END, "N"),
    ]


def test_effective_dated_load_is_gapless_and_idempotent(table, store):
    source_rows = [
        (1, "a", None, "2020-01-01", 1),
        (1, "beaten", "2023-5-1", None, 1),
        (1, "b", "2023-05-01", "2023-06-01", 2),
        (1, "b", "2024-02-01", None, 3),
        (1, None, "2024-03-01", "2024-01-01", 4),
        (2, "c", "2023-01-01", "open", 1),
        (2, "d", "soon", None, 2),
    ]
    source_df = table(
        source_rows,
        "id int, val string, effective_from string, effective_to string, version_number int",
    )

    def load(name, cutoff_date=None):
        return dated.load_versions(store, name, source_df, ["id"], ["val"], cutoff_date)

    assert load("other", date(2024, 1, 1)) and load("items", date(2024, 1, 1))
    with fail_before_publish():
        load("items")
    assert load("items") and not load("items") and not load("items", date(2024, 1, 1))

    release = store.current()
    assert collect_sorted_rows(dated.read_versions(release, "items")) == [
        (1, None, 3, date(2024, 3, 1), date(2024, 3, 1), 0),
        (1, "a", 1, date(1900, 1, 1), date(2023, 4, 30), 0),
        (1, "b", 2, date(2023, 5, 1), date(2024, 2, 29), 0),
        (2, "c", 1, date(2023, 1, 1), date.max, 1),
    ]
    assert (
        collect_sorted_rows(dated.read_quarantine(release, "items")) == source_rows[-1:]
    )
    assert collect_sorted_rows(control.read_control(release)) == [
        ("items", datetime(2024, 3, 1)),
        ("other", datetime(2023, 5, 1)),
    ]


def test_reactivating_deleted_keys_matches_reference_model(spark, data_dirs):
    def check(data_dir):
        expected = reference_history(
            collect_sorted_rows(read_raw(spark, data_dir, "source_snapshots")),
            revive=True,
        )
        formatted_rows = [
            (key, value, str(start), str(end), deleted_flag)
            for key, value, start, end, deleted_flag in expected
        ]
        assert (
            collect_sorted_rows(queries.scd2_load_with_revival(spark, data_dir))
            == formatted_rows
        )

    check_each_data_dir(spark, data_dirs, check)


@pytest.mark.parametrize("revive", [False, True])
def test_hot_key_plan_matches_reference_model(spark, store, table, monkeypatch, revive):
    monkeypatch.setattr(loader, "_BUSY_KEY_CHANGES", 0)
    snapshots = awkward.source_snapshots(random.Random(7))
    with disable_broadcast_joins(spark):
        loader.load_runs(
            store, SOURCE, table(snapshots, SCHEMAS["source_snapshots"]), revive
        )
    assert collect_history(store) == reference_history(snapshots, revive)


def test_large_history_is_shuffled_once_per_load(spark, store, snapshot):
    loader.load_run(store, SOURCE, snapshot(INITIAL_SNAPSHOT), make_timestamp(1, 12))
    release = store.current()
    staged_dfs = SOURCE.live_states(release.read("source_changes")), release.read(
        "source_live_keys"
    )
    with disable_broadcast_joins(spark), override_spark_conf(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        merged_df = scd2.merge_changes(
            loader.read_open_versions(release, SOURCE),
            *staged_dfs,
            SOURCE.keys,
            make_timestamp(2, 12)
        )
        assert "ReusedExchange" in get_physical_plan(merged_df)


def test_build_versions_links_intervals_across_days_for_any_change_count(table):
    rng = random.Random(3)
    states, versions_by_key = [], defaultdict(list)
    for key in range(150):
        for hour in sorted(rng.sample(range(24 * 5), rng.choice([1, 5, 15, 60]))):
            value = rng.choice([None, "a", "a"])
            start = make_timestamp(1, 0) + timedelta(hours=hour)
            states.append((key, value, start))
            if not versions_by_key[key] or versions_by_key[key][-1][0] != value:
                versions_by_key[key].append((value, start, "N"))
    states_df = table(
        states, "id int, val string, effective_from timestamp_ntz"
    ).withColumn("deleted_flg", lit("N"))
    assert collect_sorted_rows(
        scd2.build_versions(states_df, ["id"], ["val"])
    ) == build_history_rows(versions_by_key)


def test_mirror_merge_is_atomic_and_idempotent(store, snapshot):
    mirror.merge_snapshot(
        store,
        SOURCE,
        snapshot(
            [
                (1, "a", make_timestamp(1, 9)),
                (2, "b", None),
                (3, "c", make_timestamp(1, 9)),
            ]
        ),
        make_timestamp(1, 12),
    )
    rows_before = collect_sorted_rows(mirror.read_mirror(store.current(), SOURCE))
    next_snapshot_df = snapshot(
        [
            (1, "not newer", make_timestamp(1, 9)),
            (2, "dated now", make_timestamp(1, 1)),
            (4, "new", None),
        ]
    )
    with fail_before_publish():
        mirror.merge_snapshot(store, SOURCE, next_snapshot_df, make_timestamp(2, 12))
    assert (
        collect_sorted_rows(mirror.read_mirror(store.current(), SOURCE)) == rows_before
    )

    assert mirror.merge_snapshot(store, SOURCE, next_snapshot_df, make_timestamp(2, 12))
    assert not mirror.merge_snapshot(store, SOURCE, snapshot([]), make_timestamp(2, 12))
    assert collect_sorted_rows(mirror.read_mirror(store.current(), SOURCE)) == [
        (1, "a", make_timestamp(1, 9), make_timestamp(1, 12)),
        (2, "dated now", make_timestamp(1, 1), make_timestamp(2, 12)),
        (4, "new", None, make_timestamp(2, 12)),
    ]
