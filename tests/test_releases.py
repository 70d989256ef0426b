"""Tests for atomic multi-table commits in TableStore and for resolving scratch paths from the session config."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from martwright.scratch import materialize, new_scratch_path
from martwright.sources.releases import TableStore
from tests.support import collect_sorted_rows, fail_before_publish


def publish(store, **values):
    with store.draft() as draft:
        for name, value in values.items():
            draft.replace(name, store.spark.range(value, value + 1))
            draft.properties[name] = value


def test_failure_before_publish_leaves_store_unchanged(spark, store):
    publish(store, first=1, second=1)
    with fail_before_publish():
        publish(store, first=2, second=2)
    release = TableStore(spark, store.root).current()
    assert (
        collect_sorted_rows(release.read("first"))
        == collect_sorted_rows(release.read("second"))
        == [(1,)]
    )
    assert release.properties == {"first": 1, "second": 1}


def test_replacing_table_from_itself_preserves_snapshot_isolation(store):
    publish(store, numbers=1)
    original_df = store.read("numbers")
    with store.draft() as draft:
        draft.replace("numbers", original_df.select(col("id") * 10))
    assert (
        collect_sorted_rows(original_df),
        collect_sorted_rows(store.read("numbers")),
    ) == ([(1,)], [(10,)])


def test_replace_parts_overwrites_only_partitions_present_in_input(store, table):
    for rows in ([("a/b", 1), ("c", 1)], [("a/b", 2), ("d", 2)]):
        with store.draft() as draft:
            draft.replace_parts(
                "rows", table(rows, "part string, value int"), col("part")
            )
    assert collect_sorted_rows(store.read("rows")) == [("a/b", 2), ("c", 1), ("d", 2)]
    assert collect_sorted_rows(store.read("rows", ["a/b", "missing"])) == [("a/b", 2)]
    assert collect_sorted_rows(store.spark.read.parquet(*store.retired_folders())) == [
        ("a/b", 1)
    ]


def test_append_rejects_schema_mismatch(store, table):
    publish(store, numbers=1)
    with pytest.raises(
        ValueError, match="holds struct<id:bigint>"
    ), store.draft() as draft:
        draft.append("numbers", table([("one",)], "id string"))


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.draft() as draft:
        draft.replace("numbers", spark.range(1))
        publish(TableStore(spark, store.root), numbers=7)
    assert collect_sorted_rows(store.read("numbers")) == [(7,)]


def test_retired_folders_exclude_current_and_uncommitted_data(spark, store):
    publish(store, replaced=1, kept=1)
    old_dirs = store.current().folders("replaced")
    publish(store, replaced=2)
    with store.draft() as draft:
        draft.replace("kept", spark.range(1))
        assert store.retired_folders() == old_dirs
    assert Path(old_dirs[0]).exists()


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="No table 'absent'"):
        store.read("absent")


def test_materialize_does_not_recompute_nondeterministic_values(spark):
    df = materialize(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id"),
        "ids",
    )
    assert collect_sorted_rows(df) == collect_sorted_rows(df)


def make_session(master, checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    assert new_scratch_path(make_session("yarn", "hdfs:///shared/"), "work").startswith(
        "hdfs:///shared/work-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_session("yarn", None), "work")
