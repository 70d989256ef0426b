"""Tests comparing the generic operators with plain Spark or Python, including on skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, lit, when

from martwright.operators import constraints, layout, updates
from martwright.operators.joins import range_join, fits_broadcast, skew_aware_join
from martwright.operators.latest import get_max_per_key, get_latest_per_key
from martwright.operators.numbering import with_row_number, split_groups
from martwright.scratch import materialize_bucketed
from tests.support import (
    fail_first_task_attempt,
    get_physical_plan,
    collect_sorted_rows,
    override_spark_conf,
    disable_broadcast_joins,
)

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates with key 0 in one partition, and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id < ROW_COUNT / 3, 0).when(row_id % 4 != 2, row_id % 1000)
    return spark.range(ROW_COUNT, numPartitions=3).select(key.alias("key"))


@pytest.fixture
def many_partitions(spark):
    with override_spark_conf(
        spark,
        {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": "false"},
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, table, skewed, how):
    lookup_df = table(
        [(0, "hot"), (0, "again"), (None, "no key"), (5, "rare"), (-1, "unused")],
        "key int, name string",
    )
    with disable_broadcast_joins(spark):
        joined_df = skew_aware_join(skewed, lookup_df, ["key"], how)
        assert "_salt" in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(lookup_df, "key", how)
        )


def test_salting_distributes_hot_and_null_keys(spark, skewed, many_partitions):
    lookup_df = spark.range(1000).select(
        col("id").alias("key"), col("id").alias("value")
    )

    def get_max_partition_fraction(df):
        return (
            layout.count_rows_per_partition(df).agg(F.max("row_count")).first()[0]
            / ROW_COUNT
        )

    with disable_broadcast_joins(spark):
        assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            get_max_partition_fraction(
                skew_aware_join(skewed, lookup_df, ["key"], "left")
            )
            < 1 / 7
        )


def test_salting_after_shuffle_sorts_first_and_tolerates_task_retries(
    spark, table, skewed
):
    lookup_df = table([(0, "hot"), (5, "rare")], "key int, name string")
    with disable_broadcast_joins(spark):
        joined_df = skew_aware_join(
            fail_first_task_attempt(skewed.repartition(3)),
            lookup_df,
            ["key"],
            "left",
            profile=skewed,
        )
        assert re.search(r"Arguments: .*xxhash64.* ASC", get_physical_plan(joined_df))
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(lookup_df, "key", "left")
        )


def test_salting_supports_struct_keys_and_map_columns(spark, table, skewed):
    df = skewed.repartition(2).selectExpr(
        "struct(key, 1 AS part) AS pair", "map('a', key) AS extra"
    )
    lookup_df = table([(0, 1), (None, 1)], "key bigint, part int").selectExpr(
        "struct(key, part) AS pair"
    )
    with disable_broadcast_joins(spark):
        assert (
            skew_aware_join(df, lookup_df, ["pair"]).count()
            == df.join(lookup_df, "pair").count()
            > ROW_COUNT / 2
        )


def test_join_does_not_shuffle_bucketed_side(spark):
    bucketed_df = materialize_bucketed(
        spark.range(100).selectExpr("id", "'wide' AS text"), "test", "id"
    )
    with disable_broadcast_joins(spark):
        joined_df = bucketed_df.join(spark.range(0, 200, 2), "id")
        assert (
            get_physical_plan(joined_df).count("hashpartitioning") == 1
            and joined_df.count() == 50
        )
    assert spark.catalog.listTables(pattern="scratch_*") == []


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    small_df, large_df = (
        spark.range(size).withColumnRenamed("id", "key") for size in (100, 10**9)
    )
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_aware_join(skewed, small_df, ["key"], "left")
    )
    assert "Broadcast" not in get_physical_plan(
        skew_aware_join(skewed, large_df, ["key"], "left")
    )


def test_skew_aware_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_range_join_matches_between_join_without_nested_loop(
    spark, table, broadcast_limit
):
    edge_cases_df = table(
        zip([None, -(2**63), 2**63 - 1, 2**60, 2**60 + 1]), "value bigint"
    )
    values_df = spark.range(-300, 3000).toDF("value").union(edge_cases_df)
    ranges = [
        (-250, -1),
        (1, 5),
        (6, 999),
        (900, 2**60),
        (9, 8),
        (None, 0),
        (-(2**63), -280),
        (0, 0),
    ]
    ranges_df = table(ranges, "low bigint, high bigint")
    with override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        joined_df = range_join(values_df, ranges_df, "value", "low", "high")
        assert "NestedLoop" not in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            values_df.join(ranges_df, expr("value BETWEEN low AND high"), "left")
        )


def test_row_numbers_are_gapless_and_ordered_despite_task_retries(skewed):
    numbered_rows = collect_sorted_rows(
        with_row_number(
            fail_first_task_attempt(skewed),
            [desc_nulls_last("key")],
            "number",
            start=10,
        )
    )
    assert [number for number, _ in numbered_rows] == list(range(10, 10 + ROW_COUNT))
    assert [(key,) for _, key in numbered_rows] == collect_sorted_rows(skewed)[::-1]


def test_row_numbering_distributes_duplicate_rows_across_partitions(
    spark, skewed, many_partitions
):
    files = with_row_number(skewed, ["key"], "number").inputFiles()
    rows_per_file_df = spark.read.parquet(*files).groupBy("_metadata.file_name").count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < ROW_COUNT / 8


def test_split_groups_minimizes_chunk_count(table):
    df = table(zip("a" * 7 + "b" * 3 + "c" * 6 + "d"), "name string").repartition(3)
    chunk_sizes = Counter(collect_sorted_rows(split_groups(df, ["name"], 3, "chunk")))
    assert chunk_sizes == {
        ("a", 0): 3,
        ("a", 1): 3,
        ("a", 2): 1,
        ("b", 0): 3,
        ("c", 0): 3,
        ("c", 1): 3,
        ("d", 0): 1,
    }


def test_latest_per_key_keeps_ties_and_max_per_key_breaks_ties(table):
    versions = [
        (1, 2, "a"),
        (1, 2, "b"),
        (1, 2, "b"),
        (1, 1, "z"),
        (1, None, "z"),
        (2, 1, None),
    ]
    df = table(versions, "k int, at int, v string")
    assert collect_sorted_rows(get_latest_per_key(df, ["k"], "at")) == [
        (1, 2, "a"),
        (1, 2, "b"),
        (1, 2, "b"),
        (2, 1, None),
    ]
    assert collect_sorted_rows(get_max_per_key(df, ["k"], ["at", "v"])) == [
        (1, 2, "b"),
        (2, 1, None),
    ]


def test_constraint_passes_on_null_and_fails_on_false(table):
    df = table(zip([None, "ab", "abc", "abc"]), "text string")
    rules = {
        "short": constraints.has_max_length("text", 2),
        "filled": col("text").isNotNull(),
    }
    assert collect_sorted_rows(constraints.count_violations(df, rules)) == [
        ("filled", 4, 1),
        ("short", 4, 2),
    ]
    assert list(
        map(collect_sorted_rows, constraints.split_by_rule(df, rules["short"]))
    ) == [[(None,), ("ab",)], [("abc",)] * 2]
    with pytest.raises(
        constraints.ConstraintError, match="2 rows break short; 1 rows break filled"
    ):
        constraints.enforce_constraints(df, rules)


def test_describe_duplicates_distinguishes_key_conflicts_from_exact_duplicates(table):
    df = table(
        [(1, None), (1, None), (2, "a"), (2, "A"), (2, "a"), (3, "a")],
        "key int, value string",
    )
    assert collect_sorted_rows(constraints.describe_duplicates(df, ["key"])) == [
        (1, 2, 1),
        (2, 3, 2),
    ]


def test_update_where_evaluates_assignments_against_original_values(table):
    df = table([(1, 2), (4, 3), (None, 5)], "low int, high int")
    assignments = {"low": col("high"), "high": col("low")}
    updated_df = updates.update_where(
        df, col("low") > col("high"), assignments, "swapped"
    )
    assert collect_sorted_rows(updated_df) == [
        (None, 5, False),
        (1, 2, False),
        (3, 4, True),
    ]


def test_update_from_leaves_unmatched_rows_unchanged(table):
    target_df = table([(1, "old"), (2, "old")], "key int, value string")
    source_df = table([(1, None)], "key int, new string")
    updated_df = updates.update_from(
        target_df, source_df, ["key"], lit(True), {"value": col("new")}
    )
    assert collect_sorted_rows(updated_df) == [(1, None), (2, "old")]


def test_running_totals_ignore_null_increments(table):
    totals_df = table([(None, 1), ("a", None), ("b", None)], "key string, total bigint")
    increments_df = table(
        [(None, 2), ("a", 5), ("b", None), ("c", 1)], totals_df.schema
    )
    assert collect_sorted_rows(
        updates.merge_running_totals(totals_df, increments_df, ["key"])
    ) == [(None, 3), ("a", 5), ("b", None), ("c", 1)]


def test_stable_row_ids_are_independent_of_input_order(table):
    rows = [(None, 1), (1, None), (1, 1), (1, 1), (2, 1), (1, 2)]
    forward_df, reversed_df = (
        table(ordered_rows, "a int, b int").coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    rows_with_ids = collect_sorted_rows(
        layout.with_stable_row_id(forward_df, "serial").repartition("serial")
    )
    assert rows_with_ids == collect_sorted_rows(
        layout.with_stable_row_id(reversed_df, "serial").repartition("serial")
    )
    assert len({row_id for *_, row_id in rows_with_ids}) == len(rows)


def test_round_robin_buckets_are_balanced_across_many_small_partitions(spark):
    bucket_sizes = Counter(
        collect_sorted_rows(
            spark.range(200, numPartitions=40).select(layout.round_robin_bucket(4))
        )
    )
    assert bucket_sizes == {(bucket,): 50 for bucket in range(4)}
