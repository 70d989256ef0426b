"""Tests that sharding co-locates linked documents while keeping shards balanced."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from martwright.llm import queries
from martwright.llm.sharding import assign_shards, build_links
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.support import (
    fail_first_task_attempt,
    collect_sorted_rows,
    get_sample_data_dir,
    disable_broadcast_joins,
)

LINK_SCHEMA = "doc_id bigint, other_id bigint"


def assert_contiguous_slots(sharded_df):
    slots = collect_sorted_rows(sharded_df.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot)
        for shard, row_count in shard_sizes.items()
        for slot in range(row_count)
    ]


def test_balanced_shards_colocates_duplicate_texts_and_balances_load(spark):
    sharded_df = queries.balanced_shards(spark, get_sample_data_dir("sf0.01"))
    loads = [
        load for _, load in collect_sorted_rows(sharded_df.groupBy("shard").sum("size"))
    ]
    assert loads == pytest.approx([sum(loads) / 8] * 8, rel=0.02)
    assert (
        sharded_df.groupBy("text_crc32", "size")
        .agg(count_distinct("shard").alias("n"))
        .filter("n > 1")
        .isEmpty()
    )
    assert_contiguous_slots(sharded_df)


def test_full_shards_swap_documents_to_reduce_cross_shard_links(table, numbered):
    rng = random.Random(2)
    links = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(600)
        for _ in range(3)
    ]
    sharded_df = assign_shards(
        fail_first_task_attempt(numbered(["text"] * 600)),
        table(links, LINK_SCHEMA),
        4,
        slack=0.05,
        max_rounds=8,
    )
    shard_by_doc_id = dict(collect_sorted_rows(sharded_df.select("doc_id", "shard")))
    assert sum(
        shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in links
    ) < 0.15 * len(links)
    assert (
        len(shard_by_doc_id) == 600
        and max(Counter(shard_by_doc_id.values()).values()) <= 150 * 1.05
    )


def test_skewed_group_fills_a_shard_without_exceeding_capacity(spark, numbered):
    docs_df = numbered(
        "same" if doc_id % 3 == 0 else f"{doc_id:04d}" for doc_id in range(2400)
    )
    with disable_broadcast_joins(spark):
        sharded_df = assign_shards(docs_df, build_links(docs_df, col("text")), 8)
        assert collect_sorted_rows(sharded_df.groupBy("shard").count()) == [
            (shard, 300) for shard in range(8)
        ]
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                sharded_df.filter("text = 'same'").groupBy("shard").count()
            )
        )
        > 290
    )


def test_handles_edge_case_rows_and_empty_input(table, awkward_docs, no_docs):
    links_df = table([(1, 2), (1, 2), (2, 2), (5, 6), (3, None), (3, 99)], LINK_SCHEMA)
    sharded_df = assign_shards(
        awkward_docs.withColumn("shard", lit("old")), links_df, 3
    )
    assert sharded_df.columns[5:] == [*CONFLICTING_COLUMN_NAMES, "shard", "slot"]
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        awkward_docs
    )
    assert sharded_df.filter("doc_id IN (1, 2)").select("shard").distinct().count() == 1
    assert_contiguous_slots(sharded_df)
    assert assign_shards(no_docs, build_links(no_docs, col("text")), 3).count() == 0
