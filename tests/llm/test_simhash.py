"""Tests for SimHash fingerprints, anchor covering and connected components against brute-force references."""

import random
from functools import reduce
from operator import xor
from unittest import mock

import pytest
import xxhash
from pyspark.sql.functions import collect_list

from martwright.llm import anchor_covering, queries
from martwright.llm.anchor_covering import choose_blocks, find_similarity_edges
from martwright.llm.components import connected_components
from martwright.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_prose, generate_words
from tests.support import (
    fail_first_task_attempt,
    collect_sorted_rows,
    disable_broadcast_joins,
)


def reference_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, distance):
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((left ^ right) % 2**64).bit_count() <= distance
    ]


def find_connected_components(edges):
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, [node]) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}


def test_simhash_dedup_matches_brute_force(spark, numbered, tmp_path):
    words = generate_words(0, 1500)
    texts = [" ".join(words[start : start + 1200]) for start in range(0, 300, 6)] + [
        generate_prose(seed) for seed in range(20)
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "oNE\v",
        "É a",
        "é a",
        "a\xa0b c",
        "a b c d",
        "a b c d e",
        "x " * 70_000,
    ]
    numbered(texts).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = [reference_fingerprint(text) for text in texts]
    component_by_fingerprint = {
        value: component
        for component in find_connected_components(
            find_pairs_within_distance(fingerprints, 4)
        )
        for value in component
    }
    component_ids = [
        min(map(fingerprints.index, component_by_fingerprint.get(value, [value])))
        for value in fingerprints
    ]
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert (
        component_by_fingerprint
        and [
            row[:3]
            for row in collect_sorted_rows(queries.simhash_dedup(spark, str(tmp_path)))
        ]
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "planned_for", "tile_size"),
    [(4, 1, 2048), (4, 1, 3), (4, 10**11, 2048), (1, 1, 8), (7, 1, 64)],
)
def test_anchor_covering_preserves_connected_components(
    spark, table, monkeypatch, distance, planned_for, tile_size
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return reduce(xor, (1 << bit for bit in rng.sample(range(64), num_bits)), value)

    centres = [rng.getrandbits(64) for _ in range(200)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, distance + i % 4 // 3)
            for i, centre in enumerate(centres)
        ),
    }
    fingerprints = [
        value - 2**63
        for value in fingerprints
        | {flip_random_bits(0, rng.randint(0, distance + 3)) for _ in range(80)}
    ]
    monkeypatch.setattr(
        anchor_covering,
        "choose_blocks",
        lambda *_: choose_blocks(distance, planned_for),
    )
    with disable_broadcast_joins(spark):
        edges = collect_sorted_rows(
            find_similarity_edges(
                table(zip(fingerprints * 2), "fingerprint bigint"), distance, tile_size
            )
        )
    assert find_connected_components(edges) == find_connected_components(
        find_pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize(("distance", "count"), [(2, 400), (3, 2500)])
def test_dense_cluster_uses_meet_in_the_middle_instead_of_tiling(
    table, distance, count
):
    fingerprints = [
        value << 40
        for value in random.Random(1).sample(range(2 ** (5 + 6 * distance)), count)
    ]
    with mock.patch.object(
        anchor_covering, "_halfway_links", wraps=anchor_covering._halfway_links
    ) as halfway_links_spy:
        edges = collect_sorted_rows(
            find_similarity_edges(
                table(zip(fingerprints), "fingerprint bigint"), distance, tile_size=1
            )
        )
    assert (
        halfway_links_spy.called
        and find_connected_components(edges)
        == find_connected_components(find_pairs_within_distance(fingerprints, distance))
        != set()
    )


def test_larger_corpus_uses_wider_blocks():
    assert [(block.width, block.threshold) for block in choose_blocks(4, 10**6)] == [
        (22, 1),
        (21, 1),
        (21, 0),
    ]
    assert [(block.width, block.threshold) for block in choose_blocks(4, 10**11)] == [
        (32, 2),
        (32, 1),
    ]


def test_connected_components_handles_chain_and_star_graphs_across_tasks(table):
    edges = (
        [(node, node + 1) for node in range(600)]
        + [(-1, -leaf) for leaf in range(2, 300)]
        + [(900, 901)] * 2
    )
    components_df = connected_components(
        fail_first_task_attempt(table(edges, "a bigint, b bigint")), edges_per_task=60
    )
    members = collect_sorted_rows(
        components_df.groupBy("component").agg(collect_list("node"))
    )
    assert {frozenset(nodes) for _, nodes in members} == find_connected_components(
        edges
    )
    assert all(component in nodes for component, nodes in members)


def test_handles_edge_case_rows_and_empty_input(awkward_docs, no_docs):
    group_counts_df = (
        find_near_duplicates(awkward_docs).groupBy("component_id", "group_size").count()
    )
    assert collect_sorted_rows(group_counts_df) == [
        (None, 1, 1),
        (1, 4, 4),
        (4, 1, 1),
        (5, 2, 2),
        (6, 1, 2),
    ]
    deduplicated_rows = collect_sorted_rows(drop_near_duplicates(awkward_docs))
    assert [row[0] for row in deduplicated_rows] == [None, 1, 4, 5, 6, 6] and list(
        deduplicated_rows[0][5:]
    ) == CONFLICTING_COLUMN_NAMES
    unique_ids_df = awkward_docs.filter("doc_id < 4 OR source = 'src16'")
    assert collect_sorted_rows(
        drop_near_duplicates(unique_ids_df).select("doc_id")
    ) == [(None,), (1,)]
    assert drop_near_duplicates(no_docs).count() == 0
