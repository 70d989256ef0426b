"""Test benchmark leak detection against a reference edit distance. The items and their edited copies are synthetic."""

import random
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import decontamination, edit_search, queries
from martwright.llm.corpus import KEY, read_table
from martwright.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    build_leak_report,
)
from martwright.llm.edit_search import ItemIndex, least_edits, estimate_num_walks
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_prose, generate_words
from tests.support import collect_sorted_rows, get_sample_data_dir

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_min_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert least_edits(item, text) == reference_min_edit_distance(item, text)


def test_finds_edited_copies_at_target_recall_without_false_positives(table, numbered):
    rng = random.Random(5)
    items = [generate_words(seed, rng.randint(5, 90)) for seed in range(40)] + [
        ["ha"] * 12
    ]
    texts = []
    for doc_id in range(410):
        edited_item = list(items[doc_id % 41])
        for _ in range(len(edited_item) // 5 + (doc_id > 350) * 3):
            position, (num_deleted, num_inserted) = rng.randrange(
                len(edited_item)
            ), rng.choice([(1, 0), (0, 1), (1, 1)])
            edited_item[position : position + num_deleted] = ["other"] * num_inserted
        texts.append(
            generate_words(1000 + doc_id, doc_id % 3 * 9)
            + edited_item
            + generate_words(2000 + doc_id, doc_id % 4 * 9)
        )
    distances = [
        (doc_id, doc_id % 41, reference_min_edit_distance(items[doc_id % 41], text))
        for doc_id, text in enumerate(texts)
    ]
    expected = {
        (doc_id, item_id, edits)
        for doc_id, item_id, edits in distances
        if edits <= len(items[item_id]) // 5
    }

    benchmark = table(enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    leaks = find_leaks(numbered(map(" ".join, texts)), benchmark, block_bytes=8000)
    actual = set(collect_sorted_rows(leaks.select(f"{KEY}.doc_id", "item_id", "edits")))
    assert actual <= expected and 350 < len(expected) < 400
    assert len(actual) >= 0.98 * len(expected)


def test_alignment_count_is_bounded_for_items_sharing_a_template():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 2**64, (1000, 40), np.uint64)
    items[:, :28] = items[0, :28]
    leaked_items = items[:50].copy()
    leaked_items[1::2, 35] = 1
    index = ItemIndex(list(items), {40: (8, estimate_num_walks(40, 8, 0.99))})
    with mock.patch.object(
        edit_search, "least_edits", wraps=least_edits
    ) as least_edits_spy:
        matches = sorted(
            index.matches(
                leaked_items.ravel(), np.array([0, 40, 40, leaked_items.size])
            )
        )
    assert matches == [
        (2 if item_id else 0, item_id, item_id % 2) for item_id in range(50)
    ]
    assert least_edits_spy.call_count <= 4 * len(leaked_items)


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(table, numbered):
    item = generate_words(1, 20)
    texts = [
        " ".join(item[:10]),
        " ".join(item[10:]),
        "“" + "” —\n".join(item).upper(),
        " ".join(item[::-1]),
    ]
    docs = numbered(texts).coalesce(1)
    report = build_leak_report(
        docs, find_leaks(docs, table([(7, " ".join(item))], BENCHMARK_SCHEMA))
    )
    assert collect_sorted_rows(report) == [
        (0, False, [], None),
        (1, False, [], None),
        (2, True, [7], 0),
        (3, False, [], None),
    ]


def test_finds_items_in_scripts_without_spaces(table, numbered):
    rng = random.Random(6)
    characters = [*map(chr, range(0x3041, 0x3090)), *map(chr, range(0x4E00, 0x9FA0, 7))]
    item, prefix, suffix = ("".join(rng.choices(characters, k=40)) for _ in range(3))
    texts = [
        prefix + item + suffix,
        f"{prefix}{item[:20]}、{item[21:]}abc",
        prefix + suffix,
        item[::-1],
    ]
    leaks = find_leaks(numbered(texts), table([(7, item)], BENCHMARK_SCHEMA))
    assert collect_sorted_rows(leaks.select(f"{KEY}.doc_id", "edits")) == [
        (0, 0),
        (1, 1),
    ]


def test_finds_every_excerpt_of_twice_the_chunk_length(table, numbered):
    item = generate_words(1, 90)
    docs = numbered(
        [
            *(
                f"{generate_prose(2)} {' '.join(item[start : start + 30])} {generate_prose(3)}"
                for start in range(61)
            ),
            generate_prose(2),
        ]
    )
    benchmark = table([(7, " ".join(item))], BENCHMARK_SCHEMA)
    assert find_leaks(docs, benchmark).isEmpty()
    assert collect_sorted_rows(
        find_leaks(docs, benchmark, part_words=15).select(f"{KEY}.doc_id")
    ) == list(zip(range(61)))


def test_blocks_contain_each_item_once_and_respect_size_limit(table):
    items = [(seed, generate_prose(seed, 10 + seed % 50)) for seed in range(100)]
    blocks = [
        collect_sorted_rows(block)
        for block in decontamination._iter_item_blocks(
            table(items, BENCHMARK_SCHEMA), 3000
        )
    ]
    assert sorted(item for block in blocks for item in block) == items
    for block in blocks:
        sizes = [len(text.encode()) + 8 for _, text in block]
        assert sum(sizes) - max(sizes) < 3000


def test_query_finds_every_verbatim_copy(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs, items = (
        collect_sorted_rows(read_table(spark, data_dir, name))
        for name in ("documents", "benchmark")
    )
    verbatim_matches = {
        (doc[0], item_id) for doc in docs for item_id, text in items if text in doc[1]
    }
    actual = {
        (row[0], item_id)
        for row in collect_sorted_rows(queries.benchmark_leaks(spark, data_dir))
        for item_id in row[2]
    }
    assert (
        verbatim_matches
        and verbatim_matches <= actual
        and len(actual) < 1.2 * len(verbatim_matches)
    )


def test_handles_edge_cases_and_empty_input(table, awkward_docs, no_docs):
    long_doc_suffix = " ".join(generate_words(4, 200_000)[-20:])
    items = [
        (1, long_doc_suffix),
        (1, long_doc_suffix),
        (None, generate_prose(5)),
        (3, generate_prose(7)),
        (4, None),
        (5, ""),
        (6, generate_prose(6, 4)),
    ]
    items.append((7, f"{generate_prose(9, 20_000)} {generate_prose(4, 200)}"))
    benchmark = table(items, BENCHMARK_SCHEMA)
    leaks = find_leaks(awkward_docs, benchmark)
    assert collect_sorted_rows(leaks.select(f"{KEY}.doc_id", "item_id")) == [
        (4, 1),
        (4, 7),
        (5, None),
        (6, 3),
    ]
    clean_rows = collect_sorted_rows(drop_contaminated(awkward_docs, leaks))
    assert [row[0] for row in clean_rows] == [None, None, 1, 2, 3, 6] and clean_rows[
        -1
    ][1] == generate_prose(6)
    assert list(clean_rows[0][5:]) == CONFLICTING_COLUMN_NAMES
    assert (
        find_leaks(no_docs, benchmark).count()
        == find_leaks(awkward_docs, table([], BENCHMARK_SCHEMA)).count()
        == 0
    )
