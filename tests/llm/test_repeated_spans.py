"""Test the run-length index and repeated span removal against brute-force reference implementations."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from martwright.llm import queries, repeated_spans
from martwright.llm.corpus import read_table
from martwright.llm.repeated_spans import cut_repeats, remove_repeated_spans
from martwright.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_prose
from tests.support import (
    fail_first_task_attempt,
    collect_sorted_rows,
    get_sample_data_dir,
    disable_broadcast_joins,
)


def reference_remove_spans(texts, length):
    """Yield the number of removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        keep_mask = [True] * len(data)
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                keep_mask[start : start + length] = [False] * length
        yield sum(not is_kept for is_kept, _ in groupby(keep_mask)), bytes(
            compress(data, keep_mask)
        )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00a\xff"), max_size=50).map(bytes),
        min_size=1,
        max_size=4,
    )
)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(passages):
    substring_counts = Counter(
        data[start:end]
        for data in passages
        for start in range(len(data))
        for end in range(start + 1, len(data) + 1)
    )
    expected = [
        sum(
            substring_counts[data[start:end]] > 1
            for end in range(start + 1, len(data) + 1)
        )
        for data in passages
        for start in range(len(data) + 1)
    ]
    assert RunLengthIndex.build(passages).matching_statistics().tolist() == expected


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"ab"), max_size=50).map(bytes), min_size=1, max_size=4
    ),
    st.integers(1, 8),
)
def test_exactly_one_occurrence_of_each_substring_has_no_preceding_match(
    passages, length
):
    windows = [
        data[start : start + length]
        for data in passages
        for start in range(len(data) + 1)
    ]
    first_occurrences = compress(
        windows, RunLengthIndex.build(passages).preceding_matches() < length
    )
    full_windows = {window for window in windows if len(window) == length}
    assert sorted(
        window for window in first_occurrences if window in full_windows
    ) == sorted(full_windows)


def test_duplicate_passages_extend_existing_runs():
    passage = generate_prose(1, 500).encode()
    single_index = RunLengthIndex.build([passage])
    repeated_index = RunLengthIndex.build([passage] * 50)
    assert len(repeated_index.heads) == len(single_index.heads) + 49
    assert sorted(np.repeat(repeated_index.heads, repeated_index.lengths)) == sorted(
        repeated_index.text
    )
    assert repeated_index.matching_statistics().max() == len(passage)


def test_substring_dedup_matches_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.001")
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            span_count,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (span_count, kept_bytes) in zip(
            doc_ids, texts, reference_remove_spans(texts, 400)
        )
    ]
    assert collect_sorted_rows(queries.substring_dedup(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("length", "index_bytes"), [(40, 1_000_000), (40, 200), (1, 100)]
)
def test_span_removal_is_exact_regardless_of_index_size(
    spark, numbered, length, index_bytes
):
    rng = random.Random(4)
    shared_text = generate_prose(1, 30)
    long_text = generate_prose(2, 12_000)
    near_duplicates = [
        shared_text[:offset] + rng.choice("éèx") + shared_text[offset:]
        for offset in rng.choices(range(len(shared_text)), k=40)
    ]
    texts = [
        *near_duplicates,
        long_text,
        long_text[::-1][:4000],
        long_text[30_000:32_500],
        "ab" * 21,
        "c" * 40,
        "d" * 41,
        "é" * 99,
    ]
    texts += ["1" * 20 + "2" * 19 + suffix for suffix in "éè"] + [
        "3" * 20 + "4" * 19 + suffix for suffix in "56"
    ]
    with disable_broadcast_joins(spark):
        actual = remove_repeated_spans(
            fail_first_task_attempt(numbered(texts)), length, index_bytes
        )
        actual = collect_sorted_rows(
            actual.select("doc_id", size("removed_spans"), "kept_bytes")
        )
    assert [row[1:] for row in actual] == list(reference_remove_spans(texts, length))


def test_removes_single_byte_runs_whose_total_size_exceeds_index_capacity(numbered):
    docs_df = numbered(
        f"{chr(0x100 + extra_length)}{'-' * (400 + extra_length)}"
        for extra_length in range(0, 6000, 4)
    )
    assert remove_repeated_spans(docs_df).filter(F.length("kept_bytes") > 2).isEmpty()


def test_many_periodic_texts_are_not_split_into_single_windows(numbered, monkeypatch):
    # Synthetic spam: one repeated phrase, truncated to more distinct lengths than fit in a single index.
    texts = [
        ("Do re mi. " * 400)[: 3000 + extra_length] + chr(0x100 + extra_length)
        for extra_length in range(600)
    ]
    original_bucketed_passages = repeated_spans._bucketed_passages
    passage_counts = []

    def spy_bucketed_passages(*args):
        passages_df = original_bucketed_passages(*args)
        passage_counts.append(passages_df.count())
        return passages_df

    monkeypatch.setattr(repeated_spans, "_bucketed_passages", spy_bucketed_passages)
    actual = collect_sorted_rows(
        remove_repeated_spans(numbered(texts)).select(
            "doc_id", size("removed_spans"), "kept_bytes"
        )
    )
    assert [row[1:] for row in actual] == list(reference_remove_spans(texts, 400))
    assert len(passage_counts) > 1 and sum(passage_counts) < 3 * len(texts)


def test_remove_repeated_spans_handles_edge_cases(awkward_docs, no_docs):
    actual = collect_sorted_rows(
        remove_repeated_spans(awkward_docs).drop("removed_spans")
    )
    assert len(actual) == 10
    for doc_id, text, *other_values, kept_bytes in actual:
        assert other_values[3:] == CONFLICTING_COLUMN_NAMES and kept_bytes == (
            b"" if doc_id == 5 else (text or "").encode()
        )
    assert remove_repeated_spans(no_docs).count() == 0


def test_cut_repeats_respects_utf8_character_boundaries(numbered):
    # The characters before the shared text have the same trailing byte; those after it have the same leading bytes.
    shared_text = generate_prose(1, 10)
    docs_df = numbered(
        [f"aé{shared_text}𝔘b", f"cũ{shared_text}𝔙d", shared_text, "é untouched"]
    )
    assert collect_sorted_rows(cut_repeats(docs_df, 40)) == [
        (0, "ab"),
        (1, "cd"),
        (2, ""),
        (3, "é untouched"),
    ]


def test_cut_repeats_handles_edge_cases(awkward_docs, no_docs):
    expected_df = awkward_docs.withColumn(
        "text", when(col("doc_id") == 5, "").otherwise(col("text"))
    )
    assert collect_sorted_rows(cut_repeats(awkward_docs)) == collect_sorted_rows(
        expected_df
    )
    assert cut_repeats(no_docs).count() == 0
