"""Test exact deduplication against SQL and pure-Python reference implementations."""

import random
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import length

from martwright.llm import queries
from martwright.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from martwright.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.support import (
    fail_first_task_attempt,
    sort_rows,
    collect_sorted_rows,
    get_sample_data_dir,
    disable_broadcast_joins,
)

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert collect_sorted_rows(
        queries.exact_dedup(spark, data_dir)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: length(text) % 3], ids=["sound", "colliding"]
)
def test_groups_are_exact_despite_hash_collisions_and_task_retries(
    spark, numbered, digest
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab \t\n\v\f\r\xa0", k=rng.randint(0, 4)))
        for _ in range(600)
    ] + ["hot"] * 300
    rng.shuffle(texts)
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text)].append(doc_id)

    with disable_broadcast_joins(spark):
        actual = find_exact_duplicates(
            fail_first_task_attempt(numbered(texts).repartition(5)),
            fan_in=2,
            digest=digest,
        )
        expected = [
            (doc_id, ids[0], len(ids), doc_id == ids[0])
            for ids in ids_by_text.values()
            for doc_id in ids
        ]
        assert collect_sorted_rows(actual.select(*DECISION_COLUMNS)) == sort_rows(
            expected
        )


def test_handles_edge_cases_and_empty_input(awkward_docs, no_docs):
    assert collect_sorted_rows(
        find_exact_duplicates(awkward_docs).select(*DECISION_COLUMNS)
    ) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (6, 6, 1, True),
    ]
    deduplicated_rows = collect_sorted_rows(drop_exact_duplicates(awkward_docs))
    assert [row[0] for row in deduplicated_rows] == [None, 1, 3, 4, 5, 6, 6]
    assert all(list(row[5:]) == CONFLICTING_COLUMN_NAMES for row in deduplicated_rows)
    assert drop_exact_duplicates(no_docs).count() == 0
