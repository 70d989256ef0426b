"""Test hierarchical token budget allocation against worked examples, and the sampling that fills the budgets."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from martwright.llm.mixing import MixtureLevel, sample_mixture, plan_budgets
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.support import collect_sorted_rows, disable_broadcast_joins

LEVELS = [MixtureLevel("lang", {"en": 3, "xx": 0}), MixtureLevel("source")]


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        (40, 1, [10, 15, 15]),
        # The small source's shortfall is reallocated to its sibling, not to the other language.
        (120, 1, [30, 20, 70]),
        # Both English sources are exhausted, so the remaining budget goes to the other language.
        (400, 1, [280, 20, 100]),
        (400, 3, [100, 60, 240]),
        (10**15, 1, [1000, 20, 100]),
        (7, 1, [2, 3, 2]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    table, total, max_epochs, expected
):
    leaves = [
        (["de", "a"], 1000),
        (["en", "a"], 20),
        (["en", "b"], 100),
        (["en", "c"], 0),
        (["xx", "a"], 500),
    ]
    available_tokens = table(leaves, "leaf array<string>, supply bigint")
    budgets = plan_budgets(
        available_tokens, LEVELS, total_tokens=total, max_epochs=max_epochs
    )
    assert [budget for *_, budget in collect_sorted_rows(budgets)] == expected


def test_samples_full_epochs_then_seeded_prefix_per_leaf(spark, table):
    rows = [
        (doc_id, "two words", "de" if doc_id < 40 else "en", None)
        for doc_id in range(1000)
    ]
    docs = table(rows, "doc_id bigint, text string, lang string, source string")

    def collect_sample(docs, total_tokens, seed=0):
        return collect_sorted_rows(
            sample_mixture(
                docs, LEVELS, total_tokens=total_tokens, max_epochs=3, seed=seed
            ).select("lang", "epoch", "doc_id")
        )

    mixture = collect_sample(docs, 800)
    assert Counter(row[:2] for row in mixture) == {
        ("de", 0): 40,
        ("de", 1): 40,
        ("de", 2): 20,
        ("en", 0): 300,
    }
    assert mixture != collect_sample(docs, 800, seed=1)
    with disable_broadcast_joins(spark):
        assert set(mixture) < set(collect_sample(docs.repartition(5), 880))


def test_handles_edge_cases_and_empty_input(awkward_docs, no_docs):
    mixture = sample_mixture(
        awkward_docs.withColumn("epoch", lit("old")), LEVELS, scale=2, max_epochs=2
    )
    assert mixture.columns[5:] == [*CONFLICTING_COLUMN_NAMES, "epoch"]
    assert collect_sorted_rows(mixture.filter("epoch = 1").select("doc_id")) == list(
        zip([None, 1, 4, 5, 5, 6, 6])
    )
    assert sample_mixture(no_docs, LEVELS, total_tokens=10).count() == 0
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
