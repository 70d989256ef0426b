"""Tests for the quality classifier, evaluated on documents whose labels were not used in training."""

import pytest
from pyspark.sql.functions import avg, col, when

from martwright.llm import quality, queries, recipe
from martwright.llm.corpus import read_table
from martwright.llm.text_features import FEATURES, text_features
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    generate_low_quality_text,
    generate_prose,
)
from tests.support import collect_sorted_rows, get_sample_data_dir

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture
def mixed(numbered):
    """Return 200 documents, of which every fifth is low quality."""
    return numbered(
        generate_prose(seed) if seed % 5 else generate_low_quality_text(seed)
        for seed in range(200)
    )


def test_text_features_match_hand_computed_values(numbered):
    features_df = (
        numbered(["", "Ab Ab!\ngo go\ngo go", "go"])
        .coalesce(1)
        .select(text_features(col("text")))
    )
    features = dict(zip(FEATURES, features_df.collect()[1][0], strict=True))
    assert [
        features[name] * 20 for name in ("capitals", "blanks", "exclamations")
    ] == pytest.approx([2, 3, 1])
    assert (
        features["repeated words"]
        == features["words that repeat the one before"]
        == 3 / 8
    )
    assert features["repeated lines"] == pytest.approx(1 / 5)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    scored_df = queries.quality_classifier(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels")
    is_correct = (col("predicted") == col("quality")).cast("int")
    recalls = collect_sorted_rows(
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(avg(is_correct))
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)

    read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = when(recipe.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(
        queries.quality_classifier(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)


def test_preference_model_ranks_unseen_documents_with_quantile_threshold(table, mixed):
    pairs = [
        (loser_id + offset, loser_id)
        for loser_id in range(0, 60, 5)
        for offset in (1, 2)
    ] + [(1, None), (1, 999)]
    preferences_df = table(pairs, "winner_id bigint, loser_id bigint")
    features_df = quality.extract_features(mixed)
    model = quality.fit_to_preferences(features_df, preferences_df, reject_share=0.2)
    assert collect_sorted_rows(
        quality.filter_accepted(mixed, model).select("doc_id")
    ) == [(doc_id,) for doc_id in range(200) if doc_id % 5]
    strict_model = quality.fit_to_preferences(
        features_df, preferences_df, reject_share=0.75, max_pairs=10
    )
    assert quality.score_documents(features_df, strict_model).filter(
        "accepted"
    ).count() == pytest.approx(50, abs=2)


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1), (2, 1)], [(0, 0), (1, 0), (1, 1), (2, None), (None, 1), (999, 1)]],
)
def test_accepts_all_documents_without_valid_labels_for_both_classes(
    table, mixed, labels
):
    model = quality.fit_to_labels(
        quality.extract_features(mixed), table(labels, LABEL_SCHEMA)
    )
    assert quality.filter_accepted(mixed, model).count() == 200


def test_handles_edge_case_rows_and_empty_input(table, mixed, awkward_docs, no_docs):
    labels_df = table(
        [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(100)] * 2, LABEL_SCHEMA
    )
    model = quality.fit_to_labels(quality.extract_features(mixed), labels_df)
    scored_rows = collect_sorted_rows(
        quality.score_documents(quality.extract_features(awkward_docs), model)
    )
    assert len(scored_rows) == 10 and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    assert len({score for doc_id, score, _ in scored_rows if doc_id in (1, 2)}) == 1
    accepted_rows = collect_sorted_rows(quality.filter_accepted(awkward_docs, model))
    assert [row[0] for row in accepted_rows] == [
        doc_id for doc_id, _, accepted in scored_rows if accepted
    ]
    assert [row[0] for row in accepted_rows].count(5) == 2 and list(
        accepted_rows[0][5:]
    ) == CONFLICTING_COLUMN_NAMES
    assert (
        quality.filter_accepted(
            no_docs, quality.fit_to_labels(quality.extract_features(no_docs), labels_df)
        ).count()
        == 0
    )
