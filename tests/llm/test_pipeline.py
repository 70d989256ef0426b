"""End-to-end tests of the corpus pipeline on injected defects, edge-case rows and empty input."""

from unittest import mock

import pytest

import corpus_pipeline
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_low_quality_text, generate_prose
from tests.support import collect_sorted_rows

BENCHMARK_TEXT = generate_prose(9000, 30)


@pytest.fixture
def corpus(table, tmp_path):
    """Return a helper that writes the documents, labels and benchmark tables and returns their directory."""

    def write_corpus(docs, labels=()):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        table(labels, "doc_id bigint, quality int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        table([(0, BENCHMARK_TEXT)], "item_id bigint, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_expected_documents(spark, table, corpus, tmp_path):
    clean_texts = [generate_prose(seed, 60 + seed) for seed in range(160)]
    texts = [
        *clean_texts,
        f"{generate_prose(500)} {BENCHMARK_TEXT}",
        clean_texts[1],
        clean_texts[2].replace(". ", ".\n"),
        *map(generate_low_quality_text, range(40)),
    ]
    rows = [
        (doc_id, text, "en", "src0" if doc_id % 4 else "src12", len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs = table(rows, DOCUMENT_SCHEMA)
    data_dir = corpus(
        docs,
        [(doc_id, int(doc_id < 163)) for doc_id in range(len(texts)) if doc_id % 3],
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.schema.simpleString()
            == table([], DOCUMENT_SCHEMA).schema.simpleString()
        )
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))
        ]

    assert [
        ids_by_stage["quality"],
        ids_by_stage["near_dedup"],
        ids_by_stage["decontamination"],
    ] == [[*range(n)] for n in (163, 161, 160)]
    assert set(range(0, 160, 4)) < set(ids_by_stage["mixing"]) and len(
        ids_by_stage["mixing"]
    ) == pytest.approx(128, abs=8)
    assert (
        ids_by_stage["sharding"] == ids_by_stage["mixing"]
        and docs.select("shard").distinct().count() == 8
    )


def test_all_stages_handle_edge_case_rows(spark, corpus, awkward_docs):
    sharded = corpus_pipeline.run(spark, corpus(awkward_docs))
    assert sharded.columns == [*awkward_docs.columns, "shard", "slot"]
    assert collect_sorted_rows(sharded.select("doc_id")) == list(
        zip([None, 1, 4, 5, 6, 6])
    )


def test_failed_job_resumes_after_last_completed_stage(
    spark, table, corpus, store, monkeypatch
):
    data_dir = corpus(
        table(
            [
                (
                    doc_id,
                    generate_prose(doc_id),
                    "en",
                    "src1" if doc_id < 4 else None,
                    1,
                )
                for doc_id in range(6)
            ],
            DOCUMENT_SCHEMA,
        )
    )
    even_ids_stage = mock.Mock(
        side_effect=lambda spark, docs, data_dir: docs.filter("doc_id % 2 = 0")
    )

    def run_with_filter(condition):
        stages = [
            ("even", even_ids_stage),
            ("low", lambda spark, docs, data_dir: docs.filter(condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_resumable(spark, data_dir, store)

    with pytest.raises(Exception, match="made-up stop"):
        run_with_filter("assert_true(doc_id < 4, 'made-up stop') IS NULL")
    assert set(
        collect_sorted_rows(
            corpus_pipeline.build_attrition_report(spark, data_dir, store)
        )
    ) == {("src1", 4, 2), (None, 2, 1)}

    assert (
        collect_sorted_rows(run_with_filter("doc_id < 4").select("doc_id"))
        == [(0,), (2,)]
        and even_ids_stage.call_count == 1
    )
    assert set(
        collect_sorted_rows(
            corpus_pipeline.build_attrition_report(spark, data_dir, store)
        )
    ) == {("src1", 4, 2, 2), (None, 2, 1, 0)}
    with pytest.raises(ValueError, match="were computed from"):
        corpus_pipeline.run_resumable(spark, f"{data_dir}/other", store)


def test_empty_input_returns_no_rows(spark, corpus, no_docs):
    assert corpus_pipeline.run(spark, corpus(no_docs)).count() == 0
