"""End-to-end tests of each corpus command on Parquet files. The texts, addresses, key and credential are synthetic."""

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from martwright.llm.cli import main
from tests.llm.corpora import generate_low_quality_text, generate_prose
from tests.support import collect_sorted_rows


@pytest.fixture
def stored(table, tmp_path):
    """Return a helper that writes rows as a Parquet table and returns its path."""

    def write_parquet(name, rows, schema="doc_id bigint, text string"):
        table(rows, schema).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that runs a command in the test session and reads its output."""
    monkeypatch.setattr("martwright.llm.cli.build_session", lambda name: spark)

    def run_command(command, input_path, *options):
        main([command, input_path, str(tmp_path / "output"), *options])
        return spark.read.parquet(str(tmp_path / "output"))

    return run_command


@pytest.mark.parametrize(
    ("command", "texts", "expected"),
    [
        ("exact-dedup", ["a b", "A b", "a\nb"], ["a b", "A b"]),
        (
            "near-dedup",
            [generate_prose(1), generate_prose(2), generate_prose(1).lower()],
            [generate_prose(1), generate_prose(2)],
        ),
        (
            "cut-repeats",
            [f"<{generate_prose(1)}>", f"({generate_prose(1)})"],
            ["<>", "()"],
        ),
        ("redact-secrets", ["id AKIA0123456789ABCD.", None], ["id <SECRET>.", None]),
    ],
)
def test_single_input_commands(run, stored, command, texts, expected):
    assert collect_sorted_rows(run(command, stored("docs", enumerate(texts)))) == list(
        enumerate(expected)
    )


def test_filter_quality(run, stored):
    docs_path = stored(
        "docs",
        enumerate(
            [
                *map(generate_prose, range(40)),
                *map(generate_low_quality_text, range(40)),
            ]
        ),
    )
    labels_path = stored(
        "labels",
        [(doc_id, int(doc_id < 40)) for doc_id in range(80) if doc_id % 3],
        "doc_id bigint, quality int",
    )
    assert collect_sorted_rows(
        run("filter-quality", docs_path, "--labels", labels_path).select("doc_id")
    ) == list(zip(range(40)))


def test_judge_urls(run, stored):
    expected = [
        ("http://a.example", "allow"),
        ("http://a.example/ads/1", "block"),
        ("http://a.example/x", "allow"),
    ]
    pages_path = stored("pages", [row[:1] for row in expected], "url string")
    verdicts = run(
        "judge-urls", pages_path, "--allow", "A.example", "--block", "a.example/ads/"
    )
    assert (
        collect_sorted_rows(
            verdicts.filter("rule IS NOT NULL").select("url", "verdict")
        )
        == expected
    )


def test_replace_personal_data_requires_non_empty_key(run, stored, tmp_path):
    docs_path = stored("docs", [(0, "Ask jo@example.com")])
    key_file = tmp_path / "key"
    key_file.write_bytes(b"")
    with pytest.raises(ValueError, match="empty"):
        run("replace-personal-data", docs_path, "--key-file", str(key_file))
    key_file.write_bytes(b"made-up key")
    ((_, text, pii_types),) = collect_sorted_rows(
        run("replace-personal-data", docs_path, "--key-file", str(key_file))
    )
    assert text.startswith("Ask ") and "example" not in text and pii_types == ["email"]


def test_decontaminate(run, stored):
    docs_path = stored(
        "docs",
        enumerate([generate_prose(1), f"{generate_prose(2)} {generate_prose(3, 20)}"]),
    )
    benchmark_path = stored(
        "benchmark", [(7, generate_prose(3, 20))], "item_id bigint, text string"
    )
    assert collect_sorted_rows(
        run("decontaminate", docs_path, "--benchmark", benchmark_path)
    ) == [(0, generate_prose(1))]


def test_mix_uses_custom_tokenizer_without_truncation(run, stored, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(3)
    tokenizer.save(tokenizer_path := str(tmp_path / "tokenizer.json"))
    five_tokens, ten_tokens = "ab" * 5, "a" * 10
    rows = [
        (doc_id, *[(five_tokens, "en"), (ten_tokens, "de"), (None, "fr")][doc_id % 3])
        for doc_id in range(150)
    ]
    docs_path = stored("docs", rows, "doc_id bigint, text string, lang string")
    mixture = run(
        "mix",
        docs_path,
        "--level",
        "lang,en=3",
        "--tokens",
        "200",
        "--tokenizer",
        tokenizer_path,
    )
    assert collect_sorted_rows(mixture.groupBy("lang").count()) == [
        ("de", 5),
        ("en", 30),
    ]


def test_shard_partitions_output_and_existing_output_is_not_overwritten(
    run, stored, tmp_path
):
    docs_path = stored("docs", enumerate(map(generate_prose, range(20))))
    assert collect_sorted_rows(
        run("shard", docs_path, "--shards", "2").select("doc_id")
    ) == list(zip(range(20)))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("redact-secrets", docs_path)
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("output/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
