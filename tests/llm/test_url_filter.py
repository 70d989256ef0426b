"""Tests for URL rule matching, and for the language models against a Python reference. All URLs are fictitious."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from martwright.llm.recipe import URL_RULES
from martwright.llm.url_filter import UrlRule, classify_urls
from tests.llm.corpora import generate_words
from tests.support import collect_sorted_rows, disable_broadcast_joins

SITE_RULES = [UrlRule("allow", "good.example"), UrlRule("block", "bad.example")]


def generate_site_urls(host, topics, count):
    slugs = generate_words(len(host), count)
    return [
        f"https://{host}/{topics[i % len(topics)]}/{slug}-{i}"
        for i, slug in enumerate(slugs)
    ]


def test_longest_matching_rule_takes_precedence(table):
    expected = {
        "HTTP://Www.Example.ORG/es/x?q=/y#z": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "a://com/de/b://c": ("com", "/de/b://c", "com/de/", "block"),
        "http://É.org?/x": ("É.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        "http://a.net/" + "𝔘x" * 100_000: ("a.net", "/" + "𝔘x" * 100_000, None),
    }
    pages_df = table(
        [(url, "old", "kept") for url in expected] * 2,
        "url string, verdict string, serial string",
    )
    classified_rows = collect_sorted_rows(
        classify_urls(pages_df, URL_RULES).select(
            "serial", "url", "host", "path", "rule", "verdict"
        )
    )
    assert len(classified_rows) == 2 * len(expected)
    for passthrough_value, url, *actual in classified_rows:
        assert passthrough_value == "kept" and actual[-1] in ("allow", "block")
        assert tuple(actual[: len(expected[url])]) == expected[url]


def test_unmatched_urls_are_classified_by_character_ngrams(table):
    benign_topics = ["docs/guide", "news/science", "wiki/history"]
    spam_topics = ["casino-jackpot", "cheap-pills", "free-bets"]
    matched_urls = generate_site_urls(
        "good.example", benign_topics, 200
    ) + generate_site_urls("bad.example", spam_topics, 200)
    pages_df = table(
        zip(
            matched_urls
            + generate_site_urls("x.example", benign_topics, 50)
            + generate_site_urls("xx.example", spam_topics, 50)
        ),
        "url string",
    )
    unmatched_df = classify_urls(pages_df, SITE_RULES).filter("rule IS NULL")
    verdict_counts = collect_sorted_rows(
        unmatched_df.groupBy("host", "verdict").count()
    )
    assert verdict_counts == [("x.example", "allow", 50), ("xx.example", "block", 50)]


def test_labeled_examples_train_the_model_and_rules_take_precedence(table):
    examples = [
        (url, "allow")
        for url in generate_site_urls("a.example", ["docs/guide", "wiki/history"], 200)
    ]
    examples += [
        (url, "block")
        for url in generate_site_urls(
            "bb.example", ["casino-jackpot", "cheap-pills"], 200
        )
    ]
    examples += [
        (None, "block"),
        ("http://c.example/", None),
        ("http://d.example/", "unsure"),
        (examples[-1][0], "allow"),
    ]
    unseen_urls = generate_site_urls(
        "x.example", ["docs/guide"], 30
    ) + generate_site_urls("xx.example", ["casino-jackpot"], 30)
    pages_df = table(
        zip([*unseen_urls, "https://good.example/casino-jackpot/"]), "url string"
    )
    classified_df = classify_urls(
        pages_df, SITE_RULES, examples=table(examples, "url string, verdict string")
    )
    verdict_counts = collect_sorted_rows(
        classified_df.groupBy("host", "verdict").count()
    )
    assert verdict_counts == [
        ("good.example", "allow", 1),
        ("x.example", "allow", 30),
        ("xx.example", "block", 30),
    ]


def test_log_likelihood_ratios_match_reference_witten_bell_model(spark, table):
    urls = (
        generate_site_urls("good.example", ["a"], 30)
        + generate_site_urls("bad.example", ["b"], 20)
        + ["ftp://other/é𝔘"]
    )
    pages_df = table(zip(urls), "url string")
    training_urls = [
        url
        for (url,) in collect_sorted_rows(
            pages_df.filter(pmod(xxhash64("url"), lit(5)) != 0)
        )
    ]

    def extract_ngrams(url):
        padded = f"\x02\x02{url}\x03"
        return [
            [
                (padded[pos - context_length : pos], padded[pos])
                for context_length in range(3)
            ]
            for pos in range(2, len(padded))
        ]

    models = {"bad": defaultdict(Counter), "good": defaultdict(Counter)}
    for label, model in models.items():
        for context, next_char in (
            ngram
            for url in training_urls
            if f"//{label}" in url
            for ngrams in extract_ngrams(url)
            for ngram in ngrams
        ):
            model[context][next_char] += 1

    def log_likelihood(model, ngrams):
        probability = 1 / 256
        for context, next_char in ngrams:
            if (counts := model[context]) and sum(
                class_model[context].total() for class_model in models.values()
            ) >= 3:
                probability = (counts[next_char] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    with disable_broadcast_joins(spark):
        ratio_by_url = dict(
            collect_sorted_rows(
                classify_urls(pages_df, SITE_RULES, order=2).select("url", "ratio")
            )
        )
    for url in urls:
        log_ratios = [
            log_likelihood(models["bad"], ngrams)
            - log_likelihood(models["good"], ngrams)
            for ngrams in extract_ngrams(url)
        ]
        assert ratio_by_url[url] == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-5
        )


def test_unmatched_urls_are_allowed_without_training_examples(table):
    classified_df = classify_urls(table([("http://a.net/",)], "url string"), [])
    assert collect_sorted_rows(
        classified_df.select("verdict", "block_probability")
    ) == [("allow", None)]
    assert classify_urls(table([], "url string"), URL_RULES).count() == 0
