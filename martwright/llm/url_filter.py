"""Classify URLs by rules, falling back to two character-level language models when no rule matches.

One Markov model is trained on the URLs that rules or examples allow, and another on those they block. Both
predict a character from up to ``order`` preceding ones, interpolate the orders with Witten-Bell smoothing, and
prune rare contexts, so the effective order varies. A URL's ``ratio`` is its mean per-character log-likelihood
under the blocked model minus that under the allowed model. A fifth of the labelled URLs are held out from
training and used to calibrate the ratio to a probability. Everything runs as DataFrame operations.
"""

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    substr,
    translate,
    var_pop,
    when,
    xxhash64,
)

from martwright.llm.corpus import pack_documents, unpack_documents
from martwright.operators.joins import Lookup, skew_aware_join, star_join
from martwright.scratch import materialize

_VERDICTS = ("allow", "block")
_BEFORE_URL, _AFTER_URL = "\x02", "\x03"
_CALIBRATION_FOLDS = 5
# Log-likelihoods are summed as fixed-point integers, so results do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in _VERDICTS:
            raise ValueError(f"A rule must allow or block, not '{self.verdict}'")

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    order: int = 4,
    min_context_count: int = 3,
    block_threshold: float = 0.5,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``ratio`` and ``block_probability`` to rows with a ``url``.

    The longest matching rule applies, with ties going to a block rule. An unmatched URL is blocked if its
    probability exceeds ``block_threshold``. If the holdout set lacks either label, or its blocked URLs do not
    score higher on average than its allowed ones, the probability is null and unmatched URLs are allowed.

    ``examples`` (``url``, ``verdict``), such as a blocklist of any size, provide additional training data but
    never set a verdict directly. A URL with both labels counts as blocked, and examples with a null URL or any
    other verdict are ignored.

    A null URL is treated as empty; like any URL without ``://``, it has an empty host and path. Long URLs are
    not truncated. URLs are deduplicated for training, but every input row is returned. Existing columns with
    the output names are overwritten, and empty input returns an empty result.
    """
    rules = sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict, rule.name), reverse=True
    )
    packed = pack_documents(
        pages, coalesce(col("url").cast("string"), lit("")).alias("url")
    )
    urls = _distinct_urls(packed, examples).withColumns(
        {"host": _ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    derived_columns = {
        "rule": _first_matching_rule(rules),
        "is_withheld": is_holdout,
        "serial": monotonically_increasing_id(),
    }
    label = (
        when(col("is_rejected"), "block")
        .when(~col("is_rejected"), "allow")
        .otherwise(col("rule.verdict"))
    )
    urls = materialize(
        urls.withColumns(derived_columns)
        .withColumn("label", label)
        .drop("is_rejected"),
        "urls",
    )

    training_label = when(~col("is_withheld"), col("label")).alias("teaches")
    ngrams = urls.select(
        "serial", training_label, explode(_char_ngrams(order)).alias("gram")
    )
    scored_ngrams = skew_aware_join(
        ngrams.drop("teaches"),
        _ngram_log_ratios(ngrams, order, min_context_count),
        ["gram"],
        "left",
    )
    ratios = scored_ngrams.groupBy("serial").agg(
        (F.sum("ratio") / count("*") / _FIXED_POINT_SCALE).alias("ratio")
    )
    scored_urls = materialize(urls.join(ratios, "serial").drop("serial"), "url-ratios")

    probability = _calibrated_probability(scored_urls)
    model_verdict = when(probability > block_threshold, "block").otherwise("allow")
    return unpack_documents(
        skew_aware_join(packed, scored_urls, ["url"]),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", model_verdict),
        ratio=col("ratio"),
        block_probability=probability,
    )


def _distinct_urls(df: DataFrame, examples: DataFrame | None) -> DataFrame:
    """Return each distinct ``url`` in ``df`` and ``examples``. ``is_rejected`` is null unless the URL is an example."""
    urls = df.select("url", lit(None).cast("boolean").alias("is_rejected"))
    if examples is not None:
        valid_examples = examples.filter(
            col("url").isNotNull() & col("verdict").isin(*_VERDICTS)
        )
        urls = urls.union(
            valid_examples.select(col("url").cast("string"), col("verdict") == "block")
        )
    return urls.groupBy("url").agg(F.max("is_rejected").alias("is_rejected"))


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract("url", r"://([^/?#]*)([^?#]*)", group_index)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _first_matching_rule(rules: Iterable[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in rules
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _char_ngrams(order: int) -> Column:
    """Return an n-gram for each URL character and the end marker, including the ``order`` preceding characters."""
    padded = concat(lit(_BEFORE_URL * order), _ascii_lower(col("url")), lit(_AFTER_URL))
    return regexp_extract_all(padded, lit(rf"(?s)(?=(.{{{order + 1}}}))."), 1)


def _ngram_log_ratios(
    ngrams: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Compute the blocked-to-allowed log-likelihood ratio of the last character of each distinct n-gram."""
    ngram_counts = ngrams.groupBy("gram").agg(
        *(count_if(col("teaches") == verdict).alias(verdict) for verdict in _VERDICTS)
    )
    depth = col("depth")
    suffixes = (
        materialize(ngram_counts, "url-grams")
        .withColumn("depth", explode(sequence(lit(0), lit(order))))
        .withColumns(
            {
                "context": substr("gram", order + 1 - depth, depth),
                "next": right("gram", lit(1)),
            }
        )
    )
    transition_counts = suffixes.groupBy("context", "next").agg(
        *(F.sum(verdict).alias(verdict) for verdict in _VERDICTS)
    )
    transition_counts = materialize(
        transition_counts.filter("allow + block > 0"), "url-events"
    )
    contexts = transition_counts.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in _VERDICTS),
        *(
            count_if(col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in _VERDICTS
        ),
    )
    frequent_contexts = contexts.filter(
        col("allow_total") + col("block_total") >= min_context_count
    )

    lookups = [
        Lookup(frequent_contexts, ["context"]),
        Lookup(transition_counts, ["context", "next"], "left"),
    ]
    suffix_counts = star_join(suffixes.drop(*_VERDICTS), lookups).fillna(
        0, list(_VERDICTS)
    )
    level = struct("depth", *_VERDICTS, *frequent_contexts.drop("context").columns)
    levels = suffix_counts.groupBy("gram").agg(
        sort_array(collect_list(level)).alias("levels")
    )
    log_ratio = F.round(
        log(_smoothed_probability("block") / _smoothed_probability("allow"))
        * _FIXED_POINT_SCALE
    ).cast("bigint")
    return materialize(
        levels.select("gram", log_ratio.alias("ratio")), "url-gram-ratios"
    )


def _smoothed_probability(verdict: str) -> Column:
    """Compute the Witten-Bell smoothed probability, starting from a uniform prior.

    The more distinct characters follow a context, the more weight goes to the lower-order estimate.
    """

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        total = level[f"{verdict}_total"]
        num_distinct = level[f"{verdict}_kinds"]
        return when(
            total > 0,
            (level[verdict] + num_distinct * lower_order_prob) / (total + num_distinct),
        ).otherwise(lower_order_prob)

    return aggregate("levels", lit(1 / 256), interpolate)


def _calibrated_probability(scored_urls: DataFrame) -> Column:
    """Map ``ratio`` to a probability with a logistic curve, assuming both classes are normal with a shared variance."""
    holdout = scored_urls.filter(
        col("is_withheld") & col("label").isNotNull() & col("ratio").isNotNull()
    )
    moments = holdout.groupBy("label").agg(
        count("*").alias("urls"),
        avg("ratio").alias("mean"),
        var_pop("ratio").alias("variance"),
    )
    label_stats = sorted(moments.collect())
    if len(label_stats) < 2 or label_stats[1].mean <= label_stats[0].mean:
        return lit(None).cast("double")
    allow, block = label_stats
    pooled_variance = (allow.urls * allow.variance + block.urls * block.variance) / (
        allow.urls + block.urls
    )
    slope = (block.mean - allow.mean) / max(pooled_variance, 1 / _FIXED_POINT_SCALE)
    log_odds = slope * (col("ratio") - (block.mean + allow.mean) / 2) + math.log(
        block.urls / allow.urls
    )
    return F.round(1 / (1 + exp(-log_odds)), 9)
