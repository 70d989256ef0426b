"""Document quality classifier based on a Bradley-Terry ranking model with a quantile threshold.

A document's raw score is a weighted sum of its expanded text features, and one document is preferred to another
with probability ``sigmoid(raw score - other raw score)``. The weights minimise the logistic loss on the
feature differences of preference pairs. This only determines a ranking, so the decision threshold is then
set at a quantile of the raw scores of the whole corpus.

Scores depend only on the text. Null texts are scored as empty, long texts are not truncated, and identical
texts score the same, so duplicate rows are accepted or rejected together. Empty input yields empty output.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    pmod,
    tanh,
    xxhash64,
)

from martwright.llm.corpus import pack_documents, unpack_documents, text_or_empty
from martwright.llm.text_features import FEATURES, text_features
from martwright.operators.frames import create_literal_df
from martwright.operators.joins import skew_aware_join
from martwright.scratch import materialize

ACCEPT_THRESHOLD = 0.7
# Each feature expands to one term per scale, saturating at that scale, so a linear model can fit nonlinear effects.
_FEATURE_SCALES = (0.02, 0.1, 0.5)
_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 30
_HISTOGRAM_BINS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Weights of the expanded features, and the minimum raw score (``bar``) for a document to be accepted."""

    weights: tuple[float, ...]
    bar: float

    def score(self, features: Column) -> Column:
        """Return a score between 0 and 1 that increases with the raw score and equals ``ACCEPT_THRESHOLD`` at ``bar``."""
        return ACCEPT_THRESHOLD / (
            ACCEPT_THRESHOLD
            + (1 - ACCEPT_THRESHOLD)
            * exp(self.bar - _raw_score(self.weights, features))
        )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for every row, materialized so that fitting never rereads the texts."""
    return materialize(
        docs.select("doc_id", text_features(text_or_empty()).alias("features")),
        "quality-features",
    )


def fit_to_labels(
    features_df: DataFrame, labels: DataFrame, max_pairs: int = 20_000
) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) by pairing positive and negative examples.

    The weights are fitted on at most ``max_pairs`` pairs. The threshold is the corpus quantile that
    minimises misclassifications over all labels. Labels that are null, conflicting or match no
    document are ignored. If either class is missing, every document is accepted.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = materialize(
        valid_labels.filter("quality IN (0, 1)").join(
            features_df.select("doc_id").distinct(), "doc_id"
        ),
        "labels",
    )
    pos_ids, neg_ids = (
        _sample_deterministic(
            valid_labels.filter(col("quality") == label).select("doc_id"), max_pairs
        )[:, 0]
        for label in (1, 0)
    )
    draws = np.random.default_rng(0).random(
        (2, min(max_pairs, len(pos_ids) * len(neg_ids)))
    )
    pairs = np.column_stack(
        [
            ids[(draw * len(ids)).astype(int)]
            for ids, draw in zip((pos_ids, neg_ids), draws)
        ]
    )
    weights = _fit_weights(features_df, pairs)

    histogram = _ScoreHistogram(
        skew_aware_join(features_df, valid_labels, ["doc_id"], "left"), weights
    )
    return QualityModel(
        weights, histogram.quantile(histogram.share_of_bad() if len(pairs) else 0.0)
    )


def fit_to_preferences(
    features_df: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_pairs: int = 20_000,
) -> QualityModel:
    """Fit a model to at most ``max_pairs`` (``winner_id``, ``loser_id``) pairs, rejecting the bottom ``reject_share``.

    Pairs are deduplicated, and those with a null or unknown id are ignored.
    """
    pairs = _sample_deterministic(
        preferences.select("winner_id", "loser_id").dropna().distinct(), max_pairs
    )
    weights = _fit_weights(features_df, pairs)
    histogram = _ScoreHistogram(features_df.withColumn("quality", lit(None)), weights)
    return QualityModel(weights, histogram.quantile(reject_share))


def score_documents(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and the ``accepted`` flag for every row of ``features_df``."""
    scored = features_df.select("doc_id", model.score(col("features")).alias("score"))
    return scored.withColumn("accepted", col("score") >= ACCEPT_THRESHOLD)


def filter_accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the accepted rows, preserving all columns regardless of name. Features are computed on the fly."""
    features_df = pack_documents(docs, text_features(text_or_empty()).alias("features"))
    return unpack_documents(
        features_df.filter(model.score(col("features")) >= ACCEPT_THRESHOLD)
    )


def _expand_features(features: Column) -> list[Column]:
    return [
        tanh(features[i] / scale)
        for i in range(len(FEATURES))
        for scale in _FEATURE_SCALES
    ]


def _raw_score(weights: Sequence[float], features: Column) -> Column:
    return reduce(
        operator.add,
        (
            term * weight
            for term, weight in zip(_expand_features(features), weights, strict=True)
        ),
    )


def _sample_deterministic(ids: DataFrame, limit: int) -> np.ndarray:
    """Sample at most ``limit`` of the given distinct rows. The result does not depend on partitioning."""
    hash_bucket = pmod(xxhash64(*ids.columns), lit(max(1, ids.count())))
    sampled = (
        ids.filter(hash_bucket < limit)
        .orderBy(hash_bucket, *ids.columns)
        .limit(limit)
        .toArrow()
    )
    return np.column_stack([column.to_numpy() for column in sampled.columns])


def _fit_weights(features_df: DataFrame, pairs: np.ndarray) -> tuple[float, ...]:
    """Minimise the mean logistic loss on winner-minus-loser features by Newton's method, with a small ridge penalty."""
    pair_ids = create_literal_df(
        features_df.sparkSession, zip(np.unique(pairs).tolist()), "doc_id bigint"
    )
    matched = (
        features_df.join(broadcast(pair_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
    )
    ids, *terms = (
        column.to_numpy()
        for column in matched.select(
            "doc_id", *_expand_features(col("features"))
        ).toArrow()
    )
    order = np.argsort(ids)
    winners, losers = order[
        np.searchsorted(ids[order], pairs[np.isin(pairs, ids).all(axis=1)])
    ].T
    terms = np.column_stack(terms)
    diffs = terms[winners] - terms[losers]

    weights = np.zeros(terms.shape[1])
    ridge = _RIDGE_PENALTY * max(1, len(diffs))
    for _ in range(_NEWTON_STEPS):
        error_prob = (1 - np.tanh(diffs @ weights / 2)) / 2
        hessian = (diffs.T * (error_prob * (1 - error_prob))) @ diffs + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, diffs.T @ error_prob - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())


class _ScoreHistogram:
    """Histogram of raw scores: candidate thresholds, with the total, positive and negative counts below each.

    Expanded features lie between 0 and 1, so the weights bound the raw scores and the histogram has a fixed size.
    """

    def __init__(self, labelled_df: DataFrame, weights: Sequence[float]) -> None:
        bin_width = (sum(map(abs, weights)) or 1.0) / _HISTOGRAM_BINS
        histogram = labelled_df.groupBy(
            floor(_raw_score(weights, col("features")) / bin_width).alias("bin")
        ).agg(count("*"), count_if(col("quality") == 1), count_if(col("quality") == 0))
        bins, *counts = np.array(sorted(histogram.collect()) or [(0, 0, 0, 0)]).T
        edges = np.concatenate([[bins[0] - 2], bins, [bins[-1] + 2]])
        self.bars = (edges[:-1] + 1 + edges[1:]) / 2 * bin_width
        self.margins = np.diff(edges)
        self.below, self.good_below, self.bad_below = (
            np.cumsum([0, *column]) for column in counts
        )

    def share_of_bad(self) -> float:
        """Return the rejection rate that misclassifies the fewest labels, breaking ties by the widest margin."""
        errors = self.good_below + self.bad_below[-1] - self.bad_below
        return self.below[np.lexsort([-self.margins, errors])[0]] / self.below[-1]

    def quantile(self, fraction: float) -> float:
        """Return the lowest threshold that comes closest to rejecting ``fraction`` of the documents."""
        return float(
            self.bars[np.argmin(np.abs(self.below - fraction * self.below[-1]))]
        )
