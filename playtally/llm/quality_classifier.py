"""A logistic regression classifier that predicts document quality from text statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    get,
    length,
    lit,
    log,
    log1p,
    pmod,
    regexp_count,
    size,
    split,
    sqrt,
    transform,
    xxhash64,
)

from playtally.functions.once import evaluate_once
from playtally.llm.corpus import text_or_empty, words

# Character classes whose per-word frequencies are used as features.
_CHARACTER_CLASSES = (r"\p{Lu}", r"\d", r"[.,;:。，]", r"[#*$%&|<>!?^~=_{}]")

_RIDGE_PENALTY = 0.1
_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-8


def with_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``features`` for length, diversity and character class frequencies."""
    text, text_words = col("text"), col("words")
    n_words = size(text_words) + 1
    bigram_hashes = transform(
        text_words, lambda word, i: xxhash64(word, get(text_words, i + 1))
    )
    lines = split(text, "\n")

    def distinct_ratio(values: Column) -> Column:
        return (size(array_distinct(values)) + 1) / n_words

    features = array(
        log(n_words),
        1 / sqrt(n_words),
        log1p(length(text) / n_words),
        distinct_ratio(text_words),
        distinct_ratio(bigram_hashes),
        size(array_distinct(lines)) / size(lines),
        *(
            log1p(regexp_count(text, lit(pattern)) / n_words)
            for pattern in _CHARACTER_CLASSES
        ),
    )
    return (
        docs.withColumn("text", text_or_empty())
        .withColumn("words", evaluate_once(words(text)))
        .withColumn("features", features)
        .drop("text", "words")
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Linear model of the log odds that a document is high quality."""

    intercept: float
    weights: tuple[float, ...]
    prior_log_odds: float

    @classmethod
    def fit(
        cls, doc_features: DataFrame, labels: DataFrame, max_examples: int
    ) -> QualityClassifier:
        """Fit on at most ``max_examples`` labeled documents, sampled by a hash of their ids.

        ``labels`` has ``doc_id`` and ``quality``. Values other than 0 and 1 are ignored, and
        conflicting labels resolve to 0. Without examples of both classes, no weights can be learned
        and every document gets the smoothed positive rate, which is 0.5 if there are no examples.
        """
        valid_labels_df = (
            labels.select("doc_id", col("quality").cast("double"))
            .filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
        )
        labeled_df = doc_features.join(valid_labels_df, "doc_id")
        sample_key = pmod(xxhash64("doc_id"), lit(max(1, labeled_df.count())))
        examples = (
            labeled_df.filter(sample_key < max_examples)
            .orderBy(sample_key, "doc_id")
            .limit(max_examples)
            .select("features", "quality")
            .toArrow()
        )
        targets = examples["quality"].to_numpy()
        prior_log_odds = math.log(
            (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
        )
        if len(np.unique(targets)) < 2:
            return cls(prior_log_odds, (), prior_log_odds)
        values = examples["features"].combine_chunks().flatten().to_numpy()
        intercept, weights = _fit_logistic_regression(
            values.reshape(len(targets), -1), targets
        )
        return cls(intercept, weights, prior_log_odds)

    def log_odds(self, features: Column) -> Column:
        """Return the log odds that a document with these features is high quality."""
        terms = (weight * features[i] for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.intercept))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, tuple]:
    """Fit the intercept and weights by Newton's method, with an L2 penalty on standardized features."""
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack((np.ones(len(features)), (features - mean) / std))

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - targets) + _RIDGE_PENALTY * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < _TOLERANCE:
            coefficients = weights[1:] / std
            return float(weights[0] - coefficients @ mean), tuple(coefficients.tolist())
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError("The quality classifier did not converge.")
