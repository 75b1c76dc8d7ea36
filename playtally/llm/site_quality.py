"""Document quality scoring with hierarchical empirical Bayes over corpus, host, path and text.

Classifier probabilities are summed per path, per host and over the corpus. Each host's rate of good
documents is shrunk toward the corpus rate, and each path's toward its host's, with prior strengths
estimated from the between-group variance. The path rate is then the prior that a document's own
evidence updates. Each level excludes the child being scored to avoid double-counting evidence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    try_divide,
    try_parse_url,
)

from playtally.llm.corpus import deduplicate_by_key
from playtally.llm.quality_classifier import QualityClassifier, with_features
from playtally.operators.lookups import join_lookup
from playtally.storage.folders import materialize

# Bounds on prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0

# Clamp priors away from 0 and 1 so that a document's own text always affects its score.
_MIN_UNCERTAINTY = 1e-3

_ROW_BYTES = 128


def url_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory in the URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    min_quality: float = 0.5,
    max_examples: int = 100_000,
) -> DataFrame:
    """Compute each document's posterior ``quality`` and ``kept`` flag.

    ``host`` and ``path`` are the grouping keys; for crawled pages use ``url_host`` and
    ``url_section``. The classifier is fitted on at most ``max_examples`` of the ``labels``, while
    site statistics cover all documents. The output also includes ``text_quality``, the raw
    classifier probability, and the leave-one-out ``host_prior`` and ``path_prior``.

    Null text is treated as empty, and a null host or path forms its own group. ``min_quality`` is
    inclusive, so by default all documents are kept when there are no labels. The input is
    deduplicated by ``doc_id``.
    """
    site_docs = docs.select("doc_id", "text", host, path).toDF(
        "doc_id", "text", "host", "path"
    )
    site = struct(struct(col("host").cast("string")).alias("host"), "path").alias(
        "site"
    )
    distinct = deduplicate_by_key(site_docs, prefer=("text", "host", "path"))
    features = materialize(with_features(distinct.select("doc_id", "text", site)))
    classifier = QualityClassifier.fit(features, labels, max_examples)
    log_odds = classifier.log_odds(col("features"))
    scored = features.select(
        "doc_id",
        "site",
        _sigmoid(log_odds).alias("text_quality"),
        (log_odds - classifier.prior_log_odds).alias("evidence"),
    )

    # Sum as decimals so that the result does not depend on task completion order.
    good_sum = F.sum(col("text_quality").cast("decimal(13,12)")).alias("good")
    paths = materialize(scored.groupBy("site").agg(count("*").alias("n"), good_sum))
    paths = paths.withColumn("host", col("site.host"))
    hosts = materialize(_sum_counts(paths, ["host"]))
    corpus_n, corpus_good = (
        float(total or 0) for total in _sum_counts(hosts, []).first()
    )
    host_strength = _estimate_prior_strength(
        hosts.withColumns({"parent_n": lit(corpus_n), "parent_good": lit(corpus_good)})
    )
    parents = hosts.toDF("host", "parent_n", "parent_good")
    paths = join_lookup(paths, parents, "host", _estimate_table_bytes(hosts, "host"))
    paths = paths.withColumns(
        {c: col(c).cast("double") for c in ("good", "parent_good")}
    )
    path_strength = _estimate_prior_strength(paths)

    host_prior = _posterior_mean(
        col("parent_good") - col("good"),
        col("parent_n") - col("n"),
        lit((corpus_good + 1) / (corpus_n + 2)),
        host_strength,
    )
    sites = materialize(
        paths.select("site", "n", "good", host_prior.alias("host_prior"))
    )
    path_prior = _posterior_mean(
        col("good") - col("text_quality"),
        col("n") - 1,
        col("host_prior"),
        path_strength,
    )
    quality = _sigmoid(col("evidence") + log(path_prior / (1 - path_prior)))
    return join_lookup(
        scored, sites, "site", _estimate_table_bytes(sites, "site")
    ).select(
        "doc_id",
        "text_quality",
        "host_prior",
        path_prior.alias("path_prior"),
        quality.alias("quality"),
        (quality >= min_quality).alias("kept"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _sum_counts(groups: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return groups.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )


def _estimate_table_bytes(table: DataFrame, key: str) -> int:
    return table.agg(F.sum(octet_length(to_json(key)) + _ROW_BYTES)).first()[0] or 0


def _posterior_mean(
    successes: Column, n: Column, prior: Column, strength: float
) -> Column:
    """Return the clamped beta posterior mean, using ``strength`` as the prior's pseudo-count."""
    rate = (successes + strength * prior) / (n + strength)
    return greatest(lit(_MIN_UNCERTAINTY), least(rate, lit(1 - _MIN_UNCERTAINTY)))


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate beta-binomial prior strength from the variance of group rates around parent rates.

    Uses the method of moments: subtract the expected sampling variance, then derive the intraclass
    correlation from the remainder.
    """
    n = col("n")
    rate = try_divide("parent_good", "parent_n")
    sampling_var = rate * (1 - rate) * (1 - n / col("parent_n"))
    observed_var = n * (col("good").cast("double") / n - rate) ** 2
    correlation = try_divide(
        F.sum(observed_var - sampling_var), F.sum((n - 1) * sampling_var)
    )
    rho = round(groups.agg(correlation).first()[0] or 0.0, 9)
    strength = 1 / rho - 1 if rho > 0 else _STRONGEST_PRIOR
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
