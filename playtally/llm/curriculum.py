"""Data mixing with source weights that vary over the course of training.

Training time is normalized to [0, 1]. A source's *schedule* is a piecewise linear curve that gives
its weight at equally spaced knots. The integral of the schedule determines how many words the
source contributes, and its shape determines when: a document is scheduled at the time the source's
cumulative demand reaches the document's midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    forall,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from playtally.llm.corpus import deduplicate_by_key, text_or_empty, words
from playtally.llm.offsets import with_offsets
from playtally.operators.lookups import join_lookup
from playtally.operators.ordering import with_row_index
from playtally.storage.folders import materialize

_ROW_BYTES = 96


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (word count, 0 for null text) per distinct id."""
    unique_docs = deduplicate_by_key(
        docs.select("doc_id", "source", "text"), prefer=("text", "source")
    )
    size = F.size(words(text_or_empty())).cast("long")
    return materialize(unique_docs.select("doc_id", "source", size.alias("size")))


def build_ramp_schedules(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Build linear schedules that start from a uniform mix and average to the given ``weights``.

    Weights are assigned round-robin to the sources, sorted by code point with nulls last.
    """
    sources = with_row_index(
        sizes.select("source").distinct(), [asc_nulls_last("source")]
    )
    mean = lit([float(weight) for weight in weights])[col("pos") % len(weights)]
    start = lit(float(min(weights)))
    return sources.select("source", array(start, 2 * mean - start).alias("schedule"))


def plan_curriculum(
    sizes: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document from ``compute_document_sizes`` is used in training.

    ``schedules`` has one row per ``source``. Each ``schedule`` is an array of two or more
    non-negative weights, and all must have the same length. The budget, ``budget_share`` times the
    corpus word count, is allocated in proportion to the schedules' integrals. Each source is capped
    at ``max_epochs`` times its word count, and the excess is redistributed. Whole documents are
    sampled in a seeded order, so a source misses its target by at most half a document.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, ``taken``
    (words sampled) and ``positions`` (the word offset of each occurrence in the training stream).
    A null source is treated as a regular source. Documents with no words, or whose source has no
    schedule, are returned with no positions.
    """
    sources = materialize(
        _with_targets(_summarize_sources(sizes, schedules), budget_share, max_epochs)
    )
    row_bytes = coalesce(octet_length("key.source"), lit(0)) + 8 * F.size("demand")
    table_bytes = sources.agg(F.sum(row_bytes + _ROW_BYTES)).first()[0] or 0
    doc_offsets = with_offsets(sizes, ["source"], col("size"), seed=seed)
    documents = join_lookup(
        doc_offsets.withColumn("key", struct("source")), sources, "key", table_bytes
    )

    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("offset") + col("size") / 2,
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    times = transform(
        sampled, lambda midpoint: _invert_integral(col("demand"), midpoint)
    )
    total_demand = lit(_compute_total_demand(sources))
    positions = transform(times, lambda time: _integrate(total_demand, time))
    return documents.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.size(sampled) * col("size")).alias("taken"),
        positions.alias("positions"),
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one ``document`` struct per planned occurrence, globally sorted by ``position``."""
    unique_docs = deduplicate_by_key(docs, prefer=("text", "source"))
    occurrences = materialize(
        plan.select("doc_id", explode("positions").alias("position"))
    )
    return (
        unique_docs.select("doc_id", struct("*").alias("document"))
        .join(occurrences, "doc_id")
        .orderBy("position", "doc_id")
        .select("position", "document")
    )


def _summarize_sources(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Validate schedules and return each source's size, schedule and integral (``weight``)."""
    n_knots = F.size("schedule")
    is_valid = forall(
        "schedule", lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    min_knots, max_knots, all_valid, n_duplicates = schedules.agg(
        F.min(n_knots),
        F.max(n_knots),
        bool_and(coalesce(is_valid & (n_knots >= 2), lit(False))),
        count("*") - count_distinct(struct("source")),
    ).first()
    if min_knots != max_knots or all_valid is False or n_duplicates:
        raise ValueError(
            "Give each source one schedule of the same two or more weights, all >= 0."
        )
    schedule = coalesce(
        col("schedule").cast("array<double>"), lit([0.0] * (max_knots or 2))
    )
    return materialize(
        sizes.groupBy(struct("source").alias("key"))
        .agg(F.sum("size").alias("source_size"))
        .join(
            schedules.select(struct("source").alias("key"), "schedule"), "key", "left"
        )
        .withColumn("schedule", schedule)
        .withColumn("weight", _integrate(col("schedule"), lit(1.0)))
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add the ``target`` word count and ``demand``, the schedule scaled to integrate to it.

    Uses water-filling: words per unit of weight increase until no further source reaches its cap.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight >= cap
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = _stable_sum(when(~is_capped, weight))
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(cap, words_per_weight * weight)
    scale = coalesce(try_divide(target, weight), lit(0.0))
    demand = transform("schedule", lambda knot: knot * scale)
    return sources.select(
        "key", "source_size", target.alias("target"), demand.alias("demand")
    )


def _compute_total_demand(sources: DataFrame) -> list[float]:
    """Sum the demand curves of all sources, returning one value per knot."""
    knots = (
        sources.select(posexplode("demand")).groupBy("pos").agg(_stable_sum(col("col")))
    )
    return [rate for _, rate in sorted(knots.collect())] or [0.0, 0.0]


def _stable_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38,18)")).cast("double")


def _fold_segments(curve: Column, initial: Column, step) -> Column:
    """Fold ``step(acc, index, rate, slope, width)`` over the linear segments of a curve."""
    n_segments = F.size(curve) - 1

    def merge(acc: Column, index: Column) -> Column:
        slope = (curve[index + 1] - curve[index]) * n_segments
        return step(acc, index, curve[index], slope, 1 / n_segments)

    return aggregate(sequence(lit(0), n_segments - 1), initial, merge)


def _segment_area(rate: Column, slope: Column, width: Column) -> Column:
    return (rate + slope * width / 2) * width


def _integrate(curve: Column, time: Column) -> Column:
    """Integrate a piecewise linear curve from 0 to ``time``."""

    def add_segment_area(acc, index, rate, slope, width):
        elapsed = greatest(lit(0.0), least(width, time - index * width))
        return acc + _segment_area(rate, slope, elapsed)

    return _fold_segments(curve, lit(0.0), add_segment_area)


def _invert_integral(curve: Column, area: Column) -> Column:
    """Return the earliest time at which the integral of a curve reaches ``area``."""

    def make_state(remaining: Column, time: Column) -> Column:
        return struct(remaining.alias("missing"), time.alias("moment"))

    def advance(acc, index, rate, slope, width):
        remaining = acc["missing"]
        # This form of the quadratic formula also works when the slope is zero.
        final_rate = sqrt(greatest(lit(0.0), rate * rate + 2 * slope * remaining))
        elapsed = least(width, try_divide(2 * remaining, rate + final_rate))
        next_state = make_state(
            remaining - _segment_area(rate, slope, width), index * width + elapsed
        )
        return when(remaining > 0, next_state).otherwise(acc)

    return _fold_segments(curve, make_state(area, lit(0.0)), advance)["moment"]
