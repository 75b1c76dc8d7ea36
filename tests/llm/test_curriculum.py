"""Test source mixing targets against a Python reference, and training order against schedules."""

import random

import pytest

from playtally.llm import curriculum, jobs
from tests.llm.corpora import by_id, create_documents_df, words

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_source_mix_meets_capped_targets_regardless_of_partitioning(spark, tmp_path):
    rng = random.Random(4)
    texts = {
        doc_id: rng.choice([None, "", *("w " * k for k in range(1, 30))])
        for doc_id in range(900)
    }
    sources = ["big"] * 9 + ["Z", "a", "é", "￮", "😀", "", None, "mid", "mid", "mid"]
    results = []
    for partitions in (1, 5):
        data_dir = tmp_path / str(partitions)
        docs = create_documents_df(spark, texts, sources, partitions)
        docs.write.parquet(str(data_dir / "documents.parquet"))
        results.append(by_id(jobs.source_mix(spark, str(data_dir))))
    assert results[0] == results[1]

    rows = results[0].values()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(words(text)) for doc_id, text in texts.items()
    }
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sources
    }
    targets = reference_targets(sizes)
    assert (
        0
        < sum(targets[source] == 2 * size for source, size in sizes.items())
        < len(sizes)
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target)
            <= 29 / 2
        )


def test_training_order_follows_schedules(spark):
    docs = create_documents_df(
        spark, dict.fromkeys(range(900), "a b c d"), ["early", "late", "unplanned"]
    )
    schedules = [("early", [2.0, 0.0, 0.0]), ("late", [0.0, 0.0, 2.0])]
    plan = curriculum.plan_curriculum(
        curriculum.compute_document_sizes(docs),
        spark.createDataFrame(schedules, SCHEDULE_SCHEMA),
        2 / 3,
    )
    rows = curriculum.apply_curriculum(docs, plan).collect()
    assert [row.document.source for row in rows] == ["early"] * 300 + ["late"] * 300
    assert [row.position for row in rows] == pytest.approx(
        [4 * i + 2 for i in range(600)]
    )


def test_linear_ramp_up_places_quarter_of_words_in_first_half(spark):
    docs = create_documents_df(
        spark, dict.fromkeys(range(800), "word"), ["falling", "rising"]
    )
    schedules = spark.createDataFrame(
        [("falling", [1.0, 0.0]), ("rising", [0.0, 1.0])], SCHEDULE_SCHEMA
    )
    plan = curriculum.plan_curriculum(
        curriculum.compute_document_sizes(docs), schedules, 1.0
    )
    source_order = [
        row.document.source for row in curriculum.apply_curriculum(docs, plan).collect()
    ]
    assert (len(source_order), source_order[:400].count("rising")) == (800, 100)


@pytest.mark.parametrize(
    "schedule", [[1.0], [1.0, -1.0], [1.0, None], [1.0, 2.0, 3.0], None]
)
def test_rejects_invalid_schedules(spark, schedule):
    sizes = curriculum.compute_document_sizes(create_documents_df(spark, {1: "text"}))
    schedules = spark.createDataFrame(
        [("a", [1.0, 1.0]), ("b", schedule)], SCHEDULE_SCHEMA
    )
    with pytest.raises(ValueError, match="schedule"):
        curriculum.plan_curriculum(sizes, schedules)
