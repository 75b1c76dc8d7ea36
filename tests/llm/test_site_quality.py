"""Test the quality model's held-out accuracy and the effect of site priors on its predictions."""

import random

import pytest
from pyspark.sql.functions import col

from playtally.llm.site_quality import score_quality, url_host, url_section
from tests.llm.corpora import by_id, create_documents_df, generate_prose

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_with_capped_training_sample(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores = by_id(
        score_quality(docs, labels.filter("doc_id % 2 = 0"), max_examples=150)
    )
    held_out = labels.filter("doc_id % 2 = 1").collect()
    assert len(scores) == docs.count()
    for quality, min_recall in ((1, 0.97), (0, 0.85)):
        is_correct = [
            scores[r.doc_id].kept == quality for r in held_out if r.quality == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_site_priors_resolve_ambiguous_texts_and_shrink_to_corpus_mean_when_sparse(
    spark,
):
    # The sites and their pages are synthetic.
    rng, pages, ambiguous_text = random.Random(12), [], "Sale 50 today, maybe."
    good_sections = {
        "good.example/a": 40,
        "fine.example/a": 40,
        "mixed.example/essays": 30,
    }
    spam_sections = {"spam.example/a": 40, "mixed.example/ads": 30, "tiny.example/a": 1}
    for section, count in good_sections.items():
        pages += [(section, generate_prose(rng, 80), 1) for _ in range(count)]
    for section, count in spam_sections.items():
        pages += [
            (section, "WIN!! $$$ " * rng.randint(20, 60), 0) for _ in range(count)
        ]
    pages += [(f"other{n}.example/a", ambiguous_text, n % 2) for n in range(20)]
    probe_sections = [*good_sections, *spam_sections, "new.example/a"]
    probe_ids = {section: len(pages) + n for n, section in enumerate(probe_sections)}
    pages += [(section, ambiguous_text, None) for section in probe_ids]

    rows = [
        (n, f"https://www.{section}/{n}", text)
        for n, (section, text, _) in enumerate(pages)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, url string, text string")
    labels = spark.createDataFrame(
        [(n, page[2]) for n, page in enumerate(pages)], LABEL_SCHEMA
    )
    scores = by_id(
        score_quality(docs, labels, url_host(col("url")), url_section(col("url")))
    )
    probe_scores = {section: scores[doc_id] for section, doc_id in probe_ids.items()}
    assert (
        probe_scores["good.example/a"].kept
        and probe_scores["mixed.example/essays"].kept
    )
    assert (
        not probe_scores["spam.example/a"].kept
        and not probe_scores["mixed.example/ads"].kept
    )
    corpus_mean = sum(row.text_quality for row in scores.values()) / len(scores)
    assert probe_scores["new.example/a"].path_prior == pytest.approx(
        corpus_mean, abs=0.01
    )
    assert (
        probe_scores["spam.example/a"].path_prior
        < probe_scores["tiny.example/a"].path_prior
        < corpus_mean
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 1), (None, 0), (2, None), (2, 7), (99, 0)]]
)
def test_keeps_all_documents_without_negative_examples(spark, labels):
    docs = create_documents_df(spark, {1: "Some text.", 2: None, 3: "!!!"})
    scores = score_quality(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.kept for row in scores.collect()] == [True] * 3
