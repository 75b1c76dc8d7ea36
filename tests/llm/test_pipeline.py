"""Test the corpus pipeline end to end, and each operator on dirty and empty input."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from playtally.llm import jobs, line_rules, repeated_spans, sharding
from playtally.llm.__main__ import main
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    replace_random_words,
    generate_prose,
    words,
)

EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (None, None),
    (50, "a"),
    (50, "b"),
    (50, "b"),
]
DISTINCT_IDS = [*range(len(EDGE_CASE_TEXTS)), 50]


@pytest.fixture(scope="module")
def unruly(spark):
    conflicting_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, create_map(lit("k"), lit(1))
    )
    return create_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {**conflicting_columns, "dotted.name": lit(1)}
    )


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    tokenized = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    raw_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs)
    quality_filtered, line_deduped, doc_deduped = map(by_id, stage_dfs[:3])
    mixed = stage_dfs[3].collect()

    scores = jobs.document_quality(spark, sample_dir).collect()
    assert quality_filtered.keys() == {
        row.doc_id for row in scores if row.kept
    } and len(quality_filtered) < len(scores)
    lines = [
        line
        for row in line_deduped.values()
        for line in row.text.split("\n")
        if words(line)
    ]
    assert len(lines) == len(set(lines))
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert doc_deduped.keys() <= line_deduped.keys() < quality_filtered.keys()
    assert all(row == doc_deduped[row.doc_id] for row in mixed)
    word_counts = {doc_id: len(words(row.text)) for doc_id, row in doc_deduped.items()}
    assert sum(word_counts[row.doc_id] for row in mixed) == pytest.approx(
        1.5 * sum(word_counts.values()), 0.03
    )
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    decode = jobs.load_default_piece_model().processor.decode
    assert all(decode(row.ids) == doc_deduped[row.doc_id].text for row in tokenized)


def test_drop_near_duplicates_keeps_lowest_id_per_group(spark, sample_dir):
    rng = random.Random(14)
    text = generate_prose(rng, 3000)
    docs = create_documents_df(
        spark,
        {4: text, 3: replace_random_words(rng, text, 1), 5: text.upper(), 6: "Other."},
    )
    assert by_id(
        corpus_pipeline.drop_near_duplicates(spark, docs, sample_dir)
    ).keys() == {3, 6}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_dirty_and_empty_input(spark, sample_dir, unruly, name, stage):
    result_df = stage(spark, unruly, sample_dir)
    rows = result_df.collect()
    if stage is corpus_pipeline.tokenize:
        assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    else:
        assert result_df.dtypes == unruly.dtypes
        assert {row.doc_id for row in rows} <= set(DISTINCT_IDS)
        assert all(row.text == "b" for row in rows if row.doc_id == 50)
    assert stage(spark, create_documents_df(spark, {}), sample_dir).collect() == []


def test_other_operators_handle_dirty_and_empty_input(spark, unruly):
    def shard_documents(docs):
        return sharding.assign_shards(
            docs, sharding.link_exact_duplicates(docs), n_shards=3
        )

    for operator in (repeated_spans.remove_repeated_spans, shard_documents):
        assert sorted(by_id(operator(unruly))) == DISTINCT_IDS
        assert operator(create_documents_df(spark, {})).collect() == []
    assert len(line_rules.clean_lines(unruly).collect()) == len(EDGE_CASE_DOCUMENTS)
    assert line_rules.clean_lines(create_documents_df(spark, {})).collect() == []


def test_job_runs_from_cli(spark, sample_dir, folder):
    main(["line_quality", "--data", sample_dir, "--output", folder.uri])
    input_count = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert spark.read.parquet(folder.uri).count() == input_count
