"""Test the line deduplication similarity join against a brute-force, all-pairs reference."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from playtally.llm import corpus, jobs, line_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    replace_random_words,
    words,
)


def reference_line_dedup(texts, threshold):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        lines, removed = (texts[doc_id] or "").split("\n"), []
        for line_no, tokens in enumerate(frozenset(words(line)) for line in lines):
            if tokens and any(
                len(tokens & other) >= threshold * len(tokens | other) for other in seen
            ):
                removed.append(line_no)
            seen.add(tokens)
        clean_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id] = (None if texts[doc_id] is None else clean_text), removed
    return results


def generate_near_threshold_texts():
    """Generate texts of varied-length lines, edited to fall on both sides of the Jaccard threshold."""
    rng = random.Random(8)
    vocabulary = [f"w{n}" for n in range(600)]
    sizes = [1, 2, 4, 5, 9, 10, 20, 45, 90, 100, 300] * 3
    lines = [" ".join(rng.sample(vocabulary, size)) for size in sizes]
    for _ in range(700):
        tokens = rng.choice(lines).split(" ")
        n_edits = rng.randint(0, 1 + len(tokens) // 6)
        variants = [
            replace_random_words(rng, " ".join(tokens), n_edits),
            " ".join(tokens + rng.sample(vocabulary, n_edits)),
            " ".join(rng.sample(tokens, len(tokens) - n_edits)),
        ]
        lines.append(rng.choice(variants))
    lines += [" ".join(rng.choices("abcdefg", k=rng.randint(1, 9))) for _ in range(150)]
    lines += ["the same footer everywhere"] * 300 + ["", " \t"] * 10
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
    ] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-100, 900), len(texts)), texts))


def assert_matches_reference(spark, threshold, native=True):
    texts = generate_near_threshold_texts()
    docs = create_documents_df(spark, texts)
    actual = by_id(
        line_dedup.remove_duplicate_lines(docs, float(threshold), native=native)
    )
    assert {doc_id: row[1:3] for doc_id, row in actual.items()} == reference_line_dedup(
        texts, Fraction(threshold)
    )


@pytest.mark.parametrize(
    "threshold, native",
    [("0.8", True), ("0.5", True), ("1", True), ("0.8", False), ("0.6", False)],
)
def test_removed_lines_match_brute_force(spark, threshold, native):
    assert_matches_reference(spark, threshold, native)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " \n"}])
def test_numpy_profiles_handle_corpus_without_words(spark, texts):
    assert line_dedup.find_duplicate_lines(
        create_documents_df(spark, texts), native=False
    ).isEmpty()


def test_matches_reference_with_hot_tokens_and_shuffle_joins(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_MAX_UNSPLIT_LEVEL", 10)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    assert_matches_reference(spark, "0.8")


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        line_dedup.find_duplicate_lines(create_documents_df(spark, {}), 0)


def test_distinct_lines_job_uses_no_python_udfs(spark, tmp_path, monkeypatch):
    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().analyzed().toString())
        original_parquet(writer, *args, **kwargs)

    texts = {1: "a b c d e\nf g", 2: "e d c b a z\n\nf g\na b c", 3: None}
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    plans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    jobs.distinct_lines(spark, str(tmp_path)).write.parquet(str(tmp_path / "cleaned"))

    assert len(plans) > 1 and not re.search("Python|Arrow|Pandas", " ".join(plans))
    cleaned_rows = spark.read.parquet(str(tmp_path / "cleaned")).collect()
    actual = {row.doc_id: (row.text, row.removed_lines) for row in cleaned_rows}
    assert actual == reference_line_dedup(texts, Fraction("0.8"))


def test_finds_first_occurrence_without_sort_aggregate(spark, monkeypatch):
    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    plans = []
    original_materialize = line_dedup.materialize
    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    lines = [(2, 0, 7, 7), (1, 5, 7, 7), (1, 3, 7, 7), (1, 0, 7, 8)]
    hashed_df = spark.createDataFrame(
        lines, ["doc_id", "line_no", "digest_high", "digest_low"]
    )
    rows = line_dedup._with_copy_counts(hashed_df).collect()

    actual = {(row.doc_id, row.line_no): (row.copies, row.is_first) for row in rows}
    assert actual == {
        (2, 0): (3, False),
        (1, 5): (3, False),
        (1, 3): (3, True),
        (1, 0): (1, True),
    }
    assert plans and "SortAggregate" not in " ".join(plans)


def test_has_word_handles_any_leading_character(spark):
    leading_chars = [chr(n) for n in (*range(35), 0x7F, 0x85, 0xA0, 0x2003, 0x1F600)]
    texts = ["", *leading_chars, *(f"{char} a" for char in leading_chars)]
    df = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    actual = [row[0] for row in df.select(corpus.has_word(col("text"))).collect()]
    assert actual == [*(bool(words(text)) for text in texts), None]


def get_live_postings_and_plan(spark, lines):
    """Return the candidate postings for ``lines`` and the physical plan of the candidate join."""

    def materialize_spy(df):
        materialized_df = spark.createDataFrame(df.collect(), df.schema)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialized_df

    plans = []
    jaccard = line_dedup._JaccardThreshold(4, 5)
    rows = [(doc_id, 0, line) for doc_id, line in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "doc_id long, line_no int, line string")
    with line_dedup._profile_lines(lines_df, jaccard, True) as (_, profiles):
        return (
            line_dedup._find_candidate_postings(
                profiles, jaccard, materialize_spy
            ).collect(),
            plans[0],
        )


def test_identical_token_sets_match_once_and_reuse_exchange(spark):
    tokens = [f"w{n}" for n in range(100)]
    postings, plan = get_live_postings_and_plan(
        spark, [" ".join(tokens), "\t".join(tokens[::-1]), "other words"]
    )
    assert sorted((row.doc_id, row.pos) for row in postings) == [(0, 0), (1, 0)]
    assert re.search(r"ReusedExchange .* hashpartitioning\(token", plan)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_words_with_colliding_hashes_remain_distinct(spark):
    vocabulary = spark.range(400_000).select(concat(lit("word"), "id").alias("word"))
    hash_groups = vocabulary.groupBy(F.hash("word")).agg(F.min("word"), F.max("word"))
    _, word_a, word_b = hash_groups.where("`min(word)` != `max(word)`").first()
    lines = [
        f"{word_a} {word_b} a b",
        f"b\x0b{word_b}  {word_a} a c\r",
        f"{word_a} d",
        f"{word_b} d",
    ]
    duplicates_df = line_dedup.find_duplicate_lines(
        create_documents_df(spark, dict(enumerate(lines)))
    )
    assert duplicates_df.collect() == [(1, 0)]


def test_matches_reference_with_string_ids_and_tokens_above_frequency_cutoff(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_MAX_SEARCHED_LEVEL", 11)
    texts = {
        f"page-{doc_id}": text
        for doc_id, text in generate_near_threshold_texts().items()
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    actual = {
        row.doc_id: row[1:3]
        for row in line_dedup.remove_duplicate_lines(docs).collect()
    }
    assert actual == reference_line_dedup(texts, Fraction("0.8"))
