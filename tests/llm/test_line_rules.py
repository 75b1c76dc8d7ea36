"""Test text metrics against a Python reference, and line filtering rules on synthetic pages."""

import random
import re
from collections import Counter

from playtally.llm import jobs
from playtally.llm.line_rules import RULES, LineRules, clean_lines
from tests.llm.corpora import (
    by_id,
    create_documents_df,
    generate_mixed_texts,
    get_physical_plan,
    words,
)

SAMPLE_TEXT = 'The ferry left at dawn, and nobody on the quay waved.\nIts captain said, "We are late!"'


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_metrics_match_reference(spark, tmp_path):
    rng = random.Random(3)
    texts = generate_mixed_texts()
    for i in range(200):
        texts[10_000 + i] = " ".join(
            rng.choices(["a", "b", "a#", "<b>\n"], k=rng.randrange(60))
        )
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = by_id(jobs.line_quality(spark, str(tmp_path)))
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        doc_id: reference_metrics(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_rules_remove_matching_lines_and_reject_heavily_filtered_documents(spark):
    boilerplate = "Home | News | Shop\nRead more »\nWe use cookies.\nBUY!! NOW!! $$$ WIN.\nno full stop"
    texts = {
        1: SAMPLE_TEXT,
        2: f"{SAMPLE_TEXT}\n\nSign in\nIt rained.",
        3: f"{boilerplate}\n{boilerplate}!\n{SAMPLE_TEXT}",
    }
    actual = by_id(
        clean_lines(
            create_documents_df(spark, texts), LineRules(max_repeat_percent=100)
        )
    )
    assert (actual[1].clean_text, actual[1].lost_share, actual[1].kept) == (
        SAMPLE_TEXT,
        0,
        True,
    )
    assert (actual[2].clean_text, actual[2].kept) == (
        f"{SAMPLE_TEXT}\n\nIt rained.",
        True,
    )
    page = actual[3]
    assert [page[f"n_{rule}_lines"] for rule in RULES] == [2, 4, 3]
    assert page.clean_text == f"no full stop!\n{SAMPLE_TEXT}"
    assert not page.base_failed and not page.kept


def test_keeps_paragraph_with_unpunctuated_trailing_word(spark):
    text = SAMPLE_TEXT.replace("\n", " ") + " ibid"
    assert clean_lines(create_documents_df(spark, {1: text})).first().clean_text == text


def test_rules_use_no_shuffles_or_python_udfs(spark, sample_dir):
    plan = get_physical_plan(jobs.line_quality(spark, sample_dir))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
