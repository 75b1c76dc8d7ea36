"""Test suffix arrays and repeated span removal against brute-force reference implementations."""

import hashlib
import random
import re
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import jobs, repeated_spans
from playtally.llm.parcels import ParcelShuffle
from playtally.llm.suffix_array import build_suffix_arrays
from tests.llm.corpora import (
    by_id,
    create_documents_df,
    generate_mixed_texts,
    generate_prose,
)


def reference_span_removal(texts, window):
    """Return the expected removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        windows = [content[i : i + window] for i in range(len(content) - window + 1)]
        mask = bytearray(len(content))
        for i, substring in enumerate(windows):
            if substring in seen:
                mask[i : i + window] = b"\1" * window
        seen.update(windows)
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(content, mask) if not is_removed
        )
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=40).map(bytes), max_size=6
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    expected, start = [], 0
    for text in texts:
        expected += [
            start + i for i in sorted(range(len(text)), key=lambda i: text[i:])
        ]
        start += len(text)
    lengths = np.array([len(text) for text in texts], int)
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths).tolist()
        == expected
    )


@pytest.mark.parametrize("window, fan_out", [(17, 1024), (50, 1024), (50, 4)])
def test_removed_spans_match_reference(spark, monkeypatch, window, fan_out):
    monkeypatch.setattr(repeated_spans, "_BUCKET_BYTES", 10_000)
    monkeypatch.setattr(repeated_spans, "_MAX_VARIANTS", 40)
    monkeypatch.setattr(
        repeated_spans, "ParcelShuffle", partial(ParcelShuffle, fan_out=fan_out)
    )
    rng = random.Random(5)
    texts = generate_mixed_texts()
    for length in (window - 1, window, window + 1, 3 * window):
        passage = generate_prose(rng, 200)[:length]
        for n in range(60):
            texts[10_000 * length + n] = (
                f"{generate_prose(rng, 9)}{n}{passage}{n}{generate_prose(rng, 9)}"
            )
    for n in range(100):
        texts[-1000 - n] = "".join(
            rng.choices("ab\0", [20, 1, 1], k=rng.randrange(150))
        )
    actual = by_id(
        repeated_spans.remove_repeated_spans(create_documents_df(spark, texts), window)
    )
    assert {n: row[2:] for n, row in actual.items()} == reference_span_removal(
        texts, window
    )


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    actual = by_id(jobs.repeated_passages(spark, sample_dir))
    for doc_id, (spans, remaining) in reference_span_removal(texts, 50).items():
        size = len((texts[doc_id] or "").encode())
        digest = hashlib.sha256(remaining).hexdigest()
        assert actual[doc_id][1:5] == (size, size - len(remaining), len(spans), digest)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_prose(random.Random(6), 40)[:80]
    docs = create_documents_df(
        spark, {1: text[:40], 2: text[40:], 3: text}, partitions=1
    )
    assert not any(
        row.spans for row in repeated_spans.remove_repeated_spans(docs).collect()
    )
