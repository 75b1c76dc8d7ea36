"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from playtally.llm import bk_trees, corpus, jobs, simhash
from playtally.llm.components import connected_components
from tests.llm.corpora import (
    by_id,
    create_documents_df,
    generate_mixed_texts,
    reference_connected_components,
    words,
)


def reference_fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3)) if tokens
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return reference_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(count):
    """Generate distinct fingerprints, most within Hamming distance 6 of an earlier one."""
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flipped_bits])
        )
    rng.shuffle(fingerprints)
    return fingerprints


def test_job_matches_pairwise_reference(spark, tmp_path):
    texts = generate_mixed_texts()
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    clusters = reference_clusters(fingerprints)
    assert len(set(clusters.values())) < len(set(fingerprints.values()))
    actual = by_id(jobs.near_duplicates(spark, str(tmp_path)))
    assert actual == {n: (n, f"{fingerprints[n]:016x}", clusters[n]) for n in texts}


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_oversized_buckets_preserve_connectivity(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", broadcast_rows)
    fingerprints = dict(enumerate(generate_clustered_fingerprints(400)))
    signed_rows = [
        (node, bits - (bits >> 63 << 64)) for node, bits in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(signed_rows, "node long, fingerprint long")
    edges = simhash.link_near_duplicates(
        fingerprints_df, radius=4, shard_size=8
    ).collect()
    assert reference_connected_components(fingerprints, edges) == reference_clusters(
        fingerprints
    )


@pytest.mark.parametrize("n_fingerprints", [10, 10**8, 10**10, 10**13])
def test_near_duplicates_share_a_bucket_at_every_corpus_size(n_fingerprints):
    masks = simhash.build_bucket_masks(n_fingerprints, 4)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_bk_tree_radius_search_matches_brute_force():
    fingerprints = np.array(generate_clustered_fingerprints(300), np.uint64)
    sizes = np.array([1, 99, 200])
    tree_ids = np.repeat(np.arange(3), sizes)
    edges = bk_trees.build_trees(fingerprints, sizes)
    match_batches = bk_trees.search_trees(
        fingerprints, edges, sizes, fingerprints, tree_ids, radius=3
    )
    actual = sorted(
        pair for probes, nodes in match_batches for pair in zip(probes, nodes)
    )
    is_match = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3) & (
        tree_ids[:, None] == tree_ids
    )
    assert actual == list(zip(*is_match.nonzero()))


def test_connected_components_on_chain_and_star_graphs(spark):
    shuffled = random.Random(2).sample(range(100), 100)
    edges = [*zip(shuffled, shuffled[1:]), *((n, n + 1) for n in range(100, 160))]
    edges += [(999, n) for n in range(200, 240)] + [(7, 7)]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}
