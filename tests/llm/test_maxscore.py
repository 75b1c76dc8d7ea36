"""Test MaxScore top-k search against brute-force scoring of all pairs."""

import math
import random

import numpy as np

from playtally.llm import maxscore

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k_matches(vectors, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query_id, query in quantized.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in quantized.items()
        }
        del scores[query_id]
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return sorted(rows)


def test_sharded_search_matches_brute_force(spark):
    rng = random.Random(7)
    dense = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(120)]
    sparse = [
        [rng.choice([0.0, 0.0, 0.0, 0.5, -0.5]) for _ in range(12)] for _ in range(80)
    ]
    edge_cases = [[], [0.0] * 12, [-9.0], [0.1] * 20, [1e5] * 12, *[dense[0]] * 15]
    valid_vectors = dict(enumerate(dense + sparse + edge_cases, start=-50))
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 0.0], [-math.inf]]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, start=1000),
        (None, dense[1]),
        (0, valid_vectors[0]),
    ]
    embeddings = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "0 AS shard"
    )
    vectors = maxscore.quantize(embeddings)
    matches_df = maxscore.find_top_matches(
        vectors, vectors, shard_vectors=80, block_queries=100
    )
    assert sorted(matches_df.collect()) == reference_top_k_matches(valid_vectors, 10)


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [-1.0, 0.0], 2: [0.0, 1.0]}
    vectors = maxscore.quantize(
        spark.createDataFrame(valid_vectors.items(), EMBEDDING_SCHEMA)
    )
    assert sorted(
        maxscore.find_top_matches(vectors, vectors).collect()
    ) == reference_top_k_matches(valid_vectors, 10)
    assert maxscore.find_top_matches(vectors, vectors.limit(0)).isEmpty()
    assert maxscore.find_top_matches(vectors.limit(0), vectors).isEmpty()


def test_large_components_cancel_exactly_and_scores_saturate_on_overflow(spark):
    rows = [(0, [1e9, 1e9, 1.0]), (1, [1e9, -1e9, 1.0]), (2, [1e300]), (3, [-1e300])]
    vectors = maxscore.quantize(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    matches_df = maxscore.find_top_matches(vectors.filter("vec_id = 0"), vectors)
    assert sorted(matches_df.collect()) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 2**20),
        (0, 3, 3, 1 - 2**63),
    ]


def test_skips_postings_of_non_essential_terms():
    class AccessTrackingList(list):
        def __getitem__(self, term):
            accessed_terms.append(term)
            return super().__getitem__(term)

    accessed_terms = []
    vectors = np.random.default_rng(0).integers(0, 100, (500, 40))
    query = np.array([1000, 900] + [1] * 38)
    index = maxscore.ShardIndex(np.arange(500), vectors)
    index.postings = AccessTrackingList(index.postings)
    _, scores = index.search(query, 5, skip_id=-1)
    assert scores.tolist() == sorted(vectors @ query, reverse=True)[:5]
    assert len(set(accessed_terms)) < 20
