"""Exact top-k inner-product search with MaxScore (Turtle and Flood, 1995).

Vector components are treated as term weights. Vectors are hash-partitioned into shards and queries
into blocks, each of bounded size. Each task searches one shard for one query block, and the
per-shard top-k results are then merged.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from playtally.llm.corpus import deduplicate_by_key
from playtally.llm.workers import prepare_workers
from playtally.operators.ordering import top_n_per_group

_MAX_SCORE = 2**63 - 1
_MAX_TASKS = 100_000

# The top postings of this many high-impact terms are scored first to raise the initial threshold.
_SEED_TERMS = 16


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Scale and floor each ``embedding`` component, returning ``vec_id`` and integer ``weights``.

    Deduplicates by id and drops vectors that are null or have a null or non-finite component.
    """
    weights = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    return (
        deduplicate_by_key(
            embeddings.select("vec_id", "embedding"), "vec_id", ["embedding"]
        )
        .filter(forall("embedding", lambda component: F.abs(component) < math.inf))
        .select(col("vec_id").cast("long"), weights.alias("weights"))
    )


def find_top_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_vectors: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs come from ``quantize``. A query never matches the vector with its own id. Ties are
    broken by ascending ``vec_id``. Shorter vectors are zero-padded, and zero or negative scores are
    ranked like any other. If there are fewer than ``k`` candidates, all are returned. Weights and
    scores are clamped to the 64-bit range.
    """
    prepare_workers(vectors.sparkSession)
    partition_counts = {
        "shard": max(1, math.ceil(vectors.count() / shard_vectors)),
        "block": max(1, math.ceil(queries.count() / block_queries)),
    }

    def partition_and_replicate(df: DataFrame, hash_col: str, replica_col: str):
        # Aliases avoid ambiguous columns when the queries and vectors come from the same table.
        return (
            df.selectExpr("vec_id AS id", "weights AS vector")
            .withColumn(
                hash_col,
                pmod(xxhash64("id"), lit(partition_counts[hash_col])).cast("int"),
            )
            .withColumn(
                replica_col,
                explode(sequence(lit(0), lit(partition_counts[replica_col] - 1))),
            )
            .repartition(
                min(partition_counts["shard"] * partition_counts["block"], _MAX_TASKS),
                "shard",
                "block",
            )
            .groupBy("shard", "block")
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = [np.empty((0, 3), np.int64)]
        if len(shard) and len(block):
            index = ShardIndex(
                shard["id"].to_numpy(), _to_padded_matrix(shard["vector"])
            )
            for query_id, query in zip(
                block["id"].to_numpy(), _to_padded_matrix(block["vector"])
            ):
                ids, scores = index.search(query, k, skip_id=query_id)
                matches.append(
                    np.column_stack((np.full(len(ids), query_id), ids, scores))
                )
        return pa.table(
            list(np.concatenate(matches).T), ["query_id", "vec_id", "score"]
        )

    shard_results_df = (
        partition_and_replicate(vectors, "shard", "block")
        .cogroup(partition_and_replicate(queries, "block", "shard"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    top_k_df = top_n_per_group(
        shard_results_df, ["query_id"], [desc("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", col("pos").alias("rank"), "vec_id", "score")


class ShardIndex:
    """Inverted index for one shard, with weight-sorted posting lists and per-term weight bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.by_term = np.ascontiguousarray(vectors.T)
        self.highest = self.by_term.max(axis=1, initial=0)
        self.lowest = self.by_term.min(axis=1, initial=0)
        self.postings = []
        for weights in self.by_term:
            rows = weights.nonzero()[0]
            rows = rows[np.argsort(weights[rows])]
            self.postings.append((rows, weights[rows]))

    def search(
        self, query: np.ndarray, k: int, skip_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores in descending score order, excluding ``skip_id``."""
        rows, scores = self.competitive(query, k, self.ids != skip_id)
        scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        top_k = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[top_k]], scores[top_k]

    def competitive(
        self, query: np.ndarray, k: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible rows that remain top-``k`` candidates after pruning, with scores."""
        n_terms = len(self.by_term)
        query = np.pad(query[:n_terms], (0, max(0, n_terms - len(query))))
        weight_ranges = self.highest.astype(float) - self.lowest
        if np.abs(query.astype(float)) @ weight_ranges > _MAX_SCORE / 2:
            query = query.astype(object)
        upper_bounds = np.maximum(query * self.highest, query * self.lowest)
        terms = [term for term in np.argsort(upper_bounds) if query[term]]
        cumulative_bounds = list(accumulate(int(upper_bounds[term]) for term in terms))
        threshold = self._threshold(query, terms[-_SEED_TERMS:], k, is_eligible)

        # The lowest-impact terms are non-essential: their bounds sum to less than the threshold.
        n_non_essential = bisect_left(cumulative_bounds, threshold)
        partial_scores = np.zeros(len(self.ids), query.dtype)
        for term in terms[n_non_essential:]:
            rows, weights = self.postings[term]
            partial_scores[rows] += query[[term]] * weights

        rows = is_eligible.nonzero()[0]
        scores = partial_scores[rows]
        for i in reversed(range(n_non_essential)):
            is_candidate = scores >= threshold - cumulative_bounds[i]
            rows, term = rows[is_candidate], terms[i]
            scores = scores[is_candidate] + query[[term]] * self.by_term[term][rows]
        return rows[scores >= threshold], scores[scores >= threshold]

    def _threshold(
        self, query: np.ndarray, terms: list[int], k: int, is_eligible: np.ndarray
    ) -> float:
        """Return a lower bound on the ``k``-th highest eligible score, or negative infinity."""
        is_seed = np.zeros(len(self.ids), bool)
        for term in terms:
            rows, _ = self.postings[term]
            is_seed[rows[-k - 1 :] if query[term] > 0 else rows[: k + 1]] = True
        scores = query @ self.by_term[:, is_seed & is_eligible]
        kth_score = int(np.sort(scores)[-k]) if len(scores) >= k else -math.inf
        return min(kth_score, _MAX_SCORE) if kth_score > -_MAX_SCORE else -math.inf


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to the longest vector."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix
