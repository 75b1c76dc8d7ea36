"""Test that sharding co-locates linked documents while keeping shards balanced."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from playtally.llm import jobs, sharding
from tests.llm.corpora import by_id, create_documents_df


def assert_balanced_and_contiguous(assignments, n_shards):
    slots = defaultdict(list)
    for row in assignments.values():
        slots[row.shard].append(row.slot)
    counts = [len(slots[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(assignments) and max(counts) - min(counts) <= 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_duplicates_are_colocated_despite_oversized_group(spark, tmp_path):
    texts = [f"pair {n}" for n in range(30)] * 2 + [None, ""] + ["hot"] * 60
    texts += [f"único {n}" for n in range(683)]
    texts = dict(zip(random.Random(9).sample(range(5000), len(texts)), texts))
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assignments = by_id(jobs.balanced_shards(spark, str(tmp_path)))
    assert_balanced_and_contiguous(assignments, 16)
    shards_by_content = defaultdict(Counter)
    for doc_id, text in texts.items():
        content = (text or "").encode()
        assert assignments[doc_id][1:4] == (
            len(content) + 1,
            zlib.crc32(content),
            "rows",
        )
        shards_by_content[content][assignments[doc_id].shard] += 1
    assert max(shards_by_content.pop(b"hot").values()) > 40
    assert all(len(shard_counts) == 1 for shard_counts in shards_by_content.values())


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(10)
    edges = [
        (a, b)
        for a in range(120)
        for b in range(a)
        if a % 4 == b % 4 and rng.random() < 0.4
    ]
    ignored_edges = [(1, 1), (2, None), (3, 999), edges[0][::-1]]
    assignments = by_id(
        sharding.assign_shards(
            create_documents_df(spark, dict.fromkeys(range(120), "")),
            spark.createDataFrame(edges + ignored_edges, "a long, b long"),
            n_shards=4,
        )
    )
    assert_balanced_and_contiguous(assignments, 4)
    # A random assignment cuts about 75% of the edges.
    assert sum(
        assignments[a].shard != assignments[b].shard for a, b in edges
    ) < 0.35 * len(edges)


@given(
    arrays(int, (5, 5), elements=st.integers(0, 9)),
    arrays(int, 5, elements=st.integers(0, 4)),
)
def test_move_quotas_respect_shard_capacity(requested_moves, free_capacity):
    np.fill_diagonal(requested_moves, 0)
    quotas = sharding.compute_move_quotas(requested_moves, free_capacity)
    assert ((0 <= quotas) & (quotas <= requested_moves)).all()
    assert (quotas.sum(axis=0) - quotas.sum(axis=1) <= free_capacity).all()
