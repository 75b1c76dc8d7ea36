"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

The 64 bits are split into blocks. Two fingerprints within Hamming distance ``radius`` differ in at
most ``radius`` blocks, so each combination of all but ``radius`` blocks defines a *bucket* key, and
near-duplicates share at least one bucket (Manku, Jain and Das Sarma, 2007). Each bucket is split
into *shards* of bounded size, each shard is indexed in a BK-tree, and the trees are joined to the
shards that probe them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from playtally.llm.arrays import iter_rows
from playtally.llm.bk_trees import build_trees, search_trees
from playtally.llm.components import connected_components
from playtally.llm.corpus import (
    broadcast_if_small_count,
    deduplicate_by_key,
    text_or_empty,
)
from playtally.llm.workers import prepare_workers
from playtally.storage.folders import materialize

_HASH_SEED = 42
_HASHES_PER_BATCH = 65_535

# Bucket keys use enough bits to leave about this many unrelated fingerprints per bucket.
_TARGET_BUCKET_SIZE = 256
_MAX_KEY_BLOCKS = 4

_TREE_SCHEMA = (
    "bucket long, shard long, nodes array<long>, bits array<long>, edges array<int>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and groups
    are the connected components. Fingerprints are deduplicated first, so exact duplicates add no
    search cost. Null, empty and blank texts have fingerprint 0 and therefore form one group. The
    input is deduplicated by ``doc_id``.
    """
    fingerprinted = materialize(compute_fingerprints(docs, shingle_words))
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        link_near_duplicates(distinct, max_distance, shard_size)
    )
    groups = distinct.join(components, "node", "left")
    return fingerprinted.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", coalesce("component", "node").alias("component_id")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bitwise majority of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as
    a single shingle.
    """
    prepare_workers(docs.sparkSession)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                _compute_simhash(text, shingle_words) for _, text in iter_rows([batch])
            ]
            yield pa.record_batch(
                {"doc_id": batch[0], "fingerprint": pa.array(hashes, pa.int64())}
            )

    return (
        deduplicate_by_key(docs.select("doc_id", "text"))
        .select(
            col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
        .mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")
    )


def link_near_duplicates(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return near-duplicate links ``(a, b)`` between the ``node`` ids of distinct fingerprints.

    The links yield the same connected components as all ``fingerprint`` pairs within ``radius``.
    The trees are broadcast if their total node count is small. Otherwise the same join shuffles
    each tree only to the shards of its own bucket.
    """
    prepare_workers(fingerprints.sparkSession)
    n_fingerprints = fingerprints.count()
    masks = build_bucket_masks(n_fingerprints, radius)
    keys = [xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    entries = fingerprints.withColumn("bucket", explode(array(*keys)))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    shard = pmod(xxhash64("node"), ceil(col("count") / shard_size))
    trees = materialize(
        entries.join(shared_buckets, "bucket")
        .withColumn("shard", shard)
        .repartition("bucket", "shard")
        .groupBy("bucket", "shard")
        .agg(sort_array(collect_list(struct("node", "fingerprint"))).alias("members"))
        .selectExpr(
            "bucket", "shard", "members.node AS nodes", "members.fingerprint AS bits"
        )
        .mapInArrow(_add_edges, _TREE_SCHEMA)
    )
    # Each shard probes its own tree and those of lower-numbered shards in the same bucket.
    probes = trees.select(
        "bucket",
        explode(sequence(lit(0), "shard")).alias("shard"),
        col("nodes").alias("probe_nodes"),
        col("bits").alias("probe_bits"),
    )
    tree_lookup = broadcast_if_small_count(trees, n_fingerprints * len(masks))
    shard_pairs = probes.join(tree_lookup, ["bucket", "shard"])
    return shard_pairs.mapInArrow(
        partial(_probe_trees, radius=radius), "a long, b long"
    )


def build_bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one."""
    for key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        n_blocks = radius + key_blocks
        if n_fingerprints <= _TARGET_BUCKET_SIZE * 2 ** (64 * key_blocks // n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _list_values(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy()


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy()


def _add_edges(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in shards:
        sizes = _list_lengths(batch["bits"])
        edges = build_trees(_list_values(batch["bits"]).view(np.uint64), sizes)
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        yield batch.append_column("edges", pa.ListArray.from_arrays(offsets, edges))


def _probe_trees(
    meetings: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Probe each row's tree and reduce each batch's matches to at most one link per node."""
    for batch in meetings:
        tree_ids = _list_values(batch["nodes"])
        probe_ids = _list_values(batch["probe_nodes"])
        ids, inverse = np.unique(np.append(tree_ids, probe_ids), return_inverse=True)
        roots = np.arange(len(ids))
        for probes, nodes in search_trees(
            _list_values(batch["bits"]).view(np.uint64),
            _list_values(batch["edges"]),
            _list_lengths(batch["bits"]),
            _list_values(batch["probe_bits"]).view(np.uint64),
            np.repeat(np.arange(len(batch)), _list_lengths(batch["probe_bits"])),
            radius,
        ):
            roots = _union_sets(roots, inverse[len(tree_ids) + probes], inverse[nodes])
        is_child = roots != np.arange(len(ids))
        yield pa.record_batch({"a": ids[is_child], "b": ids[roots[is_child]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find) and return each item's root, the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
