"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

Children are keyed by Hamming distance to their parent. Many small trees are stored contiguously in
flat arrays, root first, and are built and searched together one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from playtally.llm.arrays import iter_bounded_slices, concat_ranges, lengths_to_offsets

# Edges are encoded as ``parent * _KEYS + distance``, with the parent index relative to its tree.
_KEYS = 128
_NO_EDGE = _KEYS - 1

_MAX_VISITS_PER_BATCH = 1_000_000


def build_trees(fingerprints: np.ndarray, tree_sizes: np.ndarray) -> np.ndarray:
    """Build the trees by inserting fingerprints in order, and return each node's incoming edge."""
    roots = np.repeat(lengths_to_offsets(tree_sizes), tree_sizes)
    edges = np.full(len(fingerprints), _NO_EDGE, np.int32)
    pending = np.flatnonzero(np.arange(len(fingerprints)) != roots)
    parents = roots[pending]
    while len(pending):
        keys = parents * _KEYS + np.bitwise_count(
            fingerprints[pending] ^ fingerprints[parents]
        )
        _, first_idx, inverse_idx = np.unique(
            keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        edges[children] = keys[first_idx] - roots[children] * _KEYS
        still_pending = children[inverse_idx] != pending
        pending = pending[still_pending]
        parents = children[inverse_idx][still_pending]
    return edges


def search_trees(
    fingerprints: np.ndarray,
    edges: np.ndarray,
    tree_sizes: np.ndarray,
    probes: np.ndarray,
    probed_trees: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe indices, node indices) for matches within ``radius`` in each probe's tree.

    By the triangle inequality, a probe at distance ``d`` from a node can match only in subtrees
    with edge distances from ``d - radius`` to ``d + radius``, so all others are pruned.
    """
    roots = lengths_to_offsets(tree_sizes)
    keys = edges + np.repeat(roots, tree_sizes) * _KEYS
    children = np.argsort(keys)
    keys = keys[children]
    for batch in iter_bounded_slices(tree_sizes[probed_trees], _MAX_VISITS_PER_BATCH):
        probe_idx = np.arange(batch.start, batch.stop)
        nodes = roots[probed_trees[batch]]
        while len(nodes):
            distances = np.bitwise_count(
                probes[probe_idx] ^ fingerprints[nodes]
            ).astype(np.int64)
            yield probe_idx[distances <= radius], nodes[distances <= radius]
            start = np.searchsorted(
                keys, nodes * _KEYS + np.maximum(distances - radius, 0)
            )
            end = np.searchsorted(
                keys, nodes * _KEYS + np.minimum(distances + radius, 64), "right"
            )
            probe_idx = np.repeat(probe_idx, end - start)
            nodes = children[concat_ranges(start, end - start)]
