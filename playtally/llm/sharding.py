"""Graph partitioning into shards by balanced label propagation (Ugander and Backstrom, 2013).

Linked documents are initially distributed evenly. In each pass, every document proposes a move to
the shard with most of its neighbours to reduce the edge cut, and quotas accept as many moves as
shard capacities allow. Unlinked documents then fill the remaining capacity. Only counts per shard
pair are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    sha2,
    size,
    stack,
    struct,
    unhex,
    when,
)

from playtally.llm.corpus import (
    broadcast_if_small_count,
    deduplicate_by_key,
    text_or_empty,
)
from playtally.llm.offsets import with_offsets
from playtally.storage.folders import materialize


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return links ``(a, b)`` from each duplicate to the smallest ``doc_id`` with the same text.

    Null text is treated as empty.
    """
    distinct = deduplicate_by_key(docs.select("doc_id", "text"))
    digest = unhex(sha2(text_or_empty(), 256))
    digests = materialize(
        distinct.select(col("doc_id").alias("a"), digest.alias("digest"))
    )
    digest_stats = digests.groupBy("digest").agg(
        F.min("a").alias("b"), F.count("*").alias("copies")
    )
    groups = materialize(digest_stats.filter(col("copies") > 1))
    duplicates = digests.join(
        broadcast_if_small_count(groups, groups.count()), "digest"
    )
    return duplicates.filter(col("a") != col("b")).select("a", "b")


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int = 16, max_passes: int = 6
) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one document, so a connected component larger than a shard is
    split. ``links`` is an undirected edge list with id columns ``a`` and ``b``; duplicate links,
    self-loops and links to null or unknown ids are ignored. The input is deduplicated by ``doc_id``
    and ties are broken by id, so the result does not depend on partitioning.
    """
    ids = deduplicate_by_key(docs.select("doc_id"), prefer=["doc_id"])
    capacities = _balanced_shard_sizes(ids.count(), n_shards)
    linked, loads = _propagate_labels(
        _build_adjacency(ids, links), capacities, max_passes
    )

    shard_bounds = lit(np.cumsum(capacities - loads))
    unlinked = with_offsets(ids.join(linked, "doc_id", "left_anti"), [], lit(1))
    unlinked_shard = size(F.filter(shard_bounds, lambda end: end <= col("offset")))
    assignments = materialize(
        linked.unionByName(unlinked.select("doc_id", unlinked_shard.alias("shard")))
    )
    return with_offsets(assignments, ["shard"], lit(1), seed=1).withColumnRenamed(
        "offset", "slot"
    )


def compute_move_quotas(demand: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Return how many of the ``demand[i, j]`` moves from shard i to shard j fit within capacity.

    Moves in opposite directions are paired as swaps. The rest use free capacity, smallest demand
    first, including capacity released by accepted moves.
    """
    quotas = np.minimum(demand, demand.T)
    free_capacity = free_capacity.copy()
    while (can_move := (demand > quotas) & (free_capacity > 0)).any():
        for src, dst in sorted(
            np.argwhere(can_move), key=lambda pair: demand[tuple(pair)]
        ):
            n_moves = min(demand[src, dst] - quotas[src, dst], free_capacity[dst])
            quotas[src, dst] += n_moves
            free_capacity[dst] -= n_moves
            free_capacity[src] += n_moves
    return quotas


def _balanced_shard_sizes(total: int, n_shards: int) -> np.ndarray:
    return total // n_shards + (np.arange(n_shards) < total % n_shards)


def _build_adjacency(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Return distinct ``(doc_id, neighbour)`` rows for both directions of every valid link."""
    valid_links = (
        links.select("a", "b")
        .filter(col("a") != col("b"))
        .join(ids.toDF("a"), "a", "left_semi")
        .join(ids.toDF("b"), "b", "left_semi")
    )
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("doc_id", "neighbour")
    return materialize(valid_links.select(both_directions).distinct())


def _propagate_labels(
    adjacency: DataFrame, capacities: np.ndarray, max_passes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return linked documents' assignments and shard loads from the pass with the smallest cut."""
    n_shards = len(capacities)
    indexed_docs = with_offsets(adjacency.select("doc_id").distinct(), [], lit(1))
    initial_shard = (col("offset") % n_shards).cast("int")
    shards = materialize(indexed_docs.select("doc_id", initial_shard.alias("shard")))
    loads = _balanced_shard_sizes(shards.count(), n_shards)
    best_cut_size, best, idle_passes = None, None, 0
    for pass_idx in range(max_passes + 1):
        proposals = materialize(
            _propose_moves(adjacency, shards, toward_smaller_ids=pass_idx % 2 == 0)
        )
        move_stats = (
            proposals.groupBy("shard", "goal").agg(F.count("*"), F.sum("cut")).collect()
        )
        cut_size = sum(row[3] for row in move_stats)
        if best is None or cut_size < best_cut_size:
            best_cut_size, best = cut_size, (shards, loads)
        demand = np.zeros((n_shards, n_shards), np.int64)
        for src, dst, count, _ in move_stats:
            demand[src, dst] = count if src != dst else 0
        quotas = compute_move_quotas(demand, capacities - loads)
        idle_passes = 0 if quotas.any() else idle_passes + 1
        if cut_size == 0 or idle_passes == 2 or pass_idx == max_passes:
            break
        if quotas.any():
            shards = materialize(_apply_moves(proposals, quotas))
            loads = loads + quotas.sum(axis=0) - quotas.sum(axis=1)
    return best


def _propose_moves(
    adjacency: DataFrame, shards: DataFrame, toward_smaller_ids: bool
) -> DataFrame:
    """Return each document's ``shard``, target shard (``goal``), ``gain`` and ``cut`` link count.

    Passes alternate between moving toward neighbours with smaller and larger ids; otherwise two
    linked documents would swap shards indefinitely.
    """
    is_eligible = (col("neighbour") < col("doc_id")) == toward_smaller_ids
    is_same_shard = col("goal") == col("shard")
    votes = (
        adjacency.join(shards.toDF("neighbour", "goal"), "neighbour")
        .groupBy("doc_id", "goal")
        .agg(F.count("*").alias("votes"), bool_or(is_eligible).alias("is_open"))
        .join(shards, "doc_id")
        .groupBy("doc_id", "shard")
        .agg(
            F.sum(when(is_same_shard, col("votes")).otherwise(0)).alias("uncut"),
            F.sum(when(is_same_shard, 0).otherwise(col("votes"))).alias("cut"),
            F.max(when(col("is_open"), struct("votes", "goal"))).alias("best"),
        )
    )
    gain = col("best.votes") - col("uncut")
    target_shard = when(gain > 0, col("best.goal")).otherwise(col("shard"))
    return votes.select(
        "doc_id", "shard", target_shard.alias("goal"), gain.alias("gain"), "cut"
    )


def _apply_moves(proposals: DataFrame, quotas: np.ndarray) -> DataFrame:
    """Apply the highest-gain moves within each quota and return the new shard assignments."""
    is_same_shard = col("goal") == col("shard")
    moves = proposals.filter(~is_same_shard).withColumn("loss", -col("gain"))
    quota = lit(quotas.ravel())[col("shard") * len(quotas) + col("goal")]
    new_shard = when(col("offset") < quota, col("goal")).otherwise(col("shard"))
    return (
        with_offsets(moves, ["shard", "goal"], lit(1), first=["loss"])
        .select("doc_id", new_shard.alias("shard"))
        .unionByName(proposals.filter(is_same_shard).select("doc_id", "shard"))
    )
