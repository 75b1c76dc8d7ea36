"""Non-recursive suffix array construction by Lyndon grouping (Baier, 2016).

A suffix's *Lyndon prefix* extends to the next smaller suffix. Phase one sorts the suffixes into
groups with equal Lyndon prefixes; phase two sorts within each group. Both take a bounded number of
steps per suffix but are sequential within a text, so each step is vectorized across many texts.
"""

from __future__ import annotations

import numpy as np

from playtally.llm.arrays import (
    find_runs_from_mask,
    concat_ranges,
    find_runs,
    lengths_to_offsets,
)


def build_suffix_arrays(texts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array for each of the concatenated byte texts, as positions in ``texts``."""
    terminated = np.insert(texts.astype(np.int16) + 1, np.cumsum(lengths), 0)
    text_offsets = lengths_to_offsets(lengths + 1)
    text_idx = np.repeat(np.arange(len(lengths)), lengths + 1)
    groups = _SuffixGroups(
        terminated, text_idx.astype(np.min_scalar_type(len(lengths)))
    )
    prefix_end = _group_by_lyndon_prefix(groups, text_offsets, lengths)
    order = _order_groups(groups.of, prefix_end, text_offsets, lengths)
    return np.delete(order - text_idx, text_offsets)


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is its first suffix array slot."""

    def __init__(self, symbols: np.ndarray, text_idx: np.ndarray):
        """Initialize one group per text and leading symbol."""
        n = len(symbols)
        order = np.lexsort((symbols, text_idx))
        self.of, self.size, self.ending_at = np.empty((3, n), int)
        self._list_start, self._list_size = np.empty((2, n), int)
        # Member lists are append-only; stale entries for reassigned suffixes are skipped on read.
        self._lists, self._used = np.empty(2 * n, int), 0
        run_starts, sizes = find_runs(symbols[order], text_idx)
        self._create(order, run_starts, run_starts, sizes)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, in text order within each group."""
        sizes = self._list_size[group_ids]
        candidates = self._lists[concat_ranges(self._list_start[group_ids], sizes)]
        return candidates[self.of[candidates] == group_ids.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes into new groups directly after their current ones, ordered by ``ranks``."""
        keys = self.of[suffixes] << 32 | ranks
        order = keys.argsort(kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        run_starts, n_promoted = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self.size[old_groups] = n_remaining = self.size[old_groups] - n_promoted
        self.ending_at[old_groups + np.maximum(n_remaining - 1, 0)] = old_groups
        slots = concat_ranges(old_groups + n_remaining, n_promoted)
        run_starts, sizes = find_runs(keys)
        self._create(suffixes, slots[run_starts], run_starts, sizes)

    def _create(self, suffixes, group_ids, run_starts, sizes) -> None:
        self.of[suffixes] = group_ids.repeat(sizes)
        self.size[group_ids] = self._list_size[group_ids] = sizes
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._list_start[group_ids] = self._used + run_starts
        self._lists[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, text_offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Refine the groups in descending order and return the end position of each Lyndon prefix.

    The prefixes of the highest unprocessed group are complete. Each run of adjacent members is
    appended to the prefix of its previous smaller suffix, which is then promoted within its group.
    Pointers skip processed suffixes, so a run's first member points directly to that suffix.
    """
    positions = np.arange(len(groups.of))
    previous_smaller = positions - 1
    prefix_end = positions + 1
    sentinels = text_offsets + lengths
    prefix_end[sentinels] = -1
    cursors = sentinels[lengths > 0]
    lower_bounds = text_offsets[lengths > 0]
    while len(cursors):
        current_groups = groups.ending_at[cursors]
        suffixes = groups.members(current_groups)
        predecessors = previous_smaller[suffixes]
        is_run_start = np.ones(len(suffixes), bool)
        is_run_start[1:] = predecessors[1:] != suffixes[:-1]
        run_starts, run_lengths = find_runs_from_mask(is_run_start)
        parents = predecessors[run_starts]
        run_ends = prefix_end[suffixes[run_starts + run_lengths - 1]]
        previous_smaller[run_ends] = parents

        non_sentinel_idx = (prefix_end[parents] >= 0).nonzero()[0]
        parents = parents[non_sentinel_idx]
        prefix_end[parents] = run_ends[non_sentinel_idx]
        groups.promote(parents, run_lengths[non_sentinel_idx])
        is_active = current_groups - 1 > lower_bounds
        cursors = current_groups[is_active] - 1
        lower_bounds = lower_bounds[is_active]
    return prefix_end


def _order_groups(
    group_ids: np.ndarray,
    prefix_end: np.ndarray,
    text_offsets: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Fill the suffix arrays in ascending order by induced sorting.

    Suffixes with the same Lyndon prefix are ordered by the suffixes that follow it. For each sorted
    suffix in turn, those whose prefix ends at it are placed in the next free slots of their groups.
    """
    n = len(group_ids)
    suffixes_by_end = np.argsort(prefix_end, kind="stable")[len(lengths) :]
    end_counts = np.bincount(prefix_end[suffixes_by_end], minlength=n)
    end_offsets = lengths_to_offsets(end_counts)
    groups_by_end = group_ids[suffixes_by_end]
    order, next_free = np.empty(n, int), np.arange(n)
    order[text_offsets] = text_offsets + lengths
    for rank in range(lengths.max(initial=0)):
        current = order[text_offsets[lengths > rank] + rank]
        induced_idx = concat_ranges(end_offsets[current], end_counts[current])
        target_groups = groups_by_end[induced_idx]
        slots = next_free[target_groups]
        order[slots], next_free[target_groups] = suffixes_by_end[induced_idx], slots + 1
    return order
