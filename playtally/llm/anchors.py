"""Winnowing-based segmentation: identical windows always fall in segments with the same anchor.

A *window* is a fixed-length substring. Its *anchor* is the minimum hash of its half-length
substrings (Schleimer, Wilkerson and Aiken, 2003). A *segment* is a run of at most ``max_windows``
consecutive windows that share an anchor.
"""

from __future__ import annotations

import numpy as np

from playtally.llm.arrays import concat_ranges, find_runs

MIN_WINDOW, MAX_WINDOW = 16, 500

SEGMENT = np.dtype(
    [("anchor", "u8"), ("content", "u8"), ("start", "i8"), ("windows", "u1")]
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 2**15


def max_windows(window: int) -> int:
    """Return the maximum number of windows that a single substring can anchor."""
    return window // 2 + 1


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> 32
    return values


def compute_segments(texts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """Compute ``SEGMENT`` records for concatenated byte strings; ``content`` is a content hash."""
    is_valid_start = np.ones(len(texts), bool)
    tail_lengths = np.minimum(lengths, window - 1)
    is_valid_start[concat_ranges(np.cumsum(lengths) - tail_lengths, tail_lengths)] = (
        False
    )
    segments = [np.empty(0, SEGMENT)]
    for offset in range(0, len(texts) - window + 1, _WINDOWS_PER_BATCH):
        chunk = texts[offset : offset + _WINDOWS_PER_BATCH + window - 1]
        segments.append(_compute_chunk_segments(chunk, is_valid_start[offset:], window))
        segments[-1]["start"] += offset
    return np.concatenate(segments)


def _compute_chunk_segments(
    chunk: np.ndarray, is_valid_start: np.ndarray, window: int
) -> np.ndarray:
    window_limit = max_windows(window)
    hashes = hash_substrings(chunk, window - window_limit + 1)
    anchors = _expand_windows(hashes, 1, window_limit, np.minimum)
    run_starts, run_lengths = find_runs(anchors, is_valid_start[: len(anchors)])
    n_segments = -(-run_lengths // window_limit) * is_valid_start[run_starts]
    starts = run_starts.repeat(n_segments) + window_limit * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    n_windows = np.minimum(
        (run_starts + run_lengths).repeat(n_segments) - starts, window_limit
    )

    content_hashes = n_windows.astype(np.uint64)
    for offset in (0, window_limit - 1, n_windows - 1, n_windows + window_limit - 2):
        content_hashes = mix_bits(content_hashes + hashes[starts + offset])
    segments = np.empty(len(starts), SEGMENT)
    segments["anchor"], segments["content"] = mix_bits(anchors[starts]), content_hashes
    segments["start"], segments["windows"] = starts, n_windows
    return segments


def hash_substrings(text: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes. ``length`` must be at least 8."""
    eight_byte_grams = np.ndarray(len(text) - 7, "<u8", text, strides=1).copy()
    hashes = _expand_windows(
        eight_byte_grams, 8, length, lambda left, right: mix_bits(left) + right
    )
    return hashes * _ODD_MULTIPLIER


def _expand_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Expand sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
