"""The line profiles of ``line_dedup`` in NumPy, which costs less than built-in lambdas."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from playtally.llm.anchors import mix_bits
from playtally.llm.arrays import (
    flatten_binary_array,
    pack,
    concat_ranges,
    find_runs,
    lengths_to_offsets,
    unpack,
)
from playtally.llm.workers import prepare_workers

# Words are counted in a hash table of this fixed size.
_PAGES, _SLOTS = 32, 2**22

# A sort key holds a line's number within its block, a word's level and this much of its hash.
_LEVEL_BITS, _HASH_BITS = 7, 46
_TOKEN_BITS = _LEVEL_BITS + _HASH_BITS
_BLOCK_LINES = 2 ** (63 - _TOKEN_BITS)

_LEADING_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def profile_lines(
    lines: DataFrame, threshold: Fraction, long_line_words: int
) -> DataFrame:
    """Replace each non-blank ``line`` by its ``size``, ``bitmap``, ``half`` and ``prefix``.

    Two words of one line count as one here if 46 bits of their hashes agree.
    """
    prepare_workers(lines.sparkSession)
    levels = _build_frequency_levels(lines)

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK_LINES):
                yield _build_profiles(
                    batch.slice(at, _BLOCK_LINES), levels, threshold, long_line_words
                )

    added = "size int, bitmap long, half long, prefix array<long>"
    schema = f"{lines.drop('line').schema.toDDL()}, {added}"
    return lines.withColumn("line", _line_with_trailing_space()).mapInArrow(
        profiles, schema
    )


def _line_with_trailing_space() -> Column:
    return concat("line", lit(" ")).cast("binary")


def _build_frequency_levels(lines: DataFrame) -> np.ndarray:
    """For each slot, twice the binary logarithm of the number of its words in all lines."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), _BLOCK_LINES):
                _, hashes = _hash_words(batch[0].slice(at, _BLOCK_LINES))
                np.add.at(counts, hashes & (_SLOTS - 1), 1)
        pages = [pack(page) for page in np.split(counts, _PAGES)]
        yield pa.record_batch({"page": range(_PAGES), "counts": pages})

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in parts:
            total += sum(unpack(counts.as_py(), np.int64) for counts in batch["counts"])
        page_levels = np.ceil(2 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        yield pa.record_batch(
            {"page": batch["page"][:1], "levels": [page_levels.tobytes()]}
        )

    # A task fills the same table however much it reads, so fewer tasks shuffle less.
    cores = lines.sparkSession.sparkContext.defaultParallelism
    texts = lines.select(_line_with_trailing_space()).coalesce(cores)
    pages = texts.mapInArrow(count, "page long, counts binary").groupBy("page")
    levels = np.zeros((_PAGES, _SLOTS // _PAGES), np.uint8)
    for page, page_levels in pages.applyInArrow(
        add_up, "page long, levels binary"
    ).collect():
        levels[page] = np.frombuffer(page_levels, np.uint8)
    return levels.ravel()


def _hash_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each line, which ends in a space, and all their hashes in a row."""
    data, lengths = flatten_binary_array(lines)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    eight_bytes = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=1
    )

    def hashed(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        part = eight_bytes[positions] & _LEADING_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix_bits(mix_bits(part) + bytes_left.view(np.uint64))

    hashes = hashed(starts, ends - starts)
    longer = np.flatnonzero(ends - starts > 8)
    n_more = (ends[longer] - starts[longer] - 1) // 8
    owners = longer.repeat(n_more)
    positions = starts[owners] + 8 * concat_ranges(np.ones_like(n_more), n_more)
    np.add.at(hashes, owners, hashed(positions, ends[owners] - positions))
    n_words = np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0)
    return n_words, (hashes >> (64 - _HASH_BITS)).view(np.int64)


def _build_profiles(
    block: pa.RecordBatch, levels: np.ndarray, threshold: Fraction, long_line_words: int
) -> pa.RecordBatch:
    n_words, hashes = _hash_words(block["line"])
    line_nos = np.arange(len(block)).repeat(n_words)
    keys = np.sort(
        (line_nos << _LEVEL_BITS | levels[hashes & (_SLOTS - 1)]) << _HASH_BITS | hashes
    )
    keys = keys[find_runs(keys)[0]]
    firsts, sizes = find_runs(keys >> _TOKEN_BITS)

    spare = 1 - threshold
    prefix_sizes = sizes * spare.numerator // spare.denominator + 1
    rarest = keys[concat_ranges(firsts, prefix_sizes)] % 2**_TOKEN_BITS >> (
        _HASH_BITS - 32
    )
    offsets = np.append(lengths_to_offsets(prefix_sizes), len(rarest)).astype(np.int32)
    half = np.bitwise_xor.reduceat((keys >> 6 & 1) << (keys & 63), firsts)
    return (
        block.drop_columns("line")
        .append_column("size", pa.array(sizes, pa.int32()))
        .append_column(
            "bitmap", pa.array(np.bitwise_xor.reduceat(1 << (keys & 63), firsts))
        )
        .append_column("half", pa.array(half, mask=sizes < long_line_words))
        .append_column("prefix", pa.ListArray.from_arrays(offsets, rarest))
    )
