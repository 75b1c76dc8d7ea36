"""Exact substring deduplication across documents, using distributed suffix arrays.

A corpus-wide suffix array does not fit on one machine, and only suffixes that start with the same
window need to be compared. Texts are therefore split into segments (see ``anchors``):

1. Shuffle only the anchors to find those that occur in multiple documents, and assign each a
   routing key. Rare anchors whose first occurrences are close together share a key, so a
   duplicated passage is shuffled as long *excerpts* rather than as overlapping segments.
2. Shuffle the excerpts, concatenate them by key and build a suffix array per key, in which
   identical windows are adjacent.
3. Group the windows that also occur in an earlier document by ``doc_id`` and merge them into spans.

Two skew mitigations keep group sizes bounded. A segment with many duplicates in one input block
gets a salted key, and only its first document's occurrences are sent under the anchor key. A hot
anchor, one with very many distinct segments, has its segments split into single windows, each keyed
by its full contents. Hashes are used only for routing; matches are verified on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    struct,
    substring,
    zip_with,
)

from playtally.llm import anchors
from playtally.llm.arrays import (
    KeyGroups,
    to_binary_array,
    iter_bounded_slices,
    flatten_binary_array,
    iter_blocks,
    find_runs_from_mask,
    concat_ranges,
    iter_rows,
    find_runs,
    lengths_to_offsets,
)
from playtally.llm.corpus import (
    deduplicate_by_key,
    get_shuffle_partitions,
    text_or_empty,
)
from playtally.llm.parcels import PAYLOAD_SCHEMA, ParcelShuffle
from playtally.llm.scratch import scratch_tables
from playtally.llm.suffix_array import build_suffix_arrays
from playtally.llm.workers import prepare_workers
from playtally.storage.folders import materialize

# Input bytes per block and per bucket, and batch sizes that bound a task's memory use.
_BLOCK_BYTES = 8 * 2**20
_BUCKET_BYTES = 8 * 2**20
_SHUFFLE_BATCH_BYTES = 8 * 2**20
_WINDOWS_PER_BATCH = 2**18

# Maximum occurrences of a rare anchor, and the byte range within which rare anchors share a key.
_RARE_OCCURRENCE_LIMIT = 8
_SPAN_BYTES = 160

# Keys above these limits are split into single windows, before the shuffle and sort respectively.
_MAX_VARIANTS = 160
_MAX_TEXT_BYTES = 1500

_HOT_ANCHOR = -1
_NO_DOCUMENT = np.iinfo(np.int64).max

# Record type of the ``places`` arrays: one occurrence of a segment or excerpt. ``variant`` is one
# byte of the segment's hash, used to detect hot keys.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "u4"),
        ("variant", "u1"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
    ]
)


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings that also occur in an earlier document.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs in
    a document with a smaller id. Repeats within a single document are kept. Null text is treated as
    empty, and the input is deduplicated by ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``spans`` and ``kept_bytes`` for each document. ``spans`` lists
    the maximal removed ranges as ``start`` and exclusive ``end``; a range may end inside a
    multi-byte character.
    """
    if not anchors.MIN_WINDOW <= min_bytes <= anchors.MAX_WINDOW:
        raise ValueError(
            f"min_bytes must be from {anchors.MIN_WINDOW} to {anchors.MAX_WINDOW}."
        )
    prepare_workers(docs.sparkSession)
    texts = deduplicate_by_key(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_buckets = max(get_shuffle_partitions(docs), total_bytes // _BUCKET_BYTES)
    shuffle = ParcelShuffle(n_buckets, _OCCURRENCE_DTYPE)
    emit_anchors = partial(_emit_anchors, window=min_bytes, shuffle=shuffle)
    emit_excerpts = partial(_emit_excerpts, window=min_bytes, shuffle=shuffle)

    with scratch_tables(docs.sparkSession) as stage_table:
        shared_segments = shuffle.receive(
            texts.sortWithinPartitions("doc_id").mapInArrow(
                emit_anchors, PAYLOAD_SCHEMA
            ),
            lambda bucket, places, _: _find_shared_segments(bucket, places, n_buckets),
            "doc_id long, start int, windows int, route long",
        )
        candidates = texts.join(
            stage_table(_group_by_document(shared_segments)), "doc_id"
        )
        repeats = shuffle.receive(
            candidates.mapInArrow(emit_excerpts, PAYLOAD_SCHEMA),
            lambda _, places, contents: _find_repeats(places, contents, min_bytes),
            "doc_id long, start long, end long",
        )
        spans = materialize(
            _group_by_document(repeats).mapInArrow(
                _merge_spans, "doc_id long, spans array<struct<start: long, end: long>>"
            )
        )

    removed = coalesce("spans", array().cast(spans.schema["spans"].dataType))
    gap_starts = array_prepend(removed["end"], lit(0).cast("long"))
    gap_ends = array_append(removed["start"], length("text").cast("long"))
    gaps = zip_with(gap_starts, gap_ends, lambda a, b: substring("text", a + 1, b - a))
    return texts.join(spans, "doc_id", "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        removed.alias("spans"),
        concat_ws("", gaps.cast("array<string>")).cast("binary").alias("kept_bytes"),
    )


def _group_by_document(df: DataFrame) -> DataFrame:
    """Group by ``doc_id``, collecting the other columns into the struct array ``items``."""
    items = collect_list(struct(*df.drop("doc_id").columns))
    return df.repartition("doc_id").groupBy("doc_id").agg(items.alias("items"))


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], window: int, shuffle: ParcelShuffle
) -> Iterator[pa.RecordBatch]:
    """Route each segment occurrence to its key's bucket. Input must be sorted by ``doc_id``."""
    for block in iter_blocks(
        iter_rows(batches), lambda row: len(row[1]) + 64, _BLOCK_BYTES
    ):
        ids, texts = zip(*block)
        lengths = np.array([len(text) for text in texts])
        segments = anchors.compute_segments(
            np.frombuffer(b"".join(texts), np.uint8), lengths, window
        )
        text_idx = np.searchsorted(np.cumsum(lengths), segments["start"], "right")
        places = np.zeros(len(segments), _OCCURRENCE_DTYPE)
        places["doc_id"], places["variant"] = (
            np.array(ids)[text_idx],
            segments["content"],
        )
        places["start"] = segments["start"] - lengths_to_offsets(lengths)[text_idx]
        places["windows"] = segments["windows"]

        by_content = KeyGroups(segments["content"])
        first_doc = by_content.smallest(places["doc_id"])
        is_common = (by_content.sizes() > _RARE_OCCURRENCE_LIMIT) & by_content.differ(
            places["doc_id"]
        )
        use_anchor_key = ~is_common | (places["doc_id"] == first_doc)
        salted_keys = anchors.mix_bits(segments["content"] + first_doc.view(np.uint64))
        keys = np.append(segments["anchor"][use_anchor_key], salted_keys[is_common])
        emit_idx = np.append(use_anchor_key.nonzero(), is_common.nonzero())
        yield _emit_records(
            shuffle,
            _compute_routing_keys(keys, shuffle.n_buckets),
            places.take(emit_idx),
        )


def _find_shared_segments(bucket: int, places: np.ndarray, n_buckets: int) -> pa.Table:
    """Return a bucket's segments whose anchor occurs in multiple documents, with routing keys."""
    places = places.compress(KeyGroups(places["key"]).differ(places["doc_id"]))
    doc_ids, starts, windows = (
        places[name].copy() for name in ("doc_id", "start", "windows")
    )
    keys = places["key"].astype(int)
    by_anchor = KeyGroups(keys)
    first_doc = by_anchor.smallest(doc_ids)
    first_start = by_anchor.smallest(np.where(doc_ids == first_doc, starts, 2**31 - 1))
    span_keys = anchors.mix_bits(first_doc.view("u8")) + (
        first_start // _SPAN_BYTES
    ).astype("u8")

    distinct_keys, n_variants = np.unique_counts(
        np.unique(keys << 8 | places["variant"]) >> 8
    )
    is_hot = np.isin(keys, distinct_keys[n_variants > _MAX_VARIANTS])
    routes = np.select(
        [by_anchor.sizes() <= _RARE_OCCURRENCE_LIMIT, is_hot],
        [_compute_routing_keys(anchors.mix_bits(span_keys), n_buckets), _HOT_ANCHOR],
        bucket << 32 | keys,
    )
    return pa.table(
        {"doc_id": doc_ids, "start": starts, "windows": windows, "route": routes}
    )


def _emit_excerpts(
    batches: Iterator[pa.RecordBatch], window: int, shuffle: ParcelShuffle
) -> Iterator[pa.RecordBatch]:
    """Extract candidate excerpts from their texts and route them to shuffle buckets."""
    for batch in batches:
        texts, text_lengths = flatten_binary_array(batch["text"])
        text_idx, all_routes, all_places = _locate_excerpts(batch)
        positions = lengths_to_offsets(text_lengths)[text_idx] + all_places["start"]
        lengths = all_places["windows"] + window - 1
        payload_bytes = np.where(
            all_routes == _HOT_ANCHOR, all_places["windows"] * window, lengths
        )
        for chunk in iter_bounded_slices(payload_bytes, _SHUFFLE_BATCH_BYTES):
            routes = all_routes[chunk]
            is_hot = all_routes[chunk] == _HOT_ANCHOR
            contents = _extract_substrings(texts, positions[chunk], lengths[chunk])
            hashes, *payload = _split_into_windows(
                all_places[chunk], contents, is_hot, window
            )
            routes = np.append(
                routes[~is_hot], _compute_routing_keys(hashes, shuffle.n_buckets)
            )
            yield _emit_records(shuffle, routes, *payload)


def _locate_excerpts(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's adjacent segments with the same routing key into excerpts.

    Returns each excerpt's row index, routing key and occurrence record.
    """
    row_idx = batch["items"].value_parent_indices().to_numpy().astype(int)
    fields = [field.to_numpy() for field in batch["items"].flatten().flatten()]
    order = np.argsort(row_idx << 32 | fields[0])
    starts, windows, routes = (field[order] for field in fields)
    run_starts, _ = find_runs(row_idx, routes, starts - lengths_to_offsets(windows))
    places = np.zeros(len(run_starts), _OCCURRENCE_DTYPE)
    places["doc_id"], places["start"] = (
        batch["doc_id"].to_numpy()[row_idx[run_starts]],
        starts[run_starts],
    )
    places["windows"] = np.add.reduceat(windows, run_starts)
    return row_idx[run_starts], routes[run_starts], places


def _split_into_windows(
    places: np.ndarray, contents: pa.Array, should_split: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split the selected excerpts into single windows, appended after the remaining excerpts.

    Returns the new windows' hashes and the updated ``places`` and ``contents``.
    """
    if not should_split.any():
        return np.empty(0, np.uint64), places, contents
    data, lengths = flatten_binary_array(contents.filter(should_split))
    selected = places.compress(should_split)
    exploded = selected.repeat(selected["windows"])
    exploded["start"], exploded["windows"] = (
        concat_ranges(selected["start"], selected["windows"]),
        1,
    )
    positions = concat_ranges(lengths_to_offsets(lengths), selected["windows"])
    window_contents = _extract_substrings(
        data, positions, np.full(len(positions), window)
    )
    return (
        anchors.mix_bits(anchors.hash_substrings(data, window)[positions]),
        np.append(places.compress(~should_split), exploded),
        pa.concat_arrays([contents.filter(~should_split), window_contents]),
    )


def _find_repeats(places: np.ndarray, contents: pa.Array, window: int) -> pa.Table:
    """Return spans covering a bucket's windows that also occur in a document with a smaller id."""
    unique_idx, inverse = _deduplicate_excerpts(places, contents)
    distinct = places.take(unique_idx)
    is_oversized = (
        KeyGroups(distinct["key"]).total(distinct["windows"] + window - 1)
        > _MAX_TEXT_BYTES
    )
    hashes, places, contents = _split_into_windows(
        places, contents, is_oversized[inverse], window
    )
    places["key"][len(places) - len(hashes) :] = hashes
    is_shared = KeyGroups(places["key"]).differ(places["doc_id"])
    places = places.compress(is_shared)
    contents = contents.filter(is_shared)

    unique_idx, inverse = _deduplicate_excerpts(places, contents)
    distinct = places.take(unique_idx)
    distinct["doc_id"] = KeyGroups(inverse).smallest(places["doc_id"])[unique_idx]
    earliest = _find_earliest_documents(distinct, contents.take(unique_idx), window)
    window_offsets = lengths_to_offsets(distinct["windows"])[inverse]

    spans = [np.empty((3, 0), int)]
    for chunk in iter_bounded_slices(places["windows"], _WINDOWS_PER_BATCH):
        doc_ids = places["doc_id"][chunk]
        windows = places["windows"][chunk]
        doc_ids = doc_ids.repeat(windows)
        starts = concat_ranges(places["start"][chunk], windows)
        is_repeat = earliest[concat_ranges(window_offsets[chunk], windows)] < doc_ids
        doc_ids = doc_ids[is_repeat]
        starts = starts[is_repeat]
        run_starts, sizes = find_runs(doc_ids, starts - np.arange(len(starts)))
        spans.append(
            [
                doc_ids[run_starts],
                starts[run_starts],
                starts[run_starts] + sizes + window - 1,
            ]
        )
    return pa.table(
        list(_merge_intervals(*np.hstack(spans))), ["doc_id", "start", "end"]
    )


def _find_earliest_documents(
    places: np.ndarray, contents: pa.Array, window: int
) -> np.ndarray:
    """Return the smallest ``doc_id`` containing each window of each distinct excerpt."""
    windows = places["windows"]
    doc_ids = places["doc_id"].repeat(windows)
    window_offsets = lengths_to_offsets(windows)
    earliest = np.full(len(doc_ids), _NO_DOCUMENT)
    text_bytes = KeyGroups(places["key"]).total(windows + window - 1)
    # Suffix arrays are built in lockstep, so batch texts of similar length together.
    order = np.lexsort((places["key"], text_bytes))
    run_starts, n_excerpts = find_runs(places["key"][order])
    text_lengths = text_bytes[order[run_starts]]
    for chunk in iter_bounded_slices(text_lengths, _WINDOWS_PER_BATCH):
        excerpt_idx = order[concat_ranges(run_starts[chunk], n_excerpts[chunk])]
        texts, lengths = flatten_binary_array(contents.take(excerpt_idx))
        pos_to_window = np.full(len(texts), -1)
        window_idx = concat_ranges(window_offsets[excerpt_idx], windows[excerpt_idx])
        pos_to_window[
            concat_ranges(lengths_to_offsets(lengths), windows[excerpt_idx])
        ] = window_idx

        suffixes = build_suffix_arrays(texts, text_lengths[chunk])
        suffixes = suffixes[pos_to_window[suffixes] >= 0]
        prefixes = sliding_window_view(texts, window)[suffixes]
        match_starts, sizes = find_runs(prefixes.view(f"S{window}").ravel())
        window_idx = pos_to_window[suffixes]
        earliest[window_idx] = np.minimum.reduceat(
            doc_ids[window_idx], match_starts
        ).repeat(sizes)
    return earliest


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, ends = (
            field.to_numpy() for field in batch["items"].flatten().flatten()
        )
        row_idx, *bounds = _merge_intervals(
            batch["items"].value_parent_indices().to_numpy(), starts, ends
        )
        offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield batch.set_column(1, "spans", pa.ListArray.from_arrays(offsets, spans))


def _merge_intervals(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping and adjacent intervals per key, sorting the result by key and start."""
    _, key_idx = np.unique(keys, return_inverse=True)
    order = np.argsort(key_idx << 32 | starts)
    base = key_idx[order] << 32
    max_end = np.maximum.accumulate(base + ends[order])
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (base + starts[order])[1:] > max_end[:-1]
    run_starts, sizes = find_runs_from_mask(is_run_start)
    return (
        keys[order[run_starts]],
        starts[order[run_starts]],
        (max_end - base)[run_starts + sizes - 1],
    )


def _compute_routing_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack the bucket id into the high 32 bits and the key within that bucket into the low 32."""
    return (((hashes >> 32) % n_buckets) << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _emit_records(
    shuffle: ParcelShuffle, routes: np.ndarray, places: np.ndarray, *contents: pa.Array
) -> pa.RecordBatch:
    places["key"] = routes
    return shuffle.send(routes >> 32, places, *contents)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    chunks = iter_bounded_slices(lengths, _WINDOWS_PER_BATCH)
    return to_binary_array(
        np.concatenate([data[concat_ranges(starts[c], lengths[c])] for c in chunks]),
        lengths,
    )


def _deduplicate_excerpts(
    places: np.ndarray, contents: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by key and content, returning first-occurrence indices and inverse indices."""
    content_ids = contents.dictionary_encode().indices.to_numpy().astype(int)
    return np.unique(
        content_ids << 32 | places["key"], return_index=True, return_inverse=True
    )[1:]
