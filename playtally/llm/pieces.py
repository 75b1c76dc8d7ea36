"""SentencePiece encoding via a lookup table of the corpus's distinct words, and decoding.

If no piece in a model spans a word and the whitespace after it, a text's token ids are the
concatenated ids of its *chunks*, where a chunk is a word with its leading spaces. Texts are read in
blocks. Each block sends lookup requests for its distinct chunks to their hash buckets, where each
chunk is tokenized once for the whole corpus. The responses are joined to the block's layout, which
maps positions to chunks. A frequent word therefore costs one lookup per block, and the full text
is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64_hexdigest, xxh3_64_intdigest

from playtally.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    iter_blocks,
    find_runs_from_mask,
    pack,
    concat_ranges,
    iter_rows,
    find_runs,
    lengths_to_offsets,
    unpack,
)
from playtally.llm.corpus import get_shuffle_partitions, text_or_empty
from playtally.llm.workers import prepare_workers

_WORD_BOUNDARY_MARKER = "▁"
_CHUNKS_PER_BATCH = 20_000

# Maps each output format to its column type and a converter that takes the token ids and model.
_OUTPUT_FORMATS = {
    "ids": ("array<int>", lambda ids, _: ids),
    "id_bytes": ("binary", lambda ids, _: ids.astype("<u4").tobytes()),
    "decoded": ("string", lambda ids, model: model.processor.decode(ids.tolist())),
}


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model, shipped with tasks so executors need no model file."""

    proto: bytes

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a model file, raising ``ValueError`` if it cannot encode words independently."""
        model = cls(Path(path).read_bytes())
        processor = model.processor
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        crosses_words = any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
        if crosses_words or processor.normalize("a") != f"{_WORD_BOUNDARY_MARKER}a":
            raise ValueError(f"The pieces of {path} do not all end where a word ends.")
        return model

    @property
    def processor(self) -> SentencePieceProcessor:
        """The SentencePiece processor, loaded once per process."""
        return _load_processor(self.proto)


def encode(
    docs: DataFrame,
    model: PieceModel,
    formats: Sequence[str] = ("ids",),
    block_bytes: int = 2**23,
) -> DataFrame:
    """Tokenize each text, returning ``doc_id``, ``n_tokens`` and a column for each of ``formats``.

    Token ids include BOS and EOS. ``ids`` is an array, ``id_bytes`` stores them as little-endian
    unsigned 32-bit integers, and ``decoded`` is the text they decode to.

    Every row is encoded, including those with null or duplicate ids. Null text is treated as empty.
    A task holds one ``block_bytes`` block of text in memory, or the distinct words of one shuffle
    partition. ``docs`` is read twice, so materialize any random sample before encoding it.
    """
    columns = [
        "doc_id long",
        "n_tokens long",
        *(f"{fmt} {_OUTPUT_FORMATS[fmt][0]}" for fmt in formats),
    ]
    prepare_workers(docs.sparkSession)
    n_buckets = get_shuffle_partitions(docs)
    # Requests and layouts use separate scans. Sort so both, and any retry, build identical blocks.
    texts_df = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    ).sortWithinPartitions("doc_id", "text")

    def map_blocks(build_batch, schema: str) -> DataFrame:
        return texts_df.mapInArrow(
            lambda batches: map(
                build_batch, _build_blocks(batches, model, block_bytes, n_buckets)
            ),
            schema,
        )

    responses_df = (
        map_blocks(
            _build_requests, "block string, bucket int, chunks binary, sizes binary"
        )
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(
            lambda requests: _tokenize_requests(requests, model),
            "asker string, bucket int, lengths binary, ids binary",
        )
    )
    layouts_df = map_blocks(
        _build_layout,
        "block string, doc_ids array<long>, words array<long>, places binary, slots binary",
    )
    return (
        layouts_df.groupBy("block")
        .cogroup(responses_df.groupBy("asker"))
        .applyInArrow(
            lambda left, right: _assemble_token_ids(left, right, model, formats),
            ", ".join(columns),
        )
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, ignoring BOS and EOS. Null input returns null."""

    @arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        rows = id_lists.to_numpy(zero_copy_only=False)
        texts = [
            None if row is None else model.processor.decode(row.tolist())
            for row in rows
        ]
        return pa.array(texts, pa.string())

    return decoded(ids)


class _Block(NamedTuple):
    """A dictionary-encoded block of documents.

    ``words`` holds each document's chunk count, ``slots`` indexes into the distinct ``chunks``, and
    ``buckets`` holds each distinct chunk's hash bucket.
    """

    name: str
    doc_ids: tuple[int | None, ...]
    words: np.ndarray
    slots: np.ndarray
    chunks: pa.Array
    buckets: np.ndarray


@lru_cache(maxsize=2)
def _load_processor(proto: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=proto)


def _build_blocks(
    batches: Iterator[pa.RecordBatch],
    model: PieceModel,
    block_bytes: int,
    n_buckets: int,
) -> Iterator[_Block]:
    normalize = model.processor.normalize
    marker = _WORD_BOUNDARY_MARKER.encode()
    texts = (
        (doc_id, normalize(text).replace(marker, b" ") if text else b"")
        for doc_id, text in iter_rows(batches)
    )
    for block_index, block in enumerate(
        iter_blocks(texts, lambda row: len(row[1]) + 64, block_bytes)
    ):
        doc_ids, normalized = zip(*block)
        chunks, chunk_counts = _split_chunks(pa.array(normalized, pa.large_binary()))
        dict_array = chunks.dictionary_encode()
        distinct_chunks = chain.from_iterable(_lists(dict_array.dictionary))
        hashes = np.fromiter(map(xxh3_64_intdigest, distinct_chunks), np.uint64)
        name = f"{TaskContext.get().partitionId()}-{block_index}-{xxh3_64_hexdigest(hashes)}"
        buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
        yield _Block(
            name,
            doc_ids,
            chunk_counts,
            dict_array.indices.to_numpy(),
            dict_array.dictionary,
            buckets,
        )
        pa.default_memory_pool().release_unused()


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split normalized texts into space-prefixed chunks; return the chunks and per-text counts."""
    data, sizes = flatten_binary_array(texts)
    is_space = data == ord(" ")
    is_start = is_space & ~np.roll(is_space, 1)
    is_start[lengths_to_offsets(sizes)[sizes > 0]] = True
    starts, lengths = find_runs_from_mask(is_start)
    return to_binary_array(data, lengths), np.diff(
        np.searchsorted(starts, np.cumsum(sizes)), prepend=0
    )


def _lists(chunks: pa.Array) -> Iterator[list[bytes]]:
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        yield chunks.slice(start, _CHUNKS_PER_BATCH).to_numpy(
            zero_copy_only=False
        ).tolist()


def _build_requests(block: _Block) -> pa.RecordBatch:
    order = np.argsort(block.buckets, kind="stable")
    starts, counts = find_runs(block.buckets[order])
    requests = [
        flatten_binary_array(block.chunks.take(order[i : i + n]))
        for i, n in zip(starts, counts)
    ]
    return pa.record_batch(
        {
            "block": pa.array([block.name] * len(requests), pa.string()),
            "bucket": block.buckets[order[starts]].astype(np.int32),
            "chunks": pa.array([pack(data) for data, _ in requests], pa.binary()),
            "sizes": pa.array([pack(sizes) for _, sizes in requests], pa.binary()),
        }
    )


def _build_layout(block: _Block) -> pa.RecordBatch:
    """Encode chunks as frequency ranks, which compress well, with each rank's response position."""
    request_order = np.argsort(block.buckets, kind="stable")
    positions = np.argsort(-np.bincount(block.slots)[request_order], kind="stable")
    ranks = np.empty(len(request_order), np.int32)
    ranks[request_order[positions]] = np.arange(len(request_order))
    return pa.record_batch(
        {
            "block": [block.name],
            "doc_ids": pa.array([block.doc_ids], pa.list_(pa.int64())),
            "words": [block.words],
            "places": [pack(np.diff(positions, prepend=0).astype(np.int32))],
            "slots": [pack(ranks[block.slots])],
        }
    )


def _tokenize_requests(
    requests: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    """Yield the token ids for each request. Chunks are tokenized on first use and then cached."""
    cached_chunks, lengths, ids = (
        pa.array([], pa.large_binary()),
        np.empty(0, "i4"),
        np.empty(0, "i4"),
    )
    for batch in requests:
        request_chunks = [
            to_binary_array(unpack(data, np.uint8), unpack(sizes, np.int64))
            for _, _, data, sizes in iter_rows([batch])
        ]
        dict_array = pa.concat_arrays(
            [cached_chunks, *request_chunks]
        ).dictionary_encode()
        chunk_indices = np.split(
            dict_array.indices.to_numpy()[len(cached_chunks) :],
            np.cumsum([*map(len, request_chunks)])[:-1],
        )
        new_tokens = _tokenize_chunks(
            dict_array.dictionary[len(cached_chunks) :], model.processor
        )
        lengths, ids = (
            np.concatenate(parts) for parts in zip((lengths, ids), *new_tokens)
        )
        cached_chunks = dict_array.dictionary
        pa.default_memory_pool().release_unused()
        starts = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "asker": batch["block"],
                "bucket": batch["bucket"],
                "lengths": [pack(lengths[idx]) for idx in chunk_indices],
                "ids": [
                    pack(ids[concat_ranges(starts[idx], lengths[idx])])
                    for idx in chunk_indices
                ],
            }
        )


def _tokenize_chunks(
    chunks: pa.Array, processor: SentencePieceProcessor
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize chunks in batches, yielding per-chunk token counts and the flattened token ids."""
    space_ids = [processor.piece_to_id(_WORD_BOUNDARY_MARKER)]
    for batch in _lists(chunks):
        # Strip the first space because the model adds it back.
        encoded = processor.encode([chunk[1:] for chunk in batch], num_threads=1)
        encoded = [ids or space_ids for ids in encoded]
        yield np.fromiter(map(len, encoded), "i4"), np.fromiter(
            chain.from_iterable(encoded), "i4"
        )


def _assemble_token_ids(
    layouts: pa.Table, responses: pa.Table, model: PieceModel, formats: Sequence[str]
) -> pa.Table:
    """Assemble each document's token ids from the block layout and the lookup responses."""
    if len(layouts) != 1:
        raise RuntimeError(
            "The texts differed between two reads. Store them in a table first."
        )
    [layout] = layouts.to_pylist()
    sorted_responses = responses.sort_by("bucket").to_pydict()
    bos_eos = [model.processor.bos_id()], [model.processor.eos_id()]
    lengths, ids = (
        np.concatenate(
            [
                np.empty(0, np.int32),
                *(unpack(part, np.int32) for part in sorted_responses[name]),
            ]
        )
        for name in ("lengths", "ids")
    )
    positions = np.cumsum(unpack(layout["places"], np.int32))
    starts, lengths = lengths_to_offsets(lengths)[positions], lengths[positions]
    encoded_docs = [
        np.concatenate(
            (bos_eos[0], ids[concat_ranges(starts[ranks], lengths[ranks])], bos_eos[1]),
            dtype="i4",
        )
        for ranks in np.split(
            unpack(layout["slots"], np.int32), np.cumsum(layout["words"])[:-1]
        )
    ]
    doc_ids = pa.array(layout["doc_ids"], pa.int64())
    columns = {
        "doc_id": doc_ids,
        "n_tokens": [len(token_ids) for token_ids in encoded_docs],
    }
    for fmt in formats:
        columns[fmt] = [
            _OUTPUT_FORMATS[fmt][1](token_ids, model) for token_ids in encoded_docs
        ]
    return pa.table(columns)
