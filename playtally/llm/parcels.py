"""Reduce shuffle overhead by packing many small records into a few compressed payload rows."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    pack,
    find_runs,
    unpack,
)
from playtally.llm.corpus import get_shuffle_partitions

_PACKED_COLUMNS = ("buckets", "records", "lengths", "contents")
_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {"address": pa.int32(), **dict.fromkeys(_PACKED_COLUMNS, pa.binary())}
)
PAYLOAD_SCHEMA = from_arrow_schema(_PAYLOAD_ARROW_SCHEMA)

# Maximum number of payloads a sender splits its records into, so that payloads stay large.
_FAN_OUT = 1024


@dataclass(frozen=True)
class ParcelShuffle:
    """Groups records of dtype ``records`` by bucket, each with an optional byte string.

    With more buckets than ``fan_out``, the shuffle runs in multiple stages: each payload is routed
    to an address within its bucket range, where it is unpacked and repacked for narrower ranges.
    Every group stays about the size of one bucket.
    """

    n_buckets: int
    records: np.dtype
    fan_out: int = _FAN_OUT

    def send(
        self, buckets: np.ndarray, records: np.ndarray, contents: pa.Array | None = None
    ) -> pa.RecordBatch:
        """Pack records into ``PAYLOAD_SCHEMA`` rows for routing to the given buckets."""
        return _pack_payloads(
            buckets.astype(np.int32), records, contents, self._range_sizes()[0]
        )

    def receive(
        self,
        payloads: DataFrame,
        handler: Callable[[int, np.ndarray, pa.Array | None], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle payloads and apply ``handler(bucket, records, contents)`` per non-empty bucket."""

        def shuffle_and_apply(
            df: DataFrame, func: Callable, output_schema: str
        ) -> DataFrame:
            groups = df.repartitionById(get_shuffle_partitions(df), "address").groupBy(
                "address"
            )
            return groups.applyInArrow(
                lambda group: func(*self._open(group)), output_schema
            )

        def make_repacker(range_size: int) -> Callable:
            return lambda *unpacked: pa.table(_pack_payloads(*unpacked, range_size))

        for range_size in self._range_sizes()[1:]:
            payloads = shuffle_and_apply(
                payloads, make_repacker(range_size), PAYLOAD_SCHEMA
            )
        return shuffle_and_apply(
            payloads, lambda buckets, *rest: handler(int(buckets[0]), *rest), schema
        )

    def _range_sizes(self) -> list[int]:
        sizes = [1]
        while sizes[0] * self.fan_out < self.n_buckets:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes

    def _open(
        self, payloads: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, pa.Array | None]:
        def unpack_column(name: str, dtype: np.dtype | type) -> np.ndarray:
            return np.concatenate(
                [unpack(payload.as_py(), dtype) for payload in payloads[name]]
            )

        contents = None
        if not payloads["contents"].null_count:
            contents = to_binary_array(
                unpack_column("contents", np.uint8), unpack_column("lengths", np.int64)
            )
        return (
            unpack_column("buckets", np.int32),
            unpack_column("records", self.records),
            contents,
        )


def _pack_payloads(
    buckets: np.ndarray, records: np.ndarray, contents: pa.Array | None, range_size: int
) -> pa.RecordBatch:
    range_starts = (buckets - buckets % range_size).astype(np.int64)
    order = np.sort(range_starts << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
    payloads = []
    for start, size in zip(*find_runs(range_starts[order])):
        indices = order[start : start + size]
        payload = {
            "buckets": pack(buckets[indices]),
            "records": pack(records.take(indices)),
        }
        if contents is not None:
            payload["contents"], payload["lengths"] = map(
                pack, flatten_binary_array(contents.take(indices))
            )
        payload["address"] = (
            range_starts[indices[0]] + zlib.crc32(payload["records"]) % range_size
        )
        payloads.append(payload)
    return pa.RecordBatch.from_pylist(payloads, _PAYLOAD_ARROW_SCHEMA)
