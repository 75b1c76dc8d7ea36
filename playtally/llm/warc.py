"""Write web pages as WARC files (ISO 28500) and locate the records in WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, substr

from playtally.llm.arrays import iter_rows
from playtally.llm.corpus import deduplicate_by_key
from playtally.llm.workers import prepare_workers
from playtally.sources.tables import require_exists
from playtally.storage.folders import Location

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + re.escape(_VERSION_PREFIX))
_CONTENT_LENGTH = re.compile(rb"(?i)\r\nContent-Length:[ \t]*(\d{1,18})")
_TARGET_URI = re.compile(rb"(?i)\r\nWARC-Target-URI:[ \t]*([^\r\n]*)")
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

_MAX_HEADER_BYTES = 2**16
_INFLATE_BYTES = 2**13


class Extent(NamedTuple):
    """A byte range in a file: either one valid record or the corrupt bytes between records."""

    offset: int
    length: int
    is_record: bool
    uri: str | None


def write_archive(
    pages_df: DataFrame,
    folder: Location,
    crawled_at: datetime,
    file_bytes: int = 16 * 2**20,
) -> None:
    """Write pages to a new folder of ``.warc.gz`` files, with one gzip member per record.

    ``crawled_at`` is in UTC. Each file holds about ``file_bytes`` of HTML, and the output is
    deterministic. Pages are deduplicated by ``page_id``. Null HTML is written as an empty body,
    and a page without a ``url`` uses its record ID as the target URI.
    """
    prepare_workers(pages_df.sparkSession)
    deduped_df = deduplicate_by_key(
        pages_df.select("page_id", "url", "html"), "page_id", ["html", "url"]
    )
    n_files = (
        1 + (deduped_df.agg(F.sum(octet_length("html"))).first()[0] or 0) // file_bytes
    )

    def to_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                _build_resource_record(*page, crawled_at) for page in iter_rows([batch])
            )
            yield pa.record_batch(
                {"value": pa.array(map(_gzip_without_last_byte, records), pa.binary())}
            )

    (
        deduped_df.repartition(n_files, "page_id")
        .sortWithinPartitions("page_id")
        .select("page_id", col("url").cast("binary"), col("html").cast("binary"))
        .mapInArrow(to_gzip_members, "value binary")
        .select(col("value").cast("string"))
        .write.text(folder.uri, compression="none", lineSep="\0")
    )
    for name in folder.names():
        if part_match := re.fullmatch(r"(part-\d+)-.*(-c\d+)\.txt", name):
            (folder / name).move_to(folder / f"{part_match[1]}{part_match[2]}.warc.gz")


def read_archive(folder: Location) -> DataFrame:
    """Read WARC files recursively, returning each relative path (``file``) and its ``content``.

    Each task holds one file in memory at a time. Checksum verification is left to the file system.
    """
    files_df = require_exists(folder, "The archive").spark.read.load(
        folder.uri,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files_df.select(
        substr("path", lit(len(folder.uri) + 2)).alias("file"), "content"
    )


def iter_extents(content: bytes) -> Iterator[Extent]:
    """Split a file of plain or gzipped records into byte ranges that cover the whole file.

    After corrupt bytes, parsing resumes at the next valid record. An empty file yields one
    zero-length range.
    """
    previous_end = offset = 0
    while start_match := _RECORD_START.search(content, offset):
        offset = start_match.start()
        read_record = (
            _read_gzipped_record
            if start_match[0] == _GZIP_MAGIC
            else _read_plain_record
        )
        end, prefix = read_record(content, offset)
        if not prefix.startswith(_VERSION_PREFIX):
            offset += 1
            continue
        if previous_end < offset:
            yield Extent(previous_end, offset - previous_end, False, None)
        uri_match = _TARGET_URI.search(prefix.partition(_BLANK_LINE)[0])
        yield Extent(
            offset,
            end - offset,
            True,
            uri_match and uri_match[1].decode(errors="replace"),
        )
        previous_end = offset = end
    if previous_end < len(content) or not content:
        yield Extent(previous_end, len(content) - previous_end, False, None)


def _build_resource_record(
    page_id: int, url: bytes | None, html: bytes | None, at: datetime
) -> bytes:
    body = html or b""
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}/{at}/{digest}").urn
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": f"{at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url, _URI_PUNCTUATION) if url else record_id,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + body + _BLANK_LINE


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark restores as the line separator.

    That byte is the most significant byte of the uncompressed length. If it is nonzero, an empty
    gzip member is appended first so that the dropped byte is always zero.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + _empty_gzip_member() if member[-1] else member)[:-1]


def _empty_gzip_member() -> bytes:
    return gzip.compress(b"", mtime=0)


def _read_gzipped_record(content: bytes, at: int) -> tuple[int, bytes]:
    """Return a gzip member's end offset and decompressed prefix (empty if the member is corrupt)."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    prefix = b""
    try:
        while not decompressor.eof and at < len(content):
            chunk = content[at : at + _INFLATE_BYTES]
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
            at += len(chunk) - len(decompressor.unused_data)
    except zlib.error:
        return at, b""
    if (
        decompressor.eof
        and content[at - 1]
        and content.startswith(_empty_gzip_member(), at)
    ):
        at += len(_empty_gzip_member())
    return at, prefix if decompressor.eof else b""


def _read_plain_record(content: bytes, at: int) -> tuple[int, bytes]:
    """Return an uncompressed record's end offset and header.

    The header is empty if ``Content-Length`` is missing or the record is not terminated at the
    declared length.
    """
    header_end = content.find(_BLANK_LINE, at, at + _MAX_HEADER_BYTES)
    length_match = (
        _CONTENT_LENGTH.search(content, at, header_end) if header_end >= 0 else None
    )
    if not length_match:
        return at, b""
    block_end = header_end + len(_BLANK_LINE) + int(length_match[1])
    is_terminated = content.startswith(_BLANK_LINE, block_end)
    return block_end + len(_BLANK_LINE), (
        content[at:header_end] if is_terminated else b""
    )
