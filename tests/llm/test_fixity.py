"""Test that WARC archives round-trip and fixity audits report exactly the injected corruption."""

import gzip
import random
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from playtally.llm import fixity, warc
from playtally.storage.folders import Location
from tests.llm.corpora import generate_prose

PAGE_SCHEMA = "page_id long, url string, html string"
FILE_SCHEMA = "file string, content binary"
CRAWLED_AT = datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(13)
    rows = [
        (n, f"https://site.example/{n}", f"<p>{generate_prose(rng, 900)}</p>")
        for n in range(240)
    ]
    return rows + [
        (300, None, None),
        (301, "https://site.example/ä b\r\n", "WARC/1.1\r\n\r\n"),
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "primary copy"
    pages_df = spark.createDataFrame([*pages, pages[0], (None, "u", "h")], PAGE_SCHEMA)
    warc.write_archive(
        pages_df, Location(spark, str(archive_dir)), CRAWLED_AT, file_bytes=400_000
    )
    return archive_dir


def build_tree_from_archive(spark, archive_dir: Path):
    return fixity.build_merkle_tree(
        warc.read_archive(Location(spark, str(archive_dir)))
    )


def build_tree_from_files(spark, *files):
    df_with_conflicting_column = spark.createDataFrame(
        list(files), FILE_SCHEMA
    ).selectExpr("*", "1 AS level")
    return fixity.build_merkle_tree(df_with_conflicting_column)


def test_each_page_is_one_gzip_member(archive, pages):
    bodies = []
    for file in archive.glob("*.warc.gz"):
        content = file.read_bytes()
        for offset, length, is_record, _ in warc.iter_extents(content):
            record = gzip.decompress(content[offset : offset + length])
            header, _, rest = record.partition(b"\r\n\r\n")
            assert is_record and header.endswith(
                b"Content-Length: %d" % (len(rest) - 4)
            )
            bodies.append(rest[:-4].decode())
    assert sorted(bodies) == sorted(html or "" for _, _, html in pages)


def test_audit_locates_each_corruption_type(spark, archive, tmp_path):
    corrupted_file, shortened_file, missing_file, *intact_files = sorted(
        archive.glob("*.warc.gz")
    )
    records = {
        file: list(warc.iter_extents(file.read_bytes()))
        for file in (corrupted_file, shortened_file, missing_file)
    }
    for file in intact_files:
        shutil.copy(file, tmp_path)
    corrupted_record = records[corrupted_file][50]
    dropped_record = records[shortened_file][-3]
    content = bytearray(corrupted_file.read_bytes())
    content[corrupted_record.offset + 200] ^= 1
    (tmp_path / corrupted_file.name).write_bytes(content + b"trailing")
    content = shortened_file.read_bytes()
    (tmp_path / shortened_file.name).write_bytes(
        content[: dropped_record.offset] + content[sum(dropped_record[:2]) :]
    )

    findings = fixity.audit_replica(
        build_tree_from_archive(spark, archive),
        build_tree_from_archive(spark, tmp_path),
    )
    assert sorted(findings.select("file", "offset", "uri", "finding").collect()) == [
        (corrupted_file.name, corrupted_record.offset, corrupted_record.uri, "changed"),
        (corrupted_file.name, corrupted_file.stat().st_size, None, "extra"),
        (shortened_file.name, dropped_record.offset, dropped_record.uri, "missing"),
        *(
            (shortened_file.name, record.offset, record.uri, "moved")
            for record in records[shortened_file][-2:]
        ),
        *(
            (missing_file.name, record.offset, record.uri, "missing")
            for record in records[missing_file]
        ),
    ]


def test_traverses_only_mismatched_subtrees(spark, archive):
    files = [
        (file.name, gzip.decompress(file.read_bytes()))
        for file in archive.glob("*.warc.gz")
    ]
    replica_files = [(files[0][0], files[0][1].replace(b"<p>", b"<b>", 1)), *files[1:]]
    primary = build_tree_from_files(spark, *files)
    replica = build_tree_from_files(spark, *replica_files)
    assert fixity.get_root_digest(primary) != fixity.get_root_digest(replica)
    # Drop the intact files' record nodes, so comparing them would produce extra mismatches.
    pruned_replica = replica.filter(f"level <= {fixity.FILE} OR file = '{files[0][0]}'")
    assert [
        nodes.count() for nodes in fixity.find_mismatches(primary, pruned_replica)
    ] == [1] * 6


def test_merkle_tree_handles_nulls_duplicates_and_empty_input(spark):
    clean_tree = build_tree_from_files(spark, ("a", b"x"), ("b", b""))
    empty_tree = build_tree_from_files(spark)
    dirty_tree = build_tree_from_files(
        spark, ("b", None), ("a", b"x"), ("a", b"x"), (None, b"y")
    )
    assert fixity.get_root_digest(clean_tree) == fixity.get_root_digest(dirty_tree)
    assert fixity.audit_replica(clean_tree, dirty_tree).isEmpty()
    assert fixity.get_root_digest(empty_tree) is None
    assert [
        row.finding for row in fixity.audit_replica(empty_tree, clean_tree).collect()
    ] == ["extra"] * 2


def test_writes_very_long_pages_and_empty_tables(spark, folder):
    pages_df = spark.sql(
        "SELECT id page_id, 'u' url, repeat('x', 17000000) html FROM range(2)"
    )
    warc.write_archive(pages_df, folder / "long", CRAWLED_AT, file_bytes=2**30)
    [file] = warc.read_archive(folder / "long").collect()
    assert [extent.is_record for extent in warc.iter_extents(file.content)] == [
        True,
        True,
    ]
    assert gzip.decompress(file.content).count(b"x" * 17_000_000) == 2
    warc.write_archive(pages_df.limit(0), folder / "none", CRAWLED_AT)
    assert not any(row.content for row in warc.read_archive(folder / "none").collect())
