"""Fixity checks for WARC archive replicas using Merkle trees.

The leaves of a tree are the archive's records. The levels above are 64 KiB and 16 MiB offset
ranges, files, buckets of files by name hash prefix (``SHELF``), and the root. A tree is a regular
table: save it with ``write.partitionBy("level")`` to audit against it later, or to compare two
sites without transferring their files.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.corpus import broadcast_if_small_count
from playtally.llm.warc import iter_extents
from playtally.llm.workers import prepare_workers
from playtally.storage.folders import materialize

ROOT, SHELF, FILE, LARGE_RANGE, SMALL_RANGE, RECORD = LEVELS = range(6)

# Number of low-order bits in which offsets under the same node may differ, by level.
_OFFSET_BITS = {RECORD: 0, SMALL_RANGE: 16, LARGE_RANGE: 24, FILE: 63}
_BUCKET_DIGITS = 3

# Parent nodes per comparison task. Each has at most a few thousand children.
_NODES_PER_TASK = 64

_NODE_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "node": pa.string(),
        "parent": pa.string(),
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "is_record": pa.bool_(),
        "uri": pa.string(),
    }
)


def build_merkle_tree(files: DataFrame) -> DataFrame:
    """Build a Merkle tree, one row per node, in a single pass over ``warc.read_archive`` output.

    Each row has a ``level``, ``node`` and ``parent`` ids and a SHA-256 ``digest``. Leaves also have
    a location, an intact-record flag and a ``uri``. Null content is treated as an empty file, and
    rows with a null ``file`` are skipped. If a file has multiple rows, the one with the greatest
    digest is kept. An archive with no files produces no nodes.
    """
    prepare_workers(files.sparkSession)
    versions = materialize(
        files.where(col("file").isNotNull())
        .select("file", "content")
        .mapInArrow(
            _build_file_trees,
            from_arrow_schema(_NODE_SCHEMA.append(pa.field("version", pa.string()))),
        )
    )
    file_trees = _deduplicate_file_versions(versions)
    buckets = _build_parent_nodes(
        file_trees.where(col("level") == FILE), SHELF, lit("")
    )
    # There are at most 4,096 buckets, so one partition is enough.
    buckets = materialize(buckets.repartition(1))
    root = _build_parent_nodes(buckets, ROOT, lit(None).cast("string"))
    return file_trees.unionByName(buckets.union(root), allowMissingColumns=True)


def get_root_digest(tree: DataFrame) -> str | None:
    """Return the root digest, or None if the archive has no files."""
    return tree.where(col("level") == ROOT).agg(F.max("digest")).first()[0]


def find_mismatches(primary: DataFrame, replica: DataFrame) -> Iterator[DataFrame]:
    """Yield the mismatched nodes at each level as ``node``, ``primary`` and ``replica``.

    Only children of mismatched nodes are compared, so equal roots short-circuit the comparison.
    """
    details = struct(*_NODE_SCHEMA.names[3:])
    nodes = primary.withColumn("primary", details).unionByName(
        replica.withColumn("replica", details), allowMissingColumns=True
    )
    children, n_parents = nodes, 1
    for level in LEVELS:
        mismatches = materialize(
            children.where(col("level") == level)
            .groupBy("node")
            .agg(*(F.max(side).alias(side) for side in ("primary", "replica")))
            .where(~col("primary.digest").eqNullSafe(col("replica.digest")))
            .coalesce(1 + n_parents // _NODES_PER_TASK)
        )
        yield mismatches
        n_parents = mismatches.count()
        parents = broadcast_if_small_count(
            mismatches.select(col("node").alias("parent")), n_parents
        )
        children = (
            nodes.join(parents, "parent", "left_semi") if n_parents else nodes.limit(0)
        )


def audit_replica(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare a replica's tree with the primary's and return one row per discrepancy.

    ``finding`` is ``changed`` if different bytes start at that ``file`` and ``offset``, ``missing``
    if nothing starts there, and ``extra`` for data found only in the replica. It is ``moved`` for
    an intact record at a different offset in the same file, e.g. after bytes were lost or inserted.
    The other columns hold the ``uri`` and each side's length, digest and intact-record flag.
    """
    *_, leaves = find_mismatches(primary, replica)

    def join_on_digest(df: DataFrame, side: str, other: str) -> DataFrame:
        other_digests = leaves.select(
            struct(f"{other}.file", f"{other}.digest").alias(f"in_{other}")
        )
        same_content = struct(f"{side}.file", f"{side}.digest") == col(f"in_{other}")
        return df.join(
            other_digests.where(f"in_{other}.file IS NOT NULL").distinct(),
            same_content,
            "left",
        )

    finding = (
        when(col("primary").isNull(), when(col("in_primary").isNull(), "extra"))
        .when(col("replica").isNotNull() & col("in_primary").isNull(), "changed")
        .when(col("in_replica").isNotNull(), "moved")
        .otherwise("missing")
    )
    location_cols = [
        coalesce(f"primary.{n}", f"replica.{n}").alias(n)
        for n in ("file", "offset", "uri")
    ]
    detail_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in ("primary", "replica")
        for name in ("length", "digest", "is_record")
    ]
    return (
        join_on_digest(
            join_on_digest(leaves, "primary", "replica"), "replica", "primary"
        )
        .select(*location_cols, finding.alias("finding"), *detail_cols)
        .where(col("finding").isNotNull())
    )


def _build_file_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch["file"], batch["content"]):
            nodes = _build_file_tree(file.as_py(), content.as_py() or b"")
            version = pa.repeat(nodes[-1]["digest"], len(nodes))
            yield pa.RecordBatch.from_pylist(nodes, _NODE_SCHEMA).append_column(
                "version", version
            )


def _build_file_tree(file: str, content: bytes) -> list[dict]:
    """Build one file's subtree bottom-up. The file-level node comes last."""
    name_hash = sha256(file.encode()).hexdigest()[:32]

    def make_node_id(level: int, offset: int) -> str:
        if level == SHELF:
            return name_hash[:_BUCKET_DIGITS]
        return f"{name_hash}/{offset >> _OFFSET_BITS[level]:x}"

    def make_node(level: int, offset: int, payload: bytes) -> dict:
        return {
            "level": level,
            "node": make_node_id(level, offset),
            "parent": make_node_id(level - 1, offset),
            "digest": sha256(b"%d:%b" % (level, payload)).hexdigest(),
            "file": file,
            "offset": offset,
        }

    nodes = children = [
        make_node(
            RECORD,
            extent.offset,
            content[extent.offset : extent.offset + extent.length],
        )
        | extent._asdict()
        for extent in iter_extents(content)
    ]
    for level in (SMALL_RANGE, LARGE_RANGE, FILE):
        sibling_groups = [
            list(group) for _, group in groupby(children, lambda child: child["parent"])
        ]
        children = [
            make_node(level, group[0]["offset"], _serialize_children(group))
            for group in sibling_groups
        ]
        nodes = nodes + children
    return nodes


def _serialize_children(children: list[dict]) -> bytes:
    return ",".join(child["node"] + child["digest"] for child in children).encode()


def _deduplicate_file_versions(versions: DataFrame) -> DataFrame:
    files = versions.where(col("level") == FILE).groupBy("file")
    if files.count().where(col("count") > 1).count():
        max_versions = files.agg(F.max("version").alias("version"))
        versions = versions.join(
            max_versions, ["file", "version"], "left_semi"
        ).distinct()
    return versions.select(_NODE_SCHEMA.names)


def _build_parent_nodes(
    children: DataFrame, level: int, grandparent: Column
) -> DataFrame:
    entries = array_join(sort_array(collect_list(concat("node", "digest"))), ",")
    digest = sha2(concat(lit(f"{level}:"), entries), 256)
    return (
        children.groupBy("parent")
        .agg(digest.alias("digest"))
        .select(lit(level), "parent", grandparent, "digest")
        .toDF("level", "node", "parent", "digest")
    )
