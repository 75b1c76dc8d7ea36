"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, get, length, lit, lower, lpad, sha2, size

from playtally.llm import (
    curriculum,
    line_dedup,
    line_rules,
    maxscore,
    pieces,
    repeated_spans,
    sharding,
    simhash,
    site_quality,
)
from playtally.llm.corpus import deduplicate_by_key, read_corpus_table, text_or_empty

_QUERY_ID_STEP = 100
_PIECE_MODEL = "piece_bpe_32k.model"


def load_default_piece_model(model_dir: str | None = None) -> pieces.PieceModel:
    """Load the 32k-vocabulary tokenizer from ``model_dir``, falling back to ``$TOKENIZER_DIR``."""
    return pieces.PieceModel.load(
        Path(model_dir or os.environ["TOKENIZER_DIR"], _PIECE_MODEL)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level cleaning and flag whether each document retains enough content."""
    cleaned = line_rules.clean_lines(read_corpus_table(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    summary_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return cleaned.select(*summary_cols, *cleaned.drop(*summary_cols).columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how often and when each document is used in training, ordered by first occurrence."""
    sizes = curriculum.compute_document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    plan = curriculum.plan_curriculum(sizes, curriculum.build_ramp_schedules(sizes))
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur in an earlier document and report byte counts per document."""
    return repeated_spans.remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "spans",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches among all vectors for each vector whose id is divisible by 100."""
    vectors = maxscore.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return maxscore.find_top_matches(
        vectors.filter(col("vec_id") % _QUERY_ID_STEP == 0), vectors
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    cleaned = line_dedup.remove_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        col("clean_text").alias("text"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_lines",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 16 shards balanced by row count, with exact duplicates co-located."""
    docs = deduplicate_by_key(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    content = text_or_empty().cast("binary")
    manifest = docs.select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    shards = sharding.assign_shards(docs, sharding.link_exact_duplicates(docs))
    return manifest.join(shards, "doc_id").withColumn(
        "grown_shard", lit(None).cast("int")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pieces.encode(
        docs, load_default_piece_model(), ["id_bytes", "decoded"]
    ).select(
        "doc_id",
        "n_tokens",
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its text, its source and its language within the source."""
    return site_quality.score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
