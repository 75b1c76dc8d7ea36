"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, drop rows with a null ``doc_id``, deduplicate by ``doc_id``
and treat null text as empty. Source mixing then intentionally upsamples documents, and every copy
is tokenized.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from playtally.llm import curriculum, line_dedup, pieces, simhash, site_quality
from playtally.llm.corpus import (
    has_word,
    deduplicate_by_key,
    read_corpus_table,
    exclude_documents,
)
from playtally.llm.jobs import load_default_piece_model
from playtally.storage.folders import resolve_job_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    scores = site_quality.score_quality(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    unique_docs = deduplicate_by_key(docs, prefer=("text", "source", "lang"))
    return exclude_documents(unique_docs, scores.filter(~col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and drop documents that have no words left as a result."""
    clean_text = col("clean_text")
    document = col("document").withField("text", clean_text)
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length(clean_text).cast("long"))
    return (
        line_dedup.remove_duplicate_lines(docs)
        .filter((size("removed_lines") == 0) | has_word(clean_text))
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first document of each SimHash group."""
    groups = simhash.find_near_duplicate_groups(docs)
    duplicates = groups.filter(col("doc_id") != col("component_id"))
    return exclude_documents(deduplicate_by_key(docs), duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and return them in curriculum order."""
    sizes = curriculum.compute_document_sizes(docs)
    plan = curriculum.plan_curriculum(sizes, curriculum.build_ramp_schedules(sizes))
    return curriculum.apply_curriculum(docs, plan).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, returning ``doc_id``, ``ids`` and ``n_tokens``."""
    return pieces.encode(docs, load_default_piece_model())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage writes a new Parquet table to ``output/<stage name>``, which the next stage reads.
    ``output`` defaults to a new directory under the cluster's shared directory.
    """
    output_dir = resolve_job_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet((output_dir / name).uri)
        docs = spark.read.parquet((output_dir / name).uri)
    return docs
