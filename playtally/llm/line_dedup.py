"""Near-duplicate line removal using an exact set-similarity join.

Each line is treated as a set of words, and two lines match if their Jaccard similarity meets a
threshold. With words sorted rarest first, matching lines must share a word in their prefixes (Xiao,
Wang, Lin and Yu, 2008). Candidate pairs are pruned by length, positional and bitmap filters
(Sandes, Teodoro and Melo, 2020), then verified on the actual words; hash collisions can add
candidates but never drop one. Only built-in functions are used, unless ``native=False`` delegates
splitting, counting and sorting words to ``line_profiles``.

A line needs only one earlier match, so duplicate groups are never expanded into pairs:

1. Find exact duplicates with an aggregation.
2. Find postings with at least one candidate using semi-joins, which stop at the first match.
3. Verify each of those lines against its best earlier candidate.
4. Verify only the remaining unmatched lines against all their earlier candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from playtally.functions.once import evaluate_once
from playtally.llm import line_profiles
from playtally.llm.corpus import (
    broadcast_if_small_count,
    has_word,
    deduplicate_by_key,
    normalize_whitespace,
)
from playtally.llm.scratch import scratch_tables
from playtally.storage.folders import materialize

_LINE_KEY = ["doc_id", "line_no"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]

# Posting columns required by the candidate filters.
_SKETCH_COLUMNS = ["token", "after", "after_line", "half", "bitmap", "size", "pos"]

# Sizing of the word frequency hash table sent to every task. It scales with line count, up to 8 MB.
_PAGE_SLOTS = 1024
_LINES_PER_PAGE = 4096
_MAX_PAGES = 8192

# The table is collected in this many chunks, few enough for Spark to avoid sort-based aggregation.
_TABLE_PARTS = 64

# A word's frequency level is 2 * log2(number of lines containing it). Up to the first level here
# (16,384 lines), a single task may join all its postings. The second corresponds to 64 lines.
_MAX_UNSPLIT_LEVEL, _NEIGHBOURHOOD_LEVEL = 28, 12

# Up to this level (1,024 lines), a probe may scan its full posting list for a line not yet compared.
_MAX_SEARCHED_LEVEL = 20

# Lines with at least this many words use a 128-bit bitmap instead of a 64-bit one.
_LONG_LINE_WORDS = 80

# The few lines that have a candidate get a wider bitmap, stored in these 64-bit columns.
_FINE_BITMAP_COLUMNS = [f"fine_{part}" for part in range(8)]

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"


def remove_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, *, native: bool = True
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line.

    Lines are split on LF and numbered from 0. A line is removed if it matches any earlier line by
    ``doc_id`` and line number, even one in the same document or one that is itself removed. Words
    are compared exactly. Blank lines and null texts are preserved.

    Returns one row per ``doc_id``, with ``clean_text``, ``removed_lines`` (line numbers) and
    ``document`` (a struct of all input columns).
    """
    unique_docs = deduplicate_by_key(docs)
    duplicates = find_duplicate_lines(
        unique_docs.select("doc_id", "text"), threshold, native=native
    )
    removed_by_doc = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list("line_no")).alias("nos")
    )
    removed_lines = coalesce("nos", F.array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), F.size(lines) - 1), "nos")
        return concat_ws(
            "\n", transform(retained_line_nos, lambda line_no: lines[line_no])
        )

    text = col("document.text")
    clean_text = transform(F.array(split(text, "\n")), rebuild_text)[0]
    return (
        unique_docs.select("doc_id", struct("*").alias("document"))
        .join(
            broadcast_if_small_count(removed_by_doc, duplicates.count()),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            when(col("nos").isNull(), text).otherwise(clean_text).alias("clean_text"),
            removed_lines.alias("removed_lines"),
            "document",
        )
    )


def find_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, *, native: bool = True
) -> DataFrame:
    """Return ``doc_id`` and ``line_no`` of lines matching an earlier line. Ids must be unique."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    jaccard = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )

    with scratch_tables(docs.sparkSession) as checkpoint:
        with _profile_lines(lines, jaccard, native) as (counted_lines, profiles):
            exact_duplicates = checkpoint(
                counted_lines.filter("NOT is_first").select(_LINE_KEY)
            )
            postings = _find_candidate_postings(profiles, jaccard, checkpoint)
        candidate_keys = checkpoint(postings.select(_LINE_KEY).distinct())
        n_candidates = candidate_keys.count()
        texts = checkpoint(_with_line_text(candidate_keys, n_candidates, docs))
        fine_bitmaps = broadcast_if_small_count(
            _build_fine_bitmaps(texts), 4 * n_candidates
        )
        postings = checkpoint(postings.join(fine_bitmaps, _LINE_KEY))

        matched = checkpoint(
            _verify_candidates(_find_best_candidates(postings, jaccard), texts, jaccard)
        )
        unmatched = postings.join(
            broadcast_if_small_count(matched, matched.count()), _LINE_KEY, "left_anti"
        )
        fallback_matches = _verify_candidates(
            _find_earlier_candidates(unmatched, postings, jaccard), texts, jaccard
        )
        return materialize(exact_duplicates.union(matched).union(fallback_matches))


@dataclass(frozen=True)
class _JaccardThreshold:
    """Bounds and filters for a threshold of ``numerator / denominator``, in integer arithmetic."""

    numerator: int
    denominator: int

    def allows(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets of combined size ``size_sum`` sharing ``overlap`` words match."""
        weight = self.numerator + self.denominator
        return overlap.cast("long") * weight >= size_sum.cast("long") * self.numerator

    def probing_prefix(self, size: Column) -> Column:
        """Return the prefix length guaranteed to share a word with any matching set."""
        return self._prefix(size, self.numerator, self.denominator)

    def indexing_prefix(self, size: Column) -> Column:
        """Return the prefix length guaranteed to share a word with any match at least as large."""
        return self._prefix(size, 2 * self.numerator, self.numerator + self.denominator)

    @staticmethod
    def _prefix(size: Column, numerator: int, denominator: int) -> Column:
        return (
            call_function(
                "div", size.cast("long") * (denominator - numerator), lit(denominator)
            ).cast("int")
            + 1
        )

    def most_unshared(self, size: Column) -> Column:
        """Return the maximum symmetric difference with a match of equal or smaller size."""
        scaled_bound = size.cast("long") * (2 * (self.denominator - self.numerator))
        return call_function(
            "div", scaled_bound, lit(self.denominator + self.numerator)
        )

    def may_match(self, min_difference: Column) -> Column:
        """Apply the bitmap, length and positional filters to postings ``a`` and ``b``.

        ``min_difference`` is a lower bound on the size of their lines' symmetric difference.
        """
        size_sum = col("a.size") + col("b.size")
        bitmap_filter = self.allows(shiftright(size_sum - min_difference, 1), size_sum)
        length_filter = self.allows(least("a.size", "b.size"), size_sum)
        positional_filter = self.allows(
            expr("least(a.size - a.pos, b.size - b.pos)"), size_sum
        )
        return bitmap_filter & length_filter & positional_filter


@contextmanager
def _cached(rows: DataFrame, array: str) -> Iterator[DataFrame]:
    """Temporarily cache numeric columns and one ``array`` column, which is read only if needed."""
    # Spark tries to compress each flat column, which is wasted on hashes, but skips structs.
    packed = rows.select(struct(*rows.drop(array).columns).alias("numbers"), array)
    try:
        yield packed.persist().select("numbers.*", array)
    finally:
        packed.unpersist()


@contextmanager
def _disable_aqe(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution, which never reuses a shuffle of cached rows."""
    original_value = spark.conf.get(_AQE_ENABLED_CONF)
    spark.conf.set(_AQE_ENABLED_CONF, "false")
    try:
        yield
    finally:
        spark.conf.set(_AQE_ENABLED_CONF, original_value)


@contextmanager
def _profile_lines(
    lines: DataFrame, jaccard: _JaccardThreshold, native: bool
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield all non-blank lines with copy counts, and the profiles of their first occurrences."""
    line = col("line")
    digest = [xxhash64(lit(name), line).alias(name) for name in _DIGEST_COLUMNS]
    non_blank = lines.filter(has_word(line)).select("*", *digest)
    if not native:
        threshold = Fraction(jaccard.numerator, jaccard.denominator)
        profiled = line_profiles.profile_lines(non_blank, threshold, _LONG_LINE_WORDS)
        with _cached(profiled, "prefix") as profiles:
            counted_lines = _with_copy_counts(profiles)
            yield counted_lines, counted_lines.filter("is_first")
        return
    # Codegen does not cover the argument of transform, so normalize whitespace in an earlier step.
    normalized = non_blank.select(
        *_LINE_KEY,
        *_DIGEST_COLUMNS,
        evaluate_once(normalize_whitespace(line)).alias("line"),
    )
    hashes = transform(_distinct_words(line), lambda word: F.hash(word))
    with _cached(
        normalized.withColumn("hashes", hashes).drop("line"), "hashes"
    ) as hashed_lines:
        counted_lines = _with_copy_counts(hashed_lines)
        n_pages = min(
            2 ** (hashed_lines.count() // _LINES_PER_PAGE).bit_length(), _MAX_PAGES
        )
        unique_lines = counted_lines.filter("is_first").withColumn(
            "levels", _build_frequency_levels(hashed_lines, n_pages)
        )
        with _cached(
            _build_profiles(unique_lines, n_pages, jaccard), "prefix"
        ) as profiles:
            yield counted_lines, profiles


def _distinct_words(normalized_text: Column) -> Column:
    return array_except(split(normalized_text, " "), lit([""]))


def _with_copy_counts(hashed_lines: DataFrame) -> DataFrame:
    """Add each line's occurrence count (``copies``) and a first-occurrence flag (``is_first``)."""
    aggregations = [F.min("doc_id").alias("doc_id"), count("*").alias("copies")]
    counts = materialize(
        hashed_lines.groupBy(_DIGEST_COLUMNS)
        .agg(*aggregations)
        .filter(col("copies") > 1)
    )
    n_groups = counts.count()
    # Find the first document, then its first line, because min over a struct would require a sort.
    duplicate_groups = materialize(
        hashed_lines.join(
            broadcast_if_small_count(counts, n_groups), [*_DIGEST_COLUMNS, "doc_id"]
        )
        .groupBy(*_DIGEST_COLUMNS, "copies", col("doc_id").alias("first_doc"))
        .agg(F.min("line_no").alias("first_line"))
    )
    is_first = expr("copies IS NULL OR doc_id = first_doc AND line_no = first_line")
    return hashed_lines.join(
        broadcast_if_small_count(duplicate_groups, n_groups), _DIGEST_COLUMNS, "left"
    ).withColumns({"is_first": is_first, "copies": coalesce("copies", lit(1))})


def _build_frequency_levels(hashed_lines: DataFrame, n_pages: int) -> Column:
    """Build a scalar subquery for the array of ``2 * level + 1`` per slot, counted over all lines.

    At one byte per slot, the array stays in the CPU cache during word lookups.
    """
    spark = hashed_lines.sparkSession
    n_slots = n_pages * _PAGE_SLOTS
    # Count every slot one extra time so that empty slots still appear in the array.
    start = col("id").cast("int")
    slots = spark.range(0, n_slots, _PAGE_SLOTS).select(
        sequence(start, start + _PAGE_SLOTS - 1)
    )
    # Each task builds the same small table regardless of input size, so fewer tasks shuffle less.
    padded = (
        hashed_lines.coalesce(spark.sparkContext.defaultParallelism)
        .select("hashes")
        .union(slots)
    )
    all_words = padded.select(explode("hashes"))
    counts = all_words.groupBy(_hash_slot(col("col"), n_pages).alias("slot")).count()
    level = expr("int(least(ceil(2 * log2(greatest(count - 1, 1))), 63))")
    entries = sort_array(collect_list(shiftleft("slot", 7) + 2 * level + 1))
    levels = transform(entries, lambda entry: entry.bitwiseAND(127).cast("byte"))
    chunks = counts.groupBy(
        floor(col("slot") / (n_slots // _TABLE_PARTS)).alias("part")
    ).agg(levels.alias("levels"))
    sorted_chunks = sort_array(collect_list(struct("part", "levels")))
    return chunks.agg(flatten(sorted_chunks["levels"])).scalar()


def _hash_slot(word_hash: Column, n_pages: int) -> Column:
    return word_hash.bitwiseAND(n_pages * _PAGE_SLOTS - 1)


def _token_level() -> Column:
    return shiftright("token", 32)


def _build_profiles(
    lines: DataFrame, n_pages: int, jaccard: _JaccardThreshold
) -> DataFrame:
    """Compute each line's ``size``, token ``prefix``, ``bitmap`` and ``half``.

    ``half`` is a bitmap of about half the words. A token packs a word's frequency level above its
    hash, so tokens sort rarest first.
    """
    hashes, size = col("hashes"), F.size("hashes")

    def encode_token(word_hash: Column) -> Column:
        # Spark sorts several times faster when the elements are non-nullable.
        entry = coalesce(
            col("levels")[_hash_slot(word_hash, n_pages)].cast("long"), lit(0)
        )
        # The entry's lowest bit offsets the signed hash into the unsigned range.
        return shiftleft(entry, 31) + word_hash

    def build_bitmap(bit_fn: Callable[[Column], Column]) -> Column:
        def toggle_bit(acc: Column, word_hash: Column) -> Column:
            return acc.bitwiseXOR(
                call_function("shiftleft", bit_fn(word_hash), word_hash)
            )

        return aggregate(hashes, lit(0).cast("long"), toggle_bit)

    half_bitmap = build_bitmap(
        lambda word_hash: shiftrightunsigned(word_hash, 31).cast("long")
    )
    sorted_tokens = sort_array(transform(hashes, encode_token))
    return lines.select(
        *_LINE_KEY,
        "copies",
        size.alias("size"),
        build_bitmap(lambda _: lit(1).cast("long")).alias("bitmap"),
        when(size >= _LONG_LINE_WORDS, half_bitmap).alias("half"),
        F.slice(sorted_tokens, 1, jaccard.probing_prefix(size)).alias("prefix"),
    )


def _build_postings(profiles: DataFrame) -> DataFrame:
    """Build one posting per prefix token. ``after`` marks the previous token or the line start."""
    previous_token = when(
        _token_level() <= _MAX_SEARCHED_LEVEL, get("prefix", col("pos") - 1)
    )
    id_type = (
        "long"
        if isinstance(profiles.schema["doc_id"].dataType, IntegralType)
        else "string"
    )
    return (
        profiles.select("*", posexplode("prefix").alias("pos", "token"))
        .withColumn(
            "after", coalesce(previous_token.cast(id_type), col("doc_id").cast(id_type))
        )
        .withColumn(
            "after_line", when(previous_token.isNull(), col("line_no") + 1).otherwise(0)
        )
        .select(*_LINE_KEY, "copies", *_SKETCH_COLUMNS)
    )


def _find_candidate_postings(
    profiles: DataFrame,
    jaccard: _JaccardThreshold,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return postings that pass the filters against another line, plus all hot-token postings.

    Two lines only need to join on their first shared token, so pairs with the same previous token
    are skipped. Near duplicates then produce one or two postings each instead of a whole prefix.
    """
    postings = _build_postings(profiles)
    is_hot = _token_level() > _MAX_UNSPLIT_LEVEL
    probes = postings.filter(~is_hot)
    bitmap_diff = expr("a.bitmap ^ b.bitmap")
    half_diff = expr("coalesce(a.half ^ b.half, 0)")
    same_token = col("a.token") == col("b.token")
    is_candidate_pair = (
        (bit_count(bitmap_diff) <= col("a.most_unshared"))
        & (col("b.size") <= col("a.size"))
        & jaccard.may_match(
            bit_count(half_diff) + bit_count(bitmap_diff.bitwiseXOR(half_diff))
        )
        & expr("a.after != b.after OR a.after_line != b.after_line")
    )

    # Both sides reuse the same shuffle because Spark cannot push the join or the filter below it.
    sketches = probes.select(_SKETCH_COLUMNS).repartition("token")
    size = col("size")
    a = sketches.withColumn(
        "most_unshared", evaluate_once(jaccard.most_unshared(size))
    ).alias("a")
    is_indexed = evaluate_once(col("pos") < jaccard.indexing_prefix(size))
    b = sketches.withColumn("is_indexed", is_indexed).filter("is_indexed").alias("b")
    with _disable_aqe(profiles.sparkSession):
        matched_probes = checkpoint(
            a.join(b.hint("merge"), same_token & is_candidate_pair, "left_semi")
        )

    probe_lookup = broadcast_if_small_count(
        matched_probes, matched_probes.count()
    ).alias("a")
    is_same_posting = expr(
        " AND ".join(f"a.{name} <=> b.{name}" for name in _SKETCH_COLUMNS)
    )
    candidates = probes.alias("b").join(
        probe_lookup, same_token & (is_same_posting | is_candidate_pair), "left_semi"
    )
    return checkpoint(
        candidates.union(postings.filter(is_hot)).drop(
            "after", "after_line", "bitmap", "half"
        )
    )


def _with_line_text(line_keys: DataFrame, n_keys: int, docs: DataFrame) -> DataFrame:
    """Add the whitespace-normalized ``line`` for each key, splitting only the documents needed."""
    line_nos_by_doc = line_keys.groupBy("doc_id").agg(
        collect_list("line_no").alias("nos")
    )
    return (
        docs.join(broadcast_if_small_count(line_nos_by_doc, n_keys), "doc_id")
        .select("doc_id", "nos", evaluate_once(split("text", "\n")).alias("lines"))
        .select("doc_id", "lines", explode("nos").alias("line_no"))
        .select(
            *_LINE_KEY, normalize_whitespace(col("lines")[col("line_no")]).alias("line")
        )
    )


def _build_fine_bitmaps(texts: DataFrame) -> DataFrame:
    word_hash = col("hash")
    bit = call_function("shiftleft", lit(1).cast("long"), word_hash)
    col_index = pmod(shiftright(word_hash, 6), lit(len(_FINE_BITMAP_COLUMNS)))
    bitmap_cols = [
        bit_or(when(col_index == n, bit).otherwise(0))
        for n in range(len(_FINE_BITMAP_COLUMNS))
    ]
    return (
        texts.select(*_LINE_KEY, explode(split("line", " ")).alias("word"))
        .filter(col("word") != "")
        .withColumn("hash", F.hash(xxhash64("word")))
        .groupBy(_LINE_KEY)
        .agg(*bitmap_cols)
        .toDF(*_LINE_KEY, *_FINE_BITMAP_COLUMNS)
    )


def _min_symmetric_difference() -> Column:
    """Return a lower bound on the size of the symmetric difference of lines ``a`` and ``b``."""
    return sum(expr(f"bit_count(a.{name} ^ b.{name})") for name in _FINE_BITMAP_COLUMNS)


def _prefixed_line_key(side: str) -> list[str]:
    return [f"{side}_{name}" for name in _LINE_KEY]


def _pair_columns() -> list[Column]:
    # Spark sorts and groups flat columns much faster than structs.
    key_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in "ab"
        for name in _LINE_KEY
    ]
    return [*key_cols, expr("a.size + b.size AS size_sum")]


def _is_earlier_candidate(jaccard: _JaccardThreshold) -> Column:
    is_earlier = expr("(b.doc_id, b.line_no) < (a.doc_id, a.line_no)")
    return jaccard.may_match(_min_symmetric_difference()) & is_earlier


def _find_best_candidates(
    candidate_postings: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """For each line ``a``, pick the shortlisted earlier line ``b`` estimated to be most similar.

    Each posting list contributes its most duplicated line and its shortest line, which are usually
    a group's original or its common core, plus the preceding line in a small hash bucket of the list.
    """
    postings = candidate_postings.select("token", struct("*").alias("a"))
    n_buckets = ceil(F.pow(2, (_token_level() - _NEIGHBOURHOOD_LEVEL) / 2))
    window = Window.partitionBy("token", pmod(xxhash64("a"), n_buckets))
    predecessors = postings.withColumn(
        "b", lag("a").over(window.orderBy("a.doc_id", "a.line_no"))
    )
    representative_aggs = [
        F.min(struct(sort_key, "a"))["a"]
        for sort_key in (-col("a.copies"), col("a.size"))
    ]
    representatives = (
        postings.filter(_token_level() > _NEIGHBOURHOOD_LEVEL)
        .groupBy("token")
        .agg(explode(F.array(*representative_aggs)).alias("b"))
    )
    difference = _min_symmetric_difference() / expr("a.size + b.size")
    ranking_key = struct(
        "difference", -col("copies"), *_prefixed_line_key("b"), "size_sum"
    )
    return (
        predecessors.union(postings.join(representatives, "token"))
        .filter(_is_earlier_candidate(jaccard))
        .select(*_pair_columns(), difference.alias("difference"), "b.copies")
        .groupBy(_prefixed_line_key("a"))
        .agg(F.min(ranking_key).alias("best"))
        .select(*_prefixed_line_key("a"), "best.*")
    )


def _find_earlier_candidates(
    probes: DataFrame, postings: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Pair each probe line ``a`` with every earlier line ``b`` that passes the filters.

    At least one posting of a pair must be in its line's indexing prefix, so other pairs never join.
    """
    is_indexed = col("pos") < jaccard.indexing_prefix(col("size"))
    joinable_kinds = explode(
        when(is_indexed, lit([True, False])).otherwise(lit([True]))
    )
    a = probes.withColumn("kind", is_indexed)
    b = postings.withColumn("kind", joinable_kinds)
    join_condition = expr(
        "a.token = b.token AND a.kind = b.kind"
    ) & _is_earlier_candidate(jaccard)
    return (
        a.alias("a")
        .join(b.alias("b"), join_condition)
        .select(*_pair_columns())
        .distinct()
    )


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return the distinct ``a`` line keys of pairs whose exact similarity meets the threshold."""
    for side in "ba":
        pairs = pairs.join(
            texts.toDF(*_prefixed_line_key(side), f"{side}_line"),
            _prefixed_line_key(side),
        )
    combined_text = concat_ws(" ", "a_line", "b_line")
    size_sum = col("size_sum")
    overlap = size_sum - F.size(_distinct_words(combined_text))
    return (
        pairs.filter(jaccard.allows(overlap, size_sum))
        .select(_prefixed_line_key("a"))
        .distinct()
        .toDF(*_LINE_KEY)
    )
