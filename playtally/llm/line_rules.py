"""Line-level text cleaning: remove lines that fail a rule and reject texts that lose too much.

All logic uses row-level column expressions, so the operator needs no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from playtally.functions.once import evaluate_once
from playtally.llm.corpus import has_word, text_or_empty, words

RULES = ("boilerplate", "navigation", "punctuation")

_WINDOW_WORDS = 5
_START_MASK = 2**31 - 1
_SYMBOL = "[#*$%&|<>]"
_NOISE_PUNCTUATION = r"[#*$%&<>!?^~=_{}]"
_MENU_SEPARATOR = r"\s[|>»›·•/]\s"
_UP_TO_LAST_SENTENCE_END = r"""(?s)^.*(?:[.!?…]["'”’»)\]]*(?=\s|\z)|[。！？])"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrases for the line filtering rules. Phrases must be lowercase.

    A line is *boilerplate* if it is short and contains one of the ``notices``. It is *navigation*
    if it matches one of the ``menu_items``, or has at least two separators and at least one per
    ``menu_item_chars`` characters. It fails *punctuation* if less than ``min_finished_share`` of it
    is in complete sentences, or if it has three or more noise characters such as ``#`` or ``!`` and
    they exceed ``max_mark_share`` of its length.
    """

    notices: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "privacy policy",
        "spdx-license-identifier",
        "subscribe to our newsletter",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    )
    menu_items: tuple[str, ...] = (
        "back to top",
        "home",
        "log in",
        "next page",
        "previous page",
        "read more",
        "sign in",
        "skip to content",
    )
    max_notice_chars: int = 200
    menu_item_chars: int = 30
    min_finished_share: float = 0.5
    max_mark_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20

    def broken_by(self, line: Column) -> Column:
        """Return the first rule in ``RULES`` the line fails, or null if it passes or is blank."""
        n_chars = length(line)
        notice_pattern = "|".join(rf"\Q{phrase}\E" for phrase in self.notices) or "(?!)"
        is_notice = (n_chars <= self.max_notice_chars) & lower(line).rlike(
            notice_pattern
        )
        normalized = btrim(lower(line), lit(" \t\r.!…»«<>"))
        is_menu_item = (n_chars <= self.menu_item_chars) & normalized.isin(
            *self.menu_items
        )
        n_separators = regexp_count(line, lit(_MENU_SEPARATOR))
        is_menu = n_separators >= greatest(lit(2), n_chars / self.menu_item_chars)
        n_sentence_chars = length(regexp_extract(line, _UP_TO_LAST_SENTENCE_END, 0))
        is_incomplete = n_sentence_chars < self.min_finished_share * length(rtrim(line))
        n_noise_chars = regexp_count(line, lit(_NOISE_PUNCTUATION))
        is_noisy = n_noise_chars > greatest(lit(2), self.max_mark_share * n_chars)
        return (
            when(~has_word(line), None)
            .when(is_notice, "boilerplate")
            .when(is_menu_item | is_menu, "navigation")
            .when(is_incomplete | is_noisy, "punctuation")
        )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return ``clean_text``, quality metrics and a ``kept`` flag for each row of ``docs``.

    The metrics describe the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in
    repeated five-word windows). ``base_failed`` flags a text that is too short or too repetitive.
    The ``n_<rule>_lines`` columns count removed lines, and ``lost_share`` is the fraction of
    characters removed, excluding newlines. A text is ``kept`` unless it fails the base check or
    exceeds ``max_lost_share``.

    Null text is treated as empty and therefore fails. Null and duplicate ids pass through, and
    blank lines are preserved.
    """
    text = col("text")
    line_texts = split("text", "\n")
    classified_lines = transform(
        line_texts,
        lambda line: struct(line.alias("text"), rules.broken_by(line).alias("rule")),
    )
    parts = struct(words(text).alias("words"), classified_lines.alias("lines"))
    parsed_df = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .select("doc_id", "text", evaluate_once(parts).alias("parts"))
        .select("doc_id", "text", "parts.*")
        .withColumn("hashed", evaluate_once(sort_array(_hash_windows(col("words")))))
    )
    non_blank_lines = F.filter("lines.text", has_word)
    valid_lines = F.filter("lines", lambda line: line["rule"].isNull())["text"]
    removed_ratio = 1 - try_divide(
        _count_characters(valid_lines), _count_characters(col("lines.text"))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": _count_characters(col("words")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": _count_words_in_repeated_windows(col("words"), col("hashed")),
        **{
            f"n_{rule}_lines": _count_occurrences(col("lines.rule"), rule)
            for rule in RULES
        },
    }
    metrics = struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        coalesce(removed_ratio, lit(0.0)).alias("lost_share"),
        array_join(valid_lines, "\n").alias("clean_text"),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        parsed_df.select("doc_id", evaluate_once(metrics).alias("measures"))
        .select("doc_id", "measures.*")
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
    )


def _count_characters(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target))


def _hash_windows(text_words: Column) -> Column:
    """Encode each five-word window as a long: hash in the high bits, start index in the low bits."""
    n_windows = greatest(size(text_words) - _WINDOW_WORDS + 1, lit(0))
    shifted = [
        F.slice(text_words, 1 + offset, n_windows) for offset in range(_WINDOW_WORDS)
    ]
    return transform(
        arrays_zip(*shifted),
        lambda window, i: xxhash64(window).bitwiseAND(~_START_MASK) + i,
    )


def _find_adjacent_duplicates(
    sorted_entries: Column, key: Callable[[Column], Column]
) -> Column:
    def matches_adjacent(entry: Column, i: Column) -> Column:
        return key(entry).isin(
            key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
        )

    return F.filter(sorted_entries, matches_adjacent)


def _count_words_in_repeated_windows(
    text_words: Column, sorted_hashes: Column
) -> Column:
    """Count the words covered by windows that occur more than once.

    Only windows with a duplicate hash in ``sorted_hashes`` are rebuilt as text and compared.
    """

    def extract_window(entry: Column) -> Column:
        start = entry.bitwiseAND(_START_MASK).cast("int")
        window = array_join(F.slice(text_words, start + 1, _WINDOW_WORDS), " ")
        return struct(window.alias("window"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        return sort_array(
            _find_adjacent_duplicates(windows, lambda entry: entry["window"])["start"]
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    candidates = _find_adjacent_duplicates(
        sorted_hashes, lambda entry: entry.bitwiseAND(~_START_MASK)
    )
    sorted_windows = sort_array(transform(candidates, extract_window))
    # Transforming a single-element array binds the value to a variable, so it is evaluated once.
    return transform(
        transform(array(sorted_windows), find_duplicate_starts), count_covered_words
    )[0]
