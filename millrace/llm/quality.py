"""Line-level quality filtering: rules remove individual lines, and documents that lose too much text are rejected.

All logic uses row-wise DataFrame functions, so there is no shuffle and no risk of skew.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import bind, text_or_empty, with_struct_fields

# Phrases found in legal notices, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)
# Link and button labels.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "skip to content",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SEPARATOR_PATTERN = r"\s[|>»›•·]\s"
# Symbols, and runs of exclamation or question marks.
_NOISE_PATTERN = _SYMBOL_PATTERN + "+|[!?]{2,}"
_UP_TO_LAST_SENTENCE_END = r"""(?s)^.*(?:[.!?…؟।]["'”’»)\]]{0,3}(?!\S)|[。！？])"""
_VIOLATION_TYPES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratios are integer percentages, so all comparisons are exact."""

    # A line is navigation if it is just a label, or has two or more separators with few words between them.
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_menu_item_words: int = 4
    # A short line is boilerplate if it contains a phrase. Longer lines are treated as prose that mentions it.
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    # A line fails the punctuation rule if too much of it is noise or follows its last complete sentence.
    max_noise_percent: int = 10
    max_unfinished_percent: int = 50
    # A document is rejected if its failing lines account for too many of its characters.
    max_removed_percent: int = 50
    # It is also rejected, regardless of the line rules, if it is too short or too repetitive.
    min_words: int = 10
    repeat_window_words: int = 5
    max_repeat_percent: int = 20


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add the cleaned text, quality metrics and filter verdict to every row.

    - `clean_text` is the text with failing lines removed. `n_navigation_lines`, `n_boilerplate_lines` and
      `n_punctuation_lines` count those lines by first violation, and `removed_chars` is their total length.
    - Metrics on the original text: `n_words` (split on ASCII whitespace), `word_chars`, `n_symbols`,
      `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by an
      n-gram that occurs more than once). `base_failed` flags text that is too short or too repetitive.
    - `kept` flags accepted rows. Rejected rows have a `reason`: too_short, repetitive or lost_too_much.

    Rows are evaluated independently, so ids and duplicate rows have no effect. Blank lines are preserved.
    Null text has no words and is rejected as too short; its `clean_text` is null.
    """
    text = text_or_empty(text_column)
    metrics_df = with_struct_fields(documents, _word_metrics(text, rules))
    cleaned_df = with_struct_fields(metrics_df, _clean_lines(text, rules))

    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = _exceeds_percent(
        F.col("n_repeat_words"), F.col("n_words"), rules.max_repeat_percent
    )
    exceeds_removal_limit = _exceeds_percent(
        F.col("removed_chars"), F.length(text), rules.max_removed_percent
    )
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(exceeds_removal_limit, "lost_too_much")
    )
    verdict = F.struct(
        F.when(F.isnotnull(text_column), F.col("clean_text")).alias("clean_text"),
        (is_too_short | is_repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )
    return with_struct_fields(cleaned_df, verdict)


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule a line violates (navigation, boilerplate or punctuation), or null if it passes."""
    length = F.length(line)

    def is_menu(separator_count: Column) -> Column:
        word_count = F.regexp_count(line, F.lit(r"\S+")) - separator_count
        return (separator_count >= 2) & (
            word_count <= rules.max_menu_item_words * (separator_count + 1)
        )

    is_label = line.rlike(
        rf"(?iuU)^\W*+{_alternation_pattern(rules.navigation_labels)}\W*+$"
    )
    has_phrase = line.rlike(
        rf"(?iuU)\b{_alternation_pattern(rules.boilerplate_phrases)}\b"
    )
    noise_chars = length - F.length(F.regexp_replace(line, _NOISE_PATTERN, ""))
    unfinished_chars = F.length(F.rtrim(line)) - F.length(
        F.regexp_extract(line, _UP_TO_LAST_SENTENCE_END, 0)
    )
    is_noisy = _exceeds_percent(noise_chars, length, rules.max_noise_percent)
    return (
        F.when(~line.rlike(r"\S"), None)
        .when(
            is_label | bind(F.regexp_count(line, F.lit(_SEPARATOR_PATTERN)), is_menu),
            "navigation",
        )
        .when((length <= rules.max_boilerplate_chars) & has_phrase, "boilerplate")
        .when(
            is_noisy
            | _exceeds_percent(unfinished_chars, length, rules.max_unfinished_percent),
            "punctuation",
        )
    )


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _exceeds_percent(part: Column, total: Column, percent: int) -> Column:
    return 100 * part.cast("bigint") > percent * total.cast("bigint")


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda total, value: total + value
    )


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_line_violation(line, rules).alias("fault")
        )

    def summarise_lines(lines: Column) -> Column:
        def filter_by_violation(violation: str | None) -> Column:
            return F.filter(lines, lambda line: line["fault"].eqNullSafe(violation))[
                "text"
            ]

        failing_lines = F.filter(lines, lambda line: line["fault"].isNotNull())["text"]
        non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(r"\S"))
        duplicate_count = bind(
            non_blank_lines,
            lambda values: F.size(values) - F.size(F.array_distinct(values)),
        )
        return F.struct(
            duplicate_count.cast("bigint").alias("n_dup_lines"),
            *(
                F.size(filter_by_violation(violation))
                .cast("bigint")
                .alias(f"n_{violation}_lines")
                for violation in _VIOLATION_TYPES
            ),
            _array_sum(F.transform(failing_lines, lambda line: F.length(line))).alias(
                "removed_chars"
            ),
            F.array_join(filter_by_violation(None), "\n").alias("clean_text"),
        )

    return bind(F.transform(F.split(text, "\n"), classify_line), summarise_lines)


def _word_metrics(text: Column, rules: QualityRules) -> Column:
    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window_words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    # Literal replace and split is faster than any regular expression.
    normalised_text = reduce(
        lambda text, whitespace: F.replace(text, F.lit(whitespace), F.lit(" ")),
        "\t\n\v\f\r",
        text,
    )
    return bind(F.array_remove(F.split(normalised_text, " "), ""), compute_metrics)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts have no duplicate n-gram hashes. For the rest, sorting by hash makes the duplicates adjacent.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            def is_duplicate(other: Column) -> Column:
                ngram_words, other_words = (
                    F.slice(words, entry["start"] + 1, ngram_size)
                    for entry in (ngram, other)
                )
                return (other["hash"] == ngram["hash"]) & (ngram_words == other_words)

            return is_duplicate(F.get(sorted_ngrams, index - 1)) | is_duplicate(
                F.get(sorted_ngrams, index + 1)
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(ngram_size))

        return _array_sum(F.transform(starts, non_overlapping_length))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, index: F.struct(value.alias("hash"), index.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats,
            bind(
                bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
            ),
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(ngram_size))
        ),
    )
    return F.when(
        F.size(words) > ngram_size, bind(hashes, count_from_hashes)
    ).otherwise(0)
