"""Corpus-wide line deduplication: remove exact duplicates and near-duplicates of earlier lines.

Uses only DataFrame functions. Lines are shuffled as hashes, and partial aggregation collapses exact duplicates,
so a line that appears in every document shuffles one row per task. With a fixed threshold, text is fetched only
for the few distinct lines that share a segment with another. With a length-relative threshold, all distinct
lines are fetched once and stored sorted by length, so that each join reads only the lengths it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import (
    bind,
    document_key,
    keeping,
    unique_column_name,
    stored,
    store_compressed,
    text_or_empty,
    with_struct_fields,
)
from millrace.llm.edit_join import (
    BLOCK_SIZE,
    find_near_duplicates,
    find_bucket_candidates,
    blocking_signature,
)
from millrace.llm.relative_join import MAX_EDIT_PERCENT, find_relative_near_duplicates

MAX_EDITS = 2
# Suited to prose, where each line is a paragraph: about one word in twenty may differ.
EDIT_PERCENT = 5
MIN_NEAR_DUPLICATE_CHARS = 20

_CONTENT_KEY = ["high", "low", "length"]


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_DUPLICATE_CHARS,
    *,
    edit_percent: int = 0,
    block_size: int = BLOCK_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines, adding `clean_text`, `n_lines`, `n_exact_repeats` and `n_near_repeats` to every row.

    Lines are split on line feeds and ordered by document id, then by position in the text. A line is removed
    if it equals an earlier line (by a 128-bit hash). It is also removed if any earlier line, retained or not,
    is within `max_edits` insertions, deletions and substitutions and both have at least `min_near_chars`
    characters. If `edit_percent` of the line's own length, rounded down, exceeds `max_edits`, that becomes
    the threshold. Whitespace-only lines are always retained and are not counted. Null text stays null.

    Null ids sort last, and a hash of the text breaks ties between equal ids. Rows with the same id and text
    are treated as one document: they are not deduplicated against each other, and each gets the same result.
    """
    if not 0 <= edit_percent <= MAX_EDIT_PERCENT:
        raise ValueError(
            f"the percentage of edits must be from 0 to {MAX_EDIT_PERCENT}"
        )
    texts = documents.select(
        document_key(id_column, text_column).alias("document"),
        text_or_empty(text_column).alias("text"),
    )
    meets_min_length = F.col("length") >= min_near_chars
    join_key = unique_column_name(documents, "document")
    numbers_column = unique_column_name(documents, "numbers")
    with keeping(documents.sparkSession) as keep:
        if edit_percent:
            distinct = stored(_rank_lines(texts))
            with_text = _with_line_text(
                distinct.filter(meets_min_length), texts, ["rank", "length"]
            )
            lines = store_compressed(with_text.sortWithinPartitions("length"))
            near_duplicates = distinct.join(
                _near_duplicate_ranks(lines, max_edits, edit_percent, block_size),
                "rank",
                "left_semi",
            )
        else:
            distinct = stored(_distinct_lines(texts, max_edits, meets_min_length))
            candidates = stored(find_bucket_candidates(distinct, max_edits))
            near_duplicates = find_near_duplicates(
                stored(_with_line_text(candidates, texts, candidates.columns)),
                max_edits,
                block_size,
            )
        line_numbers = keep(_collect_line_numbers(distinct, near_duplicates)).toDF(
            join_key, numbers_column
        )
    joined = documents.withColumn(join_key, document_key(id_column, text_column)).join(
        line_numbers, join_key, "left"
    )
    return with_struct_fields(
        joined, _rebuild_text(text_column, F.col(numbers_column))
    ).drop(join_key, numbers_column)


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _is_nonblank(line: Column) -> Column:
    return line.rlike(r"\S")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per `line`, with its position (`place`) and `_CONTENT_KEY` columns."""
    lines = texts.select(
        "document", F.posexplode(_lines(F.col("text"))).alias("number", "line")
    )
    return lines.withColumn("length", F.length("line")).select(
        F.xxhash64("line").alias("high"),
        F.xxhash64("length", "line").alias("low"),
        F.struct("document", "number").alias("place"),
        *("length", "line"),
    )


def _distinct_lines(texts: DataFrame, max_edits: int, is_eligible: Column) -> DataFrame:
    """Return each distinct line's `_CONTENT_KEY`, first `place`, `row_id` and, where `is_eligible`, `buckets`."""
    line = F.col("line")
    buckets = F.when(is_eligible, blocking_signature(line, F.col("length"), max_edits))
    hashed = (
        _hash_lines(texts).filter(_is_nonblank(line)).withColumn("buckets", buckets)
    )
    distinct = hashed.groupBy(*_CONTENT_KEY).agg(
        F.min("place").alias("place"), F.first("buckets").alias("buckets")
    )
    return distinct.withColumn("row_id", F.monotonically_increasing_id())


def _rank_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct line's first `place`, its `length` and a unique `rank` that increases with `place`."""
    hashed = _hash_lines(texts).filter(_is_nonblank(F.col("line")))
    distinct = (
        hashed.groupBy(*_CONTENT_KEY)
        .agg(F.min("place").alias("place"))
        .select("place", "length")
    )
    ordered = distinct.orderBy("place.document", "place.number")
    return ordered.withColumn("rank", F.monotonically_increasing_id())


def _near_duplicate_ranks(
    lines: DataFrame, max_edits: int, edit_percent: int, block_size: int
) -> DataFrame:
    """Return the `rank` of each line within `max_edits`, or `edit_percent` of its length, of an earlier line."""
    # The relative threshold applies from this length on. The ranges overlap to find matches across the cutoff.
    cutoff = -(-100 * (max_edits + 1) // edit_percent)
    length = F.col("length")
    rank = F.col("rank")
    short_lines = lines.filter(length < cutoff + max_edits)
    long_lines = lines.filter(length > cutoff - max_edits - 2)
    buckets = blocking_signature(F.col("line"), length, max_edits).alias("buckets")
    with keeping(lines.sparkSession) as keep:
        signatures = stored(
            short_lines.select(
                rank.alias("row_id"), rank.alias("place"), "line", buckets
            )
        )
        short_matches = keep(
            find_near_duplicates(
                stored(find_bucket_candidates(signatures, max_edits)),
                max_edits,
                block_size,
            )
        )
    return find_relative_near_duplicates(long_lines, edit_percent, block_size).union(
        short_matches
    )


def _with_line_text(
    candidates: DataFrame, texts: DataFrame, columns: list[str]
) -> DataFrame:
    """Return each candidate's `columns` and its text as `line`. Each document is split once for all its candidates."""
    candidate_rows = F.collect_list(F.struct("place.number", *columns)).alias("wanted")
    by_document = candidates.groupBy(F.col("place.document").alias("document")).agg(
        candidate_rows
    )

    def attach_lines(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda row: row.withField("line", lines[row["number"]])
        )

    # The join keeps the left key. The key of `texts` is cast to match, so keeping it would cause another shuffle.
    joined = by_document.join(texts, "document")
    with_lines = joined.select(
        "document", bind(_lines(F.col("text")), attach_lines).alias("found")
    )
    return (
        with_lines.dropDuplicates(["document"]).select(F.inline("found")).drop("number")
    )


def _collect_line_numbers(distinct: DataFrame, near_duplicates: DataFrame) -> DataFrame:
    """Collect the line numbers of first occurrences (`first`) and near-duplicates (`near`) for each document."""
    combined = distinct.select(
        "place.document", F.col("place.number").alias("first")
    ).unionByName(
        near_duplicates.select("place.document", F.col("place.number").alias("near")),
        allowMissingColumns=True,
    )
    line_numbers = F.struct(
        F.collect_list("first").alias("first"), F.collect_set("near").alias("near")
    )
    return combined.groupBy("document").agg(line_numbers.alias("numbers"))


def _rebuild_text(text_column: str, line_numbers: Column) -> Column:
    first_occurrences, near_duplicates = (
        F.coalesce(line_numbers[name], F.array()) for name in ("first", "near")
    )

    def build_result(lines: Column, blank_numbers: Column) -> Column:
        retained_numbers = F.sort_array(
            F.concat(blank_numbers, F.array_except(first_occurrences, near_duplicates))
        )
        clean_text = F.array_join(
            F.transform(retained_numbers, lambda i: lines[i]), "\n"
        )
        nonblank_count = (F.size(lines) - F.size(blank_numbers)).cast("bigint")
        return F.struct(
            F.when(F.isnotnull(text_column), clean_text).alias("clean_text"),
            nonblank_count.alias("n_lines"),
            (nonblank_count - F.size(first_occurrences)).alias("n_exact_repeats"),
            F.size(near_duplicates).cast("bigint").alias("n_near_repeats"),
        )

    def rebuild_from_lines(lines: Column) -> Column:
        blank_numbers = F.filter(
            F.sequence(F.lit(0), F.size(lines) - 1), lambda i: ~_is_nonblank(lines[i])
        )
        return bind(
            blank_numbers, lambda blank_numbers: build_result(lines, blank_numbers)
        )

    return bind(_lines(text_or_empty(text_column)), rebuild_from_lines)
