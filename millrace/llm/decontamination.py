"""Detect and remove benchmark contamination in training documents.

The benchmark items are compiled into a suffix automaton and broadcast. Documents are matched against it
map-side, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from millrace.llm.batches import WordSplitter, map_slices, lookup_word_ids
from millrace.llm.columns import (
    bind,
    unique_column_name,
    stored,
    text_or_empty,
    with_struct_fields,
)
from millrace.llm.suffix_automaton import SuffixAutomaton, build_automaton

WINDOW_WORDS = 10
# An automaton for this much text uses about 40 MB per Python worker, and over 10x that to build.
PART_BYTES = 4 << 20
# The ellipsis counts as a word, so the words on either side of a removed span cannot form a new match.
GAP_MARKER = "[…]"

_SPLITTER = WordSplitter(bytes(byte for byte in range(128) if not chr(byte).isalnum()))
_SPAN_TYPE = pa.struct(
    dict.fromkeys(("start_word", "end_word", "start_byte", "end_byte"), pa.int32())
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "items": pa.list_(pa.string()),
    }
)


def mark_contamination(
    documents: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_percent: int = 100,
    *,
    gap: str = GAP_MARKER,
    part_bytes: int = PART_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark `items` (item_id, text) and its cleaned text.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. A word sequence that
    also occurs in an item is a hit if it has at least `window_words` words or covers `item_percent` of that
    item. By default, shorter items must therefore match in full. The added columns are:

    - `n_words`, `n_hit` and `longest_match`: the number of words in the text, in hits and in the longest hit.
    - `spans`: the merged hits as zero-based, end-exclusive word and UTF-8 byte ranges.
    - `item_ids`: the ids of the matched items, as sorted strings.
    - `clean_text`: the text with each span replaced by `gap`. Null text has no words and stays null.

    Rows are processed independently. Items with no words never match, items with the same id are reported as
    one, and null ids become empty strings. A benchmark larger than `part_bytes` is split into parts that are
    applied sequentially, which does not change the result.
    """
    if window_words < 1 or not 0 < item_percent <= 100:
        raise ValueError(
            "a hit needs at least one word, and from 1 to 100 percent of an item"
        )
    spark = documents.sparkSession
    findings_column = unique_column_name(documents, "found")
    text = text_or_empty(text_column).cast("binary")
    schema = from_arrow_type(_FINDINGS_TYPE).simpleString()
    annotated = documents.withColumn(findings_column, F.lit(None).cast(schema))
    for part_index, part in enumerate(_parts(items, part_bytes)):
        index_broadcast = spark.sparkContext.broadcast(
            _build_benchmark_index(part.toArrow(), window_words, item_percent)
        )
        scan_input = F.struct(text.alias("text"), F.col(findings_column).alias("found"))
        findings = map_slices(
            scan_input,
            lambda index=index_broadcast: partial(_scan, window_words, *index.value),
            schema,
        )
        annotated = (stored(annotated) if part_index else annotated).withColumn(
            findings_column, findings
        )

    spans = F.col(findings_column)["spans"]
    n_hit = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end_word"] - span["start_word"]
    )
    clean_text = F.when(
        F.size(spans) > 0, bind(text, lambda text: _replace_spans(text, spans, gap))
    )
    result = F.struct(
        F.col(findings_column)["n_words"].alias("n_words"),
        n_hit.cast("bigint").alias("n_hit"),
        F.col(findings_column)["longest"].alias("longest_match"),
        spans.alias("spans"),
        F.col(findings_column)["items"].alias("item_ids"),
        clean_text.otherwise(F.col(text_column)).alias("clean_text"),
    )
    return with_struct_fields(annotated, result).drop(findings_column)


def _parts(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items so each part is at most `part_bytes`, excluding its largest item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    distinct_items = stored(
        items.select(
            item_id, text_or_empty("text").cast("binary").alias("text")
        ).distinct()
    )
    item_bytes, n_parts = F.octet_length("item_id") + F.octet_length("text") + 1, 1
    while True:
        bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
        part_sizes = distinct_items.groupBy(bucket).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        (largest_part_bytes,) = part_sizes.agg(F.zeroifnull(F.max("bytes"))).first()
        if largest_part_bytes <= part_bytes:
            return [
                distinct_items.where(bucket == part_index)
                for part_index in range(n_parts)
            ]
        n_parts = math.ceil(n_parts * largest_part_bytes / part_bytes)


def _build_benchmark_index(
    items: pa.Table, window_words: int, item_percent: int
) -> tuple[pa.Array, list[str], tuple]:
    """Index the benchmark items, returning their vocabulary, ids and suffix automaton arrays."""
    words = _SPLITTER.split(items["text"].combine_chunks())
    dict_encoded = words.values.dictionary_encode()
    sequences = pa.LargeListArray.from_arrays(
        words.bounds, dict_encoded.indices
    ).to_pylist()
    window_lengths = [
        range(
            min(window_words, math.ceil(n_words * item_percent / 100)),
            min(window_words, n_words) + 1,
        )
        for n_words in map(len, sequences)
    ]
    return (
        dict_encoded.dictionary,
        items["item_id"].to_pylist(),
        tuple(build_automaton(sequences, window_lengths)),
    )


def _scan(
    window_words: int,
    vocabulary: pa.Array,
    item_ids: list[str],
    arrays: tuple,
    rows: pa.StructArray,
) -> pa.Array:
    """Match each text against one benchmark part and merge the findings with those from previous parts."""
    automaton, (texts, previous) = SuffixAutomaton(*arrays), rows.flatten()
    words = _SPLITTER.split(texts, end_marks=True)
    window_lengths = automaton.window_length
    defaults = {"longest": 0, "spans": [], "items": []}
    word_counts = (np.diff(words.bounds) - 1).tolist()
    findings = [
        finding or {"n_words": count, **defaults}
        for finding, count in zip(previous.to_pylist(), word_counts)
    ]

    for row_index, hits in _find_matches(
        automaton, lookup_word_ids(vocabulary, words.values, -1), words.bounds
    ).items():
        finding, windows = findings[row_index], [window for _, window, _ in hits]
        word_spans = [(end - window_lengths[window], end) for end, window, _ in hits]
        word_spans += [
            (span["start_word"], span["end_word"]) for span in finding["spans"]
        ]
        byte_starts, byte_ends = _SPLITTER.locate(texts[row_index].as_py())
        finding["spans"] = [
            (start, end, byte_starts[start], byte_ends[end - 1])
            for start, end in _merge_spans(word_spans)
        ]
        finding["spans"] = [
            dict(zip(_SPAN_TYPE.names, span)) for span in finding["spans"]
        ]
        finding["items"] = sorted(
            {
                *finding["items"],
                *(item_ids[item] for item in automaton.owners_of(windows)),
            }
        )
        # A match of at least `window_words` is a hit in full. In a shorter match, the hit may be only a suffix.
        hit_lengths = (
            length if length >= window_words else window_lengths[window]
            for _, window, length in hits
        )
        finding["longest"] = max(finding["longest"], *hit_lengths)
    return pa.array(findings, _FINDINGS_TYPE)


def _find_matches(
    automaton: SuffixAutomaton, word_ids: np.ndarray, offsets: np.ndarray
) -> dict[int, list[tuple]]:
    """Return the hits keyed by row index, omitting texts with no hits.

    Each text must end in a negative id, which is also how unknown words are encoded. A negative id resets the
    automaton, so only runs of known words that are long enough to match need to be scanned.
    """
    runs = np.flatnonzero(np.diff(word_ids >= 0, prepend=False)).reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= min(automaton.window_length[:1], default=1)]
    hits = defaultdict(list)
    for (start, stop), row_index in zip(
        runs.tolist(), np.searchsorted(offsets, runs[:, 0], "right") - 1
    ):
        for end, window, match_length in automaton.hits(word_ids[start:stop].tolist()):
            hits[row_index].append(
                (start - int(offsets[row_index]) + end, window, match_length)
            )
    return hits


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _replace_spans(text: Column, spans: Column, gap: str) -> Column:
    """Replace each span of a binary text column with `gap` and return the result as a string."""

    def get_text_before_span(span_index: Column) -> Column:
        start = F.coalesce(F.get(spans, span_index - 1)["end_byte"], F.lit(0))
        end = F.coalesce(F.get(spans, span_index)["start_byte"], F.length(text))
        return text.substr(start + 1, end - start).cast("string")

    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), get_text_before_span), gap
    )
