"""Corpus word counts, and selection of a bounded set of frequent words to broadcast to executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import SLICE_BYTES, iter_column_slices
from millrace.llm.columns import stored

MAX_FREQUENT_WORD_BYTES = 64


def count_words(
    texts: DataFrame,
    tokenize: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    only: Column | bool = True,
) -> DataFrame:
    """Return a materialised DataFrame of each binary `word` and its `count`.

    `tokenize` splits a task's text slices into words. Counts are pre-aggregated within each slice, so frequent
    words cause no skew. `only` is an optional filter that drops unneeded words before the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in tokenize(iter_column_slices(batches)):
            distinct, counts = pc.value_counts(words).flatten()
            yield pa.record_batch({"word": distinct.cast(pa.binary()), "count": counts})

    partial_counts = texts.mapInArrow(
        count_partition, "word binary, count bigint"
    ).filter(F.lit(only))
    return stored(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


def count_cells(
    df: DataFrame,
    assign_cells: Callable[[pa.Array], np.ndarray],
    num_cells: int,
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Return a fixed-size histogram of the cell indices that `assign_cells` produces over all slices of a column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for column_slice in iter_column_slices(batches, slice_bytes):
            np.add.at(counts, assign_cells(column_slice), 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    cell_counts = (
        df.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(num_cells, np.int64)
    totals[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return totals


def most_frequent_words(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Return the rows of the `max_words` most frequent words, breaking ties by word.

    Words over 64 bytes are excluded to bound the size of the result. A histogram of the counts is used to
    pre-filter by minimum frequency. Without that filter, every task would send its own top `max_words` rows to
    the single task that computes the final result.
    """
    short_words = word_counts.filter(F.length("word") <= MAX_FREQUENT_WORD_BYTES)
    bucket = F.floor(8 * F.log2("count"))
    min_bucket = 0
    num_candidates = 0
    for min_bucket, bucket_size in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        num_candidates += bucket_size
        if num_candidates >= max_words:
            break
    return (
        short_words.filter(bucket >= min_bucket)
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
    )
