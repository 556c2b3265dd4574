"""Word classes for a class bigram model, by exchange clustering (Kneser and Ney, 1993).

An exchange step moves a word to the class that maximises the corpus likelihood. The most frequent words
cover much of the text, so moving one changes the best class for the others. They are exchanged sequentially
until convergence, using their exact bigram counts over the whole corpus. That matrix has a fixed size.

Each remaining word contributes little to any class, so these are exchanged in parallel in Spark until
convergence. Each step uses the current class of every neighbour; the most frequent words stay fixed.
Vocabulary size is unbounded: the words stay on the executors, and only their class assignments are collected.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    WHITESPACE,
    Words,
    WordSplitter,
    map_slices,
    lookup_word_ids,
    lengths_to_offsets,
    build_struct_array,
)
from millrace.llm.columns import keeping, stored
from millrace.llm.parallel_exchange import (
    END,
    FIXED_CLASSES,
    RARE,
    BigramBlocks,
    Bigrams,
    BigramExtractor,
    n_log_n,
)
from millrace.llm.vocabulary import count_cells, count_words, most_frequent_words
from millrace.operators.skew import lookup_join
from millrace.storage import temporary_scratch

_SPLITTER = WordSplitter(WHITESPACE)


def tokenize(texts: pa.Array) -> Words:
    """Split binary texts into lower-cased words. An empty token marks the end of each text."""
    return _SPLITTER.split(texts, end_marks=True)


def cluster_words(
    texts: DataFrame,
    classes: int,
    leading_words: int,
    min_count: int,
    broadcast_words: int,
) -> DataFrame:
    """Cluster the words in a binary text column into materialized (`word`, `count`, `word_class`) rows."""
    with keeping(texts.sparkSession) as keep:
        return keep(
            _assign_word_classes(
                texts, classes, leading_words, min_count, broadcast_words
            )
        )


def _assign_word_classes(
    texts: DataFrame,
    classes: int,
    leading_words: int,
    min_count: int,
    broadcast_words: int,
) -> DataFrame:
    word_counts = count_words(
        texts, lambda batches: (tokenize(batch).values for batch in batches)
    )
    top_words = most_frequent_words(
        word_counts.filter(F.length("word") > 0), leading_words
    ).toArrow()
    # A space is never a token, so it is a safe placeholder for all out-of-vocabulary words.
    head_vocab = pa.array(
        [b"", b" ", *top_words["word"].to_pylist()], pa.large_binary()
    )
    bigrams = _count_bigrams(texts, head_vocab)
    assignments = exchange(bigrams, classes)

    head_classes = pa.table(
        {"word": head_vocab.cast(pa.binary()), "number": assignments.astype(np.int32)}
    )
    joined = word_counts.join(
        F.broadcast(texts.sparkSession.createDataFrame(head_classes)), "word", "left"
    )
    head_df = joined.filter("number IS NOT NULL")
    tail_df = joined.filter("number IS NULL").drop("number")
    tail_ids, num_words, num_tokens = _assign_word_ids(
        tail_df.filter(F.col("count") >= min_count), classes
    )
    vocab_df = head_df.unionByName(tail_ids)
    class_by_id = np.arange(classes)
    if num_words:
        with temporary_scratch():
            sources = _bigram_sources(texts, vocab_df, broadcast_words)
            class_by_id = BigramBlocks(
                sources, classes, num_words, num_tokens
            ).exchange()
    broadcast_classes = texts.sparkSession.sparkContext.broadcast(class_by_id)

    def get_classes(numbers: pa.Array) -> pa.Array:
        return pa.array(broadcast_classes.value[numbers.to_numpy()].astype(np.int64))

    clustered = vocab_df.withColumn(
        "word_class", map_slices(F.col("number"), lambda: get_classes, "bigint")
    )
    rare_words = tail_df.filter(F.col("count") < min_count).withColumn(
        "word_class", F.lit(RARE)
    )
    return stored(clustered.drop("number").unionByName(rare_words))


def _count_bigrams(texts: DataFrame, vocab: pa.Array) -> np.ndarray:
    """Return the bigram count matrix for `vocab`. The end-of-text marker also serves as the start marker."""
    vocab_size = len(vocab)

    def encode_bigrams(batch: pa.Array) -> np.ndarray:
        token_ids = lookup_word_ids(vocab, tokenize(batch).values, missing=RARE).astype(
            np.int64
        )
        return np.roll(token_ids, 1) * vocab_size + token_ids

    return count_cells(texts, encode_bigrams, vocab_size * vocab_size).reshape(
        vocab_size, vocab_size
    )


def _class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    membership = np.eye(classes)[assignments]
    return membership.T @ bigrams @ membership


def exchange(bigrams: np.ndarray, classes: int) -> np.ndarray:
    """Assign a class to each word of a bigram matrix so that no single move improves the likelihood.

    The first `FIXED_CLASSES` words keep their own singleton classes. Every move increases the likelihood,
    so the search terminates.
    """
    words = np.arange(len(bigrams))
    assignments = np.where(
        words < FIXED_CLASSES, words, FIXED_CLASSES + words % (classes - FIXED_CLASSES)
    )
    counts = _class_bigrams(bigrams, assignments, classes)
    min_gain = 1e-11 * bigrams.sum()
    moved = True
    while moved:
        moved = False
        for word in words[FIXED_CLASSES:]:
            current_class = assignments[word]
            self_count = bigrams[word, word]
            after, before = (
                np.bincount(assignments, row, classes)
                for row in (bigrams[word], bigrams[:, word])
            )
            after[current_class] -= self_count
            before[current_class] -= self_count
            _add_word(counts, current_class, -after, -before, -self_count)
            gains = _log_likelihood_gains(counts, after, before, self_count)
            best_class = FIXED_CLASSES + np.argmax(gains[FIXED_CLASSES:])
            if gains[best_class] > gains[current_class] + min_gain:
                assignments[word], moved = best_class, True
            _add_word(counts, assignments[word], after, before, self_count)
    return assignments


def _add_word(
    counts: np.ndarray,
    class_id: int,
    after: np.ndarray,
    before: np.ndarray,
    self_count: int,
) -> None:
    counts[class_id] += after
    counts[:, class_id] += before
    counts[class_id, class_id] += self_count


def _log_likelihood_gains(
    counts: np.ndarray, after: np.ndarray, before: np.ndarray, self_count: int
) -> np.ndarray:
    """Return the log-likelihood gain per class from adding a word with the given neighbour counts."""
    baseline = n_log_n(counts)
    diagonal = counts.diagonal()
    sizes = counts.sum(axis=1) + before
    row_gains = n_log_n(counts + after) - baseline
    col_gains = n_log_n(counts + before[:, None]) - baseline
    inter_class = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + col_gains.sum(axis=0)
        - col_gains.diagonal()
    )
    intra_class = n_log_n(diagonal + after + before + self_count) - baseline.diagonal()
    return (
        inter_class
        + intra_class
        - 2 * (n_log_n(sizes + after.sum() + self_count) - n_log_n(sizes))
    )


def _assign_word_ids(words: DataFrame, start_id: int) -> tuple[DataFrame, int, int]:
    """Add consecutive IDs (`number`) by descending count. Return the DataFrame, word count and token count."""
    ranked = stored(
        words.orderBy(F.desc("count"), "word").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("id", 33).cast("int")
    partition_stats = (
        ranked.groupBy(partition_id).agg(F.count("*"), F.sum("count")).collect()
    )
    sizes = {index: size for index, size, _ in partition_stats}
    offsets = lengths_to_offsets(
        np.array([sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)])
    )
    word_id = F.lit(offsets.tolist())[partition_id] + F.col("id") % (1 << 33) + start_id
    vocab_df = ranked.select("word", "count", word_id.cast("int").alias("number"))
    return (
        vocab_df,
        int(offsets[-1]),
        sum(num_tokens for *_, num_tokens in partition_stats),
    )


def _bigram_sources(
    texts: DataFrame, vocab_df: DataFrame, broadcast_words: int
) -> list[tuple[DataFrame, BigramExtractor]]:
    """Return two bigram sources: the texts with non-broadcast words counted as rare, and their corrections.

    Only non-broadcast tokens are materialized and shuffled, each with the IDs of its two neighbours.
    """
    top_words = most_frequent_words(vocab_df, broadcast_words).toArrow()
    words = top_words["word"].cast(pa.large_binary()).combine_chunks()
    word_ids = np.append(top_words["number"].to_numpy(), RARE).astype(np.int32)
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast((words, word_ids))

    def extract_uncorrected_bigrams(batch: pa.Array) -> list[Bigrams]:
        token_ids = _lookup_token_ids(*broadcast_vocab.value, tokenize(batch))
        return [Bigrams(np.roll(token_ids, 1), token_ids)]

    schema = "array<struct<at int, word binary, before int, after int>>"
    unmatched = map_slices(
        texts[0],
        lambda: partial(_find_non_broadcast_tokens, *broadcast_vocab.value),
        schema,
    )
    row_id = F.monotonically_increasing_id().alias("row")
    unmatched_df = stored(
        texts.select(unmatched.alias("others")).select(row_id, "others")
    )
    joined = lookup_join(
        unmatched_df.select("row", F.inline("others")), vocab_df.drop("count"), ["word"]
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("at", "number", "before", "after"))
    ).alias("tokens")
    resolved_df = stored(
        joined.drop("word")
        .repartition("row")
        .groupBy("row")
        .agg(sorted_tokens)
        .drop("row")
    )
    return [(texts, extract_uncorrected_bigrams), (resolved_df, _bigram_corrections)]


def _lookup_token_ids(
    words: pa.Array, numbers: np.ndarray, tokens: Words
) -> np.ndarray:
    """Return each token's ID, which is `RARE` exactly when it is neither in `words` nor an end marker."""
    token_ids = numbers[lookup_word_ids(words, tokens.values, missing=len(words))]
    token_ids[tokens.bounds[1:] - 1] = END
    return token_ids


def _find_non_broadcast_tokens(
    words: pa.Array, numbers: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return each text's tokens that are not in `words`, with the token IDs `before` and `after` them."""
    tokens = tokenize(texts)
    token_ids = _lookup_token_ids(words, numbers, tokens)
    missing = np.flatnonzero(token_ids == RARE)
    offsets = np.searchsorted(missing, tokens.bounds)
    unmatched = build_struct_array(
        at=(missing - np.repeat(tokens.bounds[:-1], np.diff(offsets))).astype(np.int32),
        word=tokens.values.take(missing).cast(pa.binary()),
        before=token_ids[missing - 1],
        after=token_ids[missing + 1],
    )
    return pa.ListArray.from_arrays(offsets, unmatched)


def _bigram_corrections(texts: pa.ListArray) -> list[Bigrams]:
    """Retract the bigrams that counted non-broadcast tokens as rare, and emit them with the correct IDs."""
    positions, token_ids, before, after = (
        field.to_numpy() for field in texts.flatten().flatten()
    )
    is_adjacent = np.diff(positions, prepend=0) == 1
    is_adjacent[lengths_to_offsets(texts.value_lengths().to_numpy())[:-1]] = False
    # A bigram of two non-broadcast tokens is corrected only once, at the second token.
    is_last = ~np.roll(is_adjacent, -1)
    rare_ids = np.full_like(token_ids, RARE)

    def build_bigrams(prev_ids: np.ndarray, ids: np.ndarray, weight: int) -> Bigrams:
        return Bigrams(
            np.append(prev_ids, ids[is_last]), np.append(ids, after[is_last]), weight
        )

    return [
        build_bigrams(before, rare_ids, -1),
        build_bigrams(
            np.where(is_adjacent, np.roll(token_ids, 1), before), token_ids, 1
        ),
    ]
