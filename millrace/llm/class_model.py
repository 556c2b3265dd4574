"""Score texts with a class-based n-gram language model (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(word | class).

- Transition probabilities are interpolated with lower-order estimates using Witten-Bell smoothing.
- Emission probabilities use add-one smoothing. Unknown words share one zero-count entry in the rare class.

All counts are computed over the full training set. The most frequent words are broadcast and looked up
map-side. Only the remaining tokens are joined to the lexicon, which keeps hot keys out of the shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    map_slices,
    lookup_word_ids,
    lengths_to_offsets,
    build_struct_array,
)
from millrace.llm.columns import keeping, stored, text_or_empty
from millrace.llm.vocabulary import count_cells, most_frequent_words
from millrace.llm.word_classes import END, FIXED_CLASSES, RARE, cluster_words, tokenize
from millrace.operators.skew import lookup_join

# A class id must fit in one byte, and the transition table must be small enough to broadcast.
_MAX_CLASSES = 256
_MAX_TRANSITIONS = 1 << 24
# Scoring uses about 30 bytes of memory per stored class id.
_CLASS_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters and size limits for collected and broadcast data."""

    classes: int = 64
    order: int = 3
    # Minimum count for a word outside the top `leading_words` to be assigned a non-rare class.
    min_count: int = 3
    # Number of words in sequential exchange clustering. Its square bounds the size of their bigram matrix.
    leading_words: int = 1000
    # Number of words looked up via broadcast instead of a join. Affects performance only, never the scores.
    broadcast_words: int = 500_000

    def __post_init__(self) -> None:
        if not FIXED_CLASSES < self.classes <= _MAX_CLASSES:
            raise ValueError(
                f"there must be {FIXED_CLASSES + 1} to {_MAX_CLASSES} classes"
            )
        if self.order < 1 or self.classes**self.order > _MAX_TRANSITIONS:
            raise ValueError(
                f"the order must be at least 1 and give at most {_MAX_TRANSITIONS} n-grams"
            )


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based n-gram language model."""

    # One row per `word`, with its `count` and `word_class`. The empty word is the end-of-text token.
    lexicon: DataFrame
    # For each class n-gram, the probability of its last class given the preceding ones.
    transitions: np.ndarray
    settings: ModelSettings

    def score(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Score documents as in `train_and_score`, marking all of them as held out."""
        texts = _select_texts(documents, F.lit(True), id_column, text_column)
        return _score_documents(
            self, _to_class_sequences(texts, self.lexicon, self.settings), id_column
        )


def train_and_score(
    documents: DataFrame,
    held_out: Column,
    settings: ModelSettings = ModelSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[ClassModel, DataFrame]:
    """Train on the rows where `held_out` is false or null, and score all rows.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Each row yields:

    - its id, `held_out`, `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (corpus total);
    - `score`, the log10 probability of the text, and its per-token `perplexity`;
    - `base_score`, its log10 probability under a unigram baseline with add-one smoothing.

    Null or empty text has only the end-of-text token. Duplicate rows are each counted and get the same score;
    ids are only passed through. With no training rows, every token is unknown and scores are still finite.
    """
    texts = _select_texts(documents, held_out, id_column, text_column)
    training_texts = texts.filter("NOT held_out").select("text")
    lexicon = cluster_words(
        training_texts,
        settings.classes,
        settings.leading_words,
        settings.min_count,
        settings.broadcast_words,
    )
    classified = _to_class_sequences(texts, lexicon, settings)
    ngram_counts = _count_ngrams(
        classified.filter("NOT held_out"), settings.classes, settings.order
    )
    model = ClassModel(lexicon, _smooth_witten_bell(ngram_counts), settings)
    return model, _score_documents(model, classified, id_column)


def _select_texts(
    documents: DataFrame, held_out: Column, id_column: str, text_column: str
) -> DataFrame:
    text = text_or_empty(text_column).cast("binary").alias("text")
    return documents.select(
        F.col(id_column).alias("id"), held_out.eqNullSafe(True).alias("held_out"), text
    )


def _to_class_sequences(
    texts: DataFrame, lexicon: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Replace each text with `n_known`, `log_counts` (the sum of log10(count + 1)) and its class `sequence`.

    The sequence stores one class byte per token, with the rare class as a placeholder for non-broadcast
    words. Its `corrections` hold the actual classes of those words, encoded as position * 256 + class.
    """
    frequent_words = most_frequent_words(lexicon, settings.broadcast_words).toArrow()
    words = frequent_words["word"].cast(pa.large_binary()).combine_chunks()
    classes = np.append(frequent_words["word_class"].to_numpy(), RARE).astype(np.uint8)
    log_counts = np.log10(np.append(frequent_words["count"].to_numpy(), 0) + 1)
    lookup_broadcast = texts.sparkSession.sparkContext.broadcast(
        (words, classes, log_counts)
    )

    schema = "classes binary, n_known bigint, log_counts double, others array<struct<at int, word binary>>"
    lookup_result = map_slices(
        F.col("text"),
        lambda: partial(_lookup_word_classes, *lookup_broadcast.value),
        schema,
    )
    row_id = F.monotonically_increasing_id().alias("row")
    with keeping(texts.sparkSession) as materialize_result:
        partially_classified = stored(
            texts.withColumn("found", lookup_result).select(
                "id", "held_out", row_id, "found.*"
            )
        )
        return materialize_result(
            _resolve_non_broadcast_words(partially_classified, lexicon)
        )


def _resolve_non_broadcast_words(
    partially_classified: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Join the non-broadcast words (`others`) to the lexicon and add their counts and class corrections."""
    joined = lookup_join(
        partially_classified.select("row", F.inline("others")), lexicon, ["word"]
    )
    correction = F.col("at").cast("bigint") * _MAX_CLASSES + F.col("word_class")
    non_rare_correction = F.when(F.col("word_class") != RARE, correction).alias(
        "correction"
    )
    by_row = (
        joined.select("row", "count", non_rare_correction)
        .repartition("row")
        .groupBy("row")
    )
    resolved = by_row.agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more_log_counts"),
        F.collect_list("correction").alias("corrections"),
    )
    return partially_classified.join(stored(resolved), "row", "left").select(
        "id",
        "held_out",
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        (F.col("log_counts") + F.zeroifnull("more_log_counts")).alias("log_counts"),
        F.struct(
            "classes", F.coalesce("corrections", F.array()).alias("corrections")
        ).alias("sequence"),
    )


def _lookup_word_classes(
    words: pa.Array, classes: np.ndarray, log_counts: np.ndarray, texts: pa.Array
) -> pa.Array:
    tokens, offsets = tokenize(texts)
    word_ids = lookup_word_ids(words, tokens, missing=len(words))
    token_classes = classes[word_ids]
    missing_indices = np.flatnonzero(word_ids == len(words))
    token_classes[offsets[1:] - 1] = END
    missing_offsets = np.searchsorted(missing_indices, offsets)
    positions = missing_indices - np.repeat(offsets[:-1], np.diff(missing_offsets))
    missing_words = build_struct_array(
        at=positions.astype(np.int32),
        word=tokens.take(missing_indices).cast(pa.binary()),
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(token_classes),
    ]
    return build_struct_array(
        classes=pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        n_known=np.diff(offsets) - np.diff(missing_offsets),
        log_counts=np.add.reduceat(log_counts[word_ids], offsets[:-1]),
        others=pa.ListArray.from_arrays(missing_offsets, missing_words),
    )


def _encode_ngrams(
    sequences: pa.StructArray, n_classes: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the class n-gram ending at each token, and the start offset of each text.

    The history at the start of each text is padded with the end-of-text class.
    """
    class_bytes, corrections = sequences.flatten()
    starts = lengths_to_offsets(pc.binary_length(class_bytes).to_numpy())[:-1]
    ngram_ids = np.frombuffer(b"".join(class_bytes.to_pylist()), np.uint8).astype(
        np.int32
    )
    positions, corrected_classes = np.divmod(
        corrections.flatten().to_numpy(), _MAX_CLASSES
    )
    ngram_ids[np.repeat(starts, corrections.value_lengths().to_numpy()) + positions] = (
        corrected_classes
    )
    lagged_classes = ngram_ids
    for lag in range(1, order):
        lagged_classes = np.roll(lagged_classes, 1)
        lagged_classes[starts] = END
        ngram_ids = ngram_ids + lagged_classes * n_classes**lag
    return ngram_ids, starts


def _count_ngrams(classified: DataFrame, classes: int, order: int) -> np.ndarray:
    def get_ngram_ids(sequences: pa.StructArray) -> np.ndarray:
        return _encode_ngrams(sequences, classes, order)[0]

    counts = count_cells(
        classified.select("sequence"), get_ngram_ids, classes**order, _CLASS_SLICE_BYTES
    )
    return counts.reshape((classes,) * order)


def _smooth_witten_bell(ngram_counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing: the lower-order weight grows with a history's number of distinct successors."""
    lower_order = (
        _smooth_witten_bell(ngram_counts.sum(axis=0))
        if ngram_counts.ndim > 1
        else 1 / len(ngram_counts)
    )
    n_successors = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
    return (ngram_counts + n_successors * lower_order) / (
        ngram_counts.sum(axis=-1, keepdims=True) + n_successors
    )


def _score_documents(
    model: ClassModel, classified: DataFrame, id_column: str
) -> DataFrame:
    n_classes = model.settings.classes
    order = model.settings.order
    token_counts = np.zeros(n_classes, np.int64)
    vocab_sizes = np.zeros(n_classes, np.int64)
    for word_class, *totals in (
        model.lexicon.groupBy("word_class").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[word_class], vocab_sizes[word_class] = totals
    vocab_sizes[RARE] += 1
    # The emission numerators are already in `log_counts`. The denominators depend only on the class.
    ngram_scores = np.log10(
        model.transitions / np.maximum(token_counts + vocab_sizes, 1)
    ).ravel()
    scores_broadcast = classified.sparkSession.sparkContext.broadcast(ngram_scores)

    def score_sequences(sequences: pa.StructArray) -> pa.Array:
        ngram_ids, starts = _encode_ngrams(sequences, n_classes, order)
        return pa.array(np.add.reduceat(scores_broadcast.value[ngram_ids], starts))

    n_tokens = F.length("sequence.classes").cast("bigint")
    log_counts = F.col("log_counts")
    class_score = map_slices(
        F.col("sequence"), lambda: score_sequences, "double", _CLASS_SLICE_BYTES
    )
    scores = classified.select(
        F.col("id").alias(id_column),
        "held_out",
        n_tokens.alias("n_tokens"),
        "n_known",
        F.lit(int(token_counts.sum())).cast("bigint").alias("train_tokens"),
        (
            log_counts - n_tokens * math.log10(token_counts.sum() + vocab_sizes.sum())
        ).alias("base_score"),
        (log_counts + class_score).alias("score"),
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )
