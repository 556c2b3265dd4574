"""Distributed exchange algorithm for word clustering, run as Spark jobs (Uszkoreit and Brants, 2008).

Tokens are integer ids. An id below `classes` represents any word fixed to that class, and each other id is a
word that can be reassigned. Bigram counts are materialized once, partitioned into blocks by word. An iteration
needs no shuffle: it broadcasts the current class assignments, at one byte per word, and scans the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.batches import iter_column_slices
from millrace.llm.columns import stored
from millrace.session import estimate_shuffle_partitions

# Reserved classes: END marks the end of a text, and RARE holds unknown words and words too rare to cluster.
END, RARE = 0, 1
FIXED_CLASSES = 2

# Gains are quantized to multiples of this unit, so that sums do not depend on summation order.
_GAIN_UNIT = 2.0**-12
# Clustering has converged when an iteration changes the log-likelihood by at most this much per movable token.
_CONVERGENCE_TOLERANCE = 1e-3
_MOVE_FRACTION = 0.8
_BLOCK_WORDS = 16_384
_BLOCK_TOKENS = 500_000


class _NeighbourCounts(NamedTuple):
    """Co-occurrence counts of each word with its preceding (side 0) and following (side 1) neighbours."""

    words: np.ndarray
    sides: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted keys and their counts, using delta-encoded keys, byte shuffling and zstd compression."""
    byte_planes = (
        np.concatenate([np.diff(keys, prepend=0), counts])
        .view(np.uint8)
        .reshape(-1, 8)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd"),
        np.uint8,
    )
    deltas, counts = (
        np.stack(byte_planes.reshape(8, -1), axis=1).view(np.int64).reshape(2, -1)
    )
    return np.cumsum(deltas), counts


class Bigrams(NamedTuple):
    """Pairs of adjacent tokens and the weight each adds to its count. A weight of -1 subtracts an occurrence."""

    first: np.ndarray
    second: np.ndarray
    weight: int = 1


BigramExtractor = Callable[[pa.Array], Iterable[Bigrams]]


def _pack_links_by_block(
    bigrams: Bigrams, classes: int, num_blocks: int
) -> pa.RecordBatch:
    """Count the bigrams and return one row per `block`, with its partial counts packed in `links`."""
    first = bigrams.first.astype(np.int64)
    second = bigrams.second.astype(np.int64)
    successor_keys = (first << 32 | 1 << 31 | second)[
        (first >= classes) | (second < classes)
    ]
    predecessor_keys = (second << 32 | first)[second >= classes]
    keys, counts = np.unique(
        np.concatenate([successor_keys, predecessor_keys]), return_counts=True
    )
    block_ids = ((keys >> 32) % num_blocks).astype(np.min_scalar_type(num_blocks))
    order = np.argsort(block_ids, kind="stable")
    block_indices = np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1)
    links = [
        _pack_counts(keys[indices], bigrams.weight * counts[indices])
        for indices in block_indices
    ]
    return pa.record_batch(
        {
            "block": [int(block_ids[indices[0]]) for indices in block_indices],
            "links": links,
        }
    )


class BigramBlocks:
    """Bigram counts, partitioned into blocks by word.

    Each of the `sources` pairs a single-column DataFrame with a function that extracts bigrams from its slices.
    `words` is the number of movable words, and `tokens` is their total number of occurrences.
    """

    def __init__(
        self,
        sources: list[tuple[DataFrame, BigramExtractor]],
        classes: int,
        words: int,
        tokens: int,
    ):
        num_partitions = estimate_shuffle_partitions(sources[0][0].sparkSession)
        num_blocks = max(num_partitions, words // _BLOCK_WORDS, tokens // _BLOCK_TOKENS)

        def count_bigrams(df: DataFrame, extractor: BigramExtractor) -> DataFrame:
            def count_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for chunk in iter_column_slices(batches):
                    yield from (
                        _pack_links_by_block(bigrams, classes, num_blocks)
                        for bigrams in extractor(chunk)
                    )

            return df.mapInArrow(count_partition, "block bigint, links binary")

        def merge_counts(partial_counts: pa.Table) -> pa.Table:
            keys, counts = map(
                np.concatenate,
                zip(*map(_unpack_counts, partial_counts["links"].to_pylist())),
            )
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            return pa.table(
                {
                    "links": [
                        _pack_counts(
                            keys[order[starts]], np.add.reduceat(counts[order], starts)
                        )
                    ]
                }
            )

        partial_counts = reduce(
            DataFrame.union, (count_bigrams(*source) for source in sources)
        ).repartition(num_partitions, "block")
        self._stored = stored(
            partial_counts.groupBy("block").applyInArrow(merge_counts, "links binary")
        )
        self._classes = classes
        self._words = words
        self._tokens = tokens

    def exchange(self) -> np.ndarray:
        """Run the exchange algorithm to convergence and return the class of each token id.

        Moving neighbouring words together can cancel out their gains, so each iteration moves a random fraction
        of the words. An iteration that does not improve the log-likelihood is discarded and halves that
        fraction. Every accepted iteration improves it, so the search terminates.
        """
        assignments = np.append(
            np.arange(self._classes), np.full(self._words, RARE)
        ).astype(np.uint8)
        assignments = self._best_classes(assignments, self._class_bigrams(assignments))
        bigram_counts = self._class_bigrams(assignments)
        rng = np.random.default_rng(0)
        move_fraction = _MOVE_FRACTION
        while True:
            move_mask = rng.random(len(assignments), np.float32) < move_fraction
            proposed = np.where(
                move_mask, self._best_classes(assignments, bigram_counts), assignments
            )
            proposed_counts = self._class_bigrams(proposed)
            gain = _log_likelihood(proposed_counts) - _log_likelihood(bigram_counts)
            if gain > 0:
                assignments = proposed
                bigram_counts = proposed_counts
            else:
                move_fraction /= 2
            if abs(gain) <= _CONVERGENCE_TOLERANCE * self._tokens:
                return assignments

    def _gather(self, assignments: np.ndarray, func: Callable, schema: str) -> pa.Table:
        """Broadcast `assignments`, apply `func(assignments, blocks)` to each partition and collect the results."""
        broadcast_assignments = self._stored.sparkSession.sparkContext.broadcast(
            assignments
        )

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                _unpack_counts(packed.as_py())
                for batch in batches
                for packed in batch["links"]
            )
            links = (
                _NeighbourCounts(keys >> 32, keys >> 31 & 1, keys & 0x7FFFFFFF, counts)
                for keys, counts in blocks
            )
            yield from func(broadcast_assignments.value, links)

        try:
            return self._stored.mapInArrow(map_partition, schema).toArrow()
        finally:
            broadcast_assignments.destroy()

    def _class_bigrams(self, assignments: np.ndarray) -> np.ndarray:
        """Return the matrix of class bigram counts over the whole corpus."""
        classes = self._classes

        def count_partition(
            assignments: np.ndarray, blocks: Iterator[_NeighbourCounts]
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(2 * classes**2)
            for words, sides, neighbours, counts in blocks:
                flat_indices = (
                    sides * classes + assignments[words]
                ) * classes + assignments[neighbours]
                # A bigram of two movable words is stored under both, so count it only for the first.
                totals += np.bincount(
                    flat_indices, counts * (sides | (neighbours < classes)), len(totals)
                )
            predecessor_counts, successor_counts = totals.reshape(2, classes, classes)
            yield pa.record_batch(
                {"count": (predecessor_counts.T + successor_counts).ravel()}
            )

        partial_counts = self._gather(assignments, count_partition, "count double")[
            "count"
        ].to_numpy()
        return partial_counts.reshape(-1, classes, classes).sum(axis=0)

    def _best_classes(
        self, assignments: np.ndarray, bigram_counts: np.ndarray
    ) -> np.ndarray:
        """Return the highest-gain class for each word, given the current classes of its neighbours.

        When a word's count is small relative to the class counts, the gain is the log-probability of its
        neighbours under the class. Words with no clustered neighbour yet are assigned round-robin to break
        symmetry, since nothing else would separate them.
        """
        classes = self._classes
        smoothed = (
            np.concatenate([bigram_counts, bigram_counts.T])[:, FIXED_CLASSES:] + 0.5
        )
        weights = np.rint(np.log(2 * smoothed / smoothed.sum(axis=0)) / _GAIN_UNIT)

        def assign_classes(
            assignments: np.ndarray, blocks: Iterator[_NeighbourCounts]
        ) -> Iterator[pa.RecordBatch]:
            for words, sides, neighbours, counts in blocks:
                is_new_word = np.diff(words, prepend=-1) > 0
                flat_indices = (
                    2 * (np.cumsum(is_new_word) - 1) + sides
                ) * classes + assignments[neighbours]
                words = words[is_new_word]
                contexts = np.bincount(
                    flat_indices, counts, len(words) * 2 * classes
                ).reshape(-1, 2, classes)
                has_clustered_neighbour = contexts[:, :, FIXED_CLASSES:].any(
                    axis=(1, 2)
                )
                best = np.argmax(contexts.reshape(len(words), -1) @ weights, axis=1)
                best = FIXED_CLASSES + np.where(
                    has_clustered_neighbour, best, words % (classes - FIXED_CLASSES)
                )
                yield pa.record_batch(
                    {"word": words.astype(np.int32), "best": best.astype(np.int8)}
                )

        updates = self._gather(assignments, assign_classes, "word int, best tinyint")
        best = assignments.copy()
        best[updates["word"].to_numpy()] = updates["best"].to_numpy().astype(np.uint8)
        best[:classes] = assignments[:classes]
        return best


def n_log_n(counts: np.ndarray) -> np.ndarray:
    """Return `n * log(n)` for each count, or zero where the count is zero."""
    return counts * np.log(np.maximum(counts, 1))


def _log_likelihood(bigram_counts: np.ndarray) -> float:
    return n_log_n(bigram_counts).sum() - 2 * n_log_n(bigram_counts.sum(axis=1)).sum()
