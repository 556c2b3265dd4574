"""Exact search for 64-bit fingerprints within a Hamming distance, using vantage-point trees (Yianilos, 1993).

A tree built from a sample partitions the fingerprints into shards. Each fingerprint has one *primary* shard
and is *replicated* to any later shard whose boundary is within the search distance. Each task builds a tree
over a shard's primary points and queries it with those points and the streamed replicas. The sample affects
only load balance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.components import find_component_roots
from millrace.session import estimate_shuffle_partitions

SHARD_SIZE = 32_768

_SAMPLES_PER_SHARD = 32
# Limits the sample size, and therefore the size of the broadcast tree. Past this limit, shards grow instead.
_MAX_SAMPLES = 1 << 20
_LEAF_SIZE = 96
_QUERY_BATCH_SIZE = 16_384
_PAIR_BATCH_SIZE = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]
# Maps each internal node, keyed by the range of tree positions it covers, to its vantage point, its radius,
# and the position of the first point outside that radius.
Splits = dict[tuple[int, int], tuple[int, int, int]]


def hamming_distances(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """Return the element-wise Hamming distances between signed 64-bit values."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def build_tree(points: np.ndarray, leaf_size: int) -> tuple[np.ndarray, Splits]:
    """Build a vantage-point tree over distinct points, splitting each node as evenly as possible.

    Return the points in tree order and the splits.
    """
    points = np.sort(points)
    splits = {}
    rng = np.random.default_rng(0)
    stack = [(0, len(points))]
    while stack:
        start, stop = stack.pop()
        if stop - start > leaf_size:
            node_points = points[start:stop]
            vantage = int(node_points[rng.integers(len(node_points))])
            distances = hamming_distances(node_points, vantage)
            cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
            radius = int(np.argmin(np.abs(2 * cumulative_counts - len(node_points))))
            node_points[:] = node_points[np.argsort(distances, kind="stable")]
            middle = start + int(cumulative_counts[radius])
            splits[start, stop] = (vantage, radius, middle)
            stack += [(start, middle), (middle, stop)]
    return points, splits


def iter_candidate_leaves(
    splits: Splits,
    num_points: int,
    queries: np.ndarray,
    max_distance: int,
    first: np.ndarray,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each candidate leaf's range and the indices of the queries not pruned by the triangle inequality.

    Query i is only routed to leaves that contain a tree position at or after `first[i]`.
    """
    stack = [(0, num_points, np.arange(len(queries)))]
    while stack:
        start, stop, query_ids = stack.pop()
        if not len(query_ids):
            continue
        if (start, stop) not in splits:
            yield start, stop, query_ids
            continue
        vantage, radius, middle = splits[start, stop]
        distances = hamming_distances(queries[query_ids], vantage)
        stack.append(
            (
                start,
                middle,
                query_ids[
                    (distances <= radius + max_distance) & (first[query_ids] < middle)
                ],
            )
        )
        stack.append((middle, stop, query_ids[distances > radius - max_distance]))


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return each pair `a`, `b` within `max_distance` bits exactly once, given a column of distinct bigints."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in _search_shards(batches, max_distance):
            yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return _partition_into_shards(fingerprints, max_distance, shard_size).mapInArrow(
        search_partition, "a bigint, b bigint"
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as `find_close_pairs`.

    Each task reduces its pairs to star graphs.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_pairs = [], 0
        for pairs in _search_shards(batches, max_distance):
            buffer.append(pairs)
            num_pairs += len(pairs[0])
            if num_pairs >= _PAIR_BATCH_SIZE:
                yield _to_star_edges(buffer)
                buffer, num_pairs = [], 0
        if buffer:
            yield _to_star_edges(buffer)

    return _partition_into_shards(fingerprints, max_distance, shard_size).mapInArrow(
        search_partition, "a bigint, b bigint"
    )


def _to_star_edges(pairs: list[Pairs]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate(pairs, axis=1).ravel(), return_inverse=True
    )
    roots = nodes[find_component_roots(endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _partition_into_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return rows of `shard`, `visiting` (true for replicas) and `fingerprint`, partitioned by shard.

    A shard's rows are contiguous, with primary points first. Shards have about `shard_size` primary points, or
    fewer if there would otherwise be fewer shards than partitions.
    """
    spark = fingerprints.sparkSession
    points = fingerprints.toDF("fingerprint")
    count = points.count()
    num_partitions = estimate_shuffle_partitions(spark)
    sample_modulus = max(
        min(shard_size, count // num_partitions) // _SAMPLES_PER_SHARD,
        count // _MAX_SAMPLES + 4,
    )
    sample = points.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
    ).limit(2 * _MAX_SAMPLES)
    sample_points, splits = build_tree(
        sample.toArrow()["fingerprint"].to_numpy(), _SAMPLES_PER_SHARD
    )
    size = len(sample_points)
    broadcast_splits = spark.sparkContext.broadcast(splits)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            primary = np.zeros(len(values), np.int64)
            for shard, _, rows in iter_candidate_leaves(
                broadcast_splits.value, size, values, 0, np.zeros_like(primary)
            ):
                primary[rows] = shard
            starts, _, shard_rows = zip(
                *iter_candidate_leaves(
                    broadcast_splits.value, size, values, max_distance, primary
                )
            )
            shards = np.repeat(starts, list(map(len, shard_rows)))
            rows = np.concatenate(shard_rows)
            is_replica = shards != primary[rows]
            yield pa.record_batch(
                {"shard": shards, "visiting": is_replica, "fingerprint": values[rows]}
            )

    sharded = points.mapInArrow(
        assign_shards, "shard bigint, visiting boolean, fingerprint bigint"
    )
    return sharded.repartition(num_partitions, "shard").sortWithinPartitions(
        "shard", "visiting"
    )


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    """Split each batch into runs of consecutive rows with the same `shard` and `visiting` values."""
    for batch in batches:
        shard, is_replica, values = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        boundaries = np.flatnonzero((np.diff(shard) != 0) | np.diff(is_replica)) + 1
        for start, stop in pairwise([0, *boundaries, len(values)]):
            yield (shard[start], is_replica[start]), values[start:stop]


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Pairs]:
    """Yield the close pairs in each shard. A shard with replicas always has primary points: its sampled points."""
    for (_, is_replica), runs in groupby(_iter_shard_runs(batches), itemgetter(0)):
        chunks = (values for _, values in runs)
        if not is_replica:
            points, splits = build_tree(np.concatenate(list(chunks)), _LEAF_SIZE)
            for indices in np.array_split(
                np.arange(len(points)), len(points) // _QUERY_BATCH_SIZE + 1
            ):
                yield from _search_tree(
                    points, splits, points[indices], max_distance, first=indices + 1
                )
        else:
            for replicas in chunks:
                yield from _search_tree(
                    points,
                    splits,
                    replicas,
                    max_distance,
                    first=np.zeros_like(replicas),
                )


def _search_tree(
    points: np.ndarray,
    splits: Splits,
    queries: np.ndarray,
    max_distance: int,
    first: np.ndarray,
) -> Iterator[Pairs]:
    for start, stop, query_ids in iter_candidate_leaves(
        splits, len(points), queries, max_distance, first
    ):
        matches = np.flatnonzero(
            hamming_distances(queries[query_ids, None], points[start:stop])
            <= max_distance
        )
        matched_ids = query_ids[matches // (stop - start)]
        positions = start + matches % (stop - start)
        in_range = positions >= first[matched_ids]
        if in_range.any():
            yield queries[matched_ids[in_range]], points[positions[in_range]]
