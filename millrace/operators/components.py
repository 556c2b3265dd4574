"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import materialize, materialize_if_nonempty
from millrace.operators.skew import lookup_join
from millrace.session import estimate_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of Arrow batches of edges that a task holds in memory at once.
_BATCHES_PER_CHUNK = 100


def label_components(
    df: DataFrame, node_col: str, edges: DataFrame, task_edges: int = 500_000
) -> DataFrame:
    """Add a `component` column to `df` with the connected component ID of the bigint `node_col`.

    `edges` has the bigint columns a and b. In every pass each task contracts its local edges to stars, and
    each node then merges into the lowest-ranked centre that any task found for it. Ranks are hashes reseeded
    on each pass, so even a long chain shrinks by a constant factor, however the edges are partitioned.
    The remaining edges are coalesced to about `task_edges` per task, which avoids a long tail of passes.
    Once no edges remain, labels are propagated back through the merges to the original nodes.
    """
    merges = []
    num_partitions = estimate_shuffle_partitions(df.sparkSession)
    while (
        stars := materialize_if_nonempty(
            _to_star_edges(edges, num_partitions, seed=len(merges))
        )
    ) is not None:
        min_rank_label = F.min_by("b", _random_rank("b", seed=len(merges))).alias(
            "label"
        )
        merges.append(
            materialize(stars.groupBy(F.col("a").alias("node")).agg(min_rank_label))
        )
        edges = _relabel(stars, merges[-1], "a", "b")
        num_partitions = stars.count() // task_edges + 1

    self_labelled = df.withColumn("component", F.col(node_col))
    if not merges:
        return self_labelled
    labels = merges.pop()
    while merges:
        labels = materialize(_relabel(merges.pop(), labels, "label"))
    return _relabel(self_labelled, labels, "component")


def _random_rank(node_col: str, seed: int) -> Column:
    """Return a pseudorandom rank per node. The hash is one-to-one on a single bigint, so there are no ties."""
    return F.xxhash64(F.lit(seed), node_col)


def _to_star_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Link each node `a` to a star centre `b` (itself or a lower-ranked node), preserving connectivity."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    ranks = {"rank_a": _random_rank("a", seed), "rank_b": _random_rank("b", seed)}
    distinct_edges = ordered.filter("a < b").distinct().coalesce(num_partitions)
    return distinct_edges.withColumns(ranks).mapInArrow(
        _union_find_chunks, "a bigint, b bigint"
    )


def find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes 0 to `num_nodes - 1`.

    Edge i joins `endpoints[0][i]` and `endpoints[1][i]`. Hooks roots to lower roots and compresses paths
    until both endpoints of every edge share a root.
    """
    root = np.arange(num_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return root


def _union_find_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges and yield its node-to-root edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        _, first_indices, endpoints = np.unique(
            np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        yield pa.record_batch(
            {
                "a": nodes,
                "b": nodes[find_component_roots(endpoints.reshape(2, -1), len(nodes))],
            }
        )


def _relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in `columns` with their labels, leaving unlabelled nodes unchanged."""
    relabelled = df
    for column in columns:
        renamed = labels.select(
            F.col("node").alias(column), F.col("label").alias("_label")
        )
        joined = lookup_join(relabelled, renamed, [column], "left", like=df)
        relabelled = joined.withColumn(column, F.coalesce("_label", column)).select(
            *df.columns
        )
    return relabelled
