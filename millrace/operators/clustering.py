"""k-means clustering that is robust to poor initialisation.

A single run of Lloyd's algorithm can converge to a poor local optimum, and restarts multiply the passes over
the data. Restarts therefore run on a bounded summary, the centroids of grid cells, and only the best result
is refined on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_SUMMARY_CELLS = 20_000
_CELLS_PER_DEVIATION = 4
_FINEST_RESOLUTION = 2.0**40
_NUM_RESTARTS = 24
_MAX_PASSES = 100
# Refinement stops when at most this fraction of the points would be reassigned.
_CONVERGENCE_FRACTION = 0.002


def cluster(
    df: DataFrame, features: Sequence[str], k: int, output_col: str, seed: int = 7
) -> DataFrame:
    """Run k-means on the standardised `features` and add the zero-based cluster ID as `output_col`.

    Features must be finite. `df` is scanned several times, so materialize it first if it is expensive.
    """
    points = df.withColumn("_point", _standardise_features(df, features))
    cells, weights = _summarise_grid(points, len(features), k)
    if not len(cells):
        return df.withColumn(output_col, F.lit(0))

    rng = np.random.default_rng(seed)
    runs = (_weighted_lloyd(cells, weights, k, rng) for _ in range(_NUM_RESTARTS))
    centres, _ = min(runs, key=lambda run: run[1])
    centroids, _ = _lloyd_pass(points, centres, centres)
    for _ in range(_MAX_PASSES):
        next_centroids, reassigned_fraction = _lloyd_pass(points, centroids, centres)
        if reassigned_fraction <= _CONVERGENCE_FRACTION:
            return points.withColumn(output_col, _nearest_centre(centres)).drop(
                "_point"
            )
        centres, centroids = centroids, next_centroids
    raise RuntimeError(f"the clusters have not settled after {_MAX_PASSES} passes")


def _standardise_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Return an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return F.array(
        *(
            (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(features, moments)
        )
    )


def _size_and_centroid(dimensions: int) -> list[Column]:
    centroid = F.array(*(F.avg(F.col("_point")[axis]) for axis in range(dimensions)))
    return [F.count("*").alias("size"), centroid.alias("centroid")]


def _summarise_grid(
    points: DataFrame, dimensions: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin the points into a grid and return each cell's centroid and point count.

    Cells widen with distance from the mean. The grid is refined if it has fewer than `k` occupied cells, and
    coarsened while it has too many.
    """

    def collect_cells(resolution: float) -> list[Row]:
        grid = F.transform("_point", lambda value: F.rint(F.asinh(value) * resolution))
        return (
            points.groupBy(grid)
            .agg(*_size_and_centroid(dimensions))
            .limit(_SUMMARY_CELLS + 1)
            .collect()
        )

    cells = collect_cells(resolution := _CELLS_PER_DEVIATION)
    if len(cells) < k:
        cells = collect_cells(resolution := _FINEST_RESOLUTION)
    while len(cells) > _SUMMARY_CELLS:
        cells = collect_cells(resolution := resolution / 2)
    cells.sort(key=lambda cell: cell.centroid)
    return np.array([cell.centroid for cell in cells]), np.array(
        [cell.size for cell in cells], float
    )


def _weighted_lloyd(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run weighted k-means once with k-means++ initialisation and return the centres and cost."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < k and sampling_weights.any():
        centre_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(cells[centre_indices]).min(
            axis=1
        )
    centres = cells[centre_indices]
    for _ in range(_MAX_PASSES):
        nearest = squared_distances(centres).argmin(axis=1)
        prev_centres = centres.copy()
        for index in np.unique(nearest):
            centres[index] = np.average(
                cells[nearest == index], axis=0, weights=weights[nearest == index]
            )
        if np.array_equal(centres, prev_centres):
            break
    return centres, float(weights @ squared_distances(centres).min(axis=1))


def _nearest_centre(centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to each row's point."""
    axes = [F.col("_point")[axis] for axis in range(centres.shape[1])]
    distances = F.array(
        *(
            sum((axis - coord) ** 2 for axis, coord in zip(axes, centre))
            for centre in centres.tolist()
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _lloyd_pass(
    points: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Assign points to `centres`. Return the new centroids and the fraction reassigned since `prev_centres`."""
    assigned = points.select(
        "_point",
        _nearest_centre(centres).alias("cluster"),
        _nearest_centre(prev_centres).alias("before"),
    )
    num_moved = F.count_if(F.col("cluster") != F.col("before")).alias("moved")
    stats = (
        assigned.groupBy("cluster")
        .agg(num_moved, *_size_and_centroid(centres.shape[1]))
        .collect()
    )
    centroids = centres.copy()
    for row in stats:
        centroids[row.cluster] = row.centroid
    return centroids, sum(row.moved for row in stats) / sum(row.size for row in stats)
