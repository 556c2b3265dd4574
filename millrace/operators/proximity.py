"""Fixed-radius neighbour search on a sphere, without enumerating all pairs.

Locations are converted to 3D Cartesian points, so the poles and the antimeridian need no special handling
and great-circle distance maps to Euclidean distance. Grid cells are small enough that all points in a cell
are within the search radius of each other. Each point is joined to the bounding boxes of nearby cells. A box
fully inside the radius is counted as a whole, and one fully outside is skipped. A partially covered box is
checked point by point if it has few points, and split into octants otherwise. Duplicate locations become
one weighted point.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import materialize, materialize_if_nonempty
from millrace.operators.components import label_components
from millrace.operators.skew import find_oversized_keys, lookup_join

EARTH_RADIUS_METRES = 6_371_000

_AXES = ("x", "y", "z")
# Coordinates are scaled so that cells have side 1 and the search radius just exceeds a cell's diagonal.
_SEARCH_RADIUS = 1.75
# The search starts from blocks of 4 x 4 x 4 cells; a point's search radius intersects at most eight blocks.
_BLOCK_SIDE = 4.0
# Three cell coordinates of this many bits pack into one bigint, which supports distances of 11 metres or more.
_CELL_BITS = 21
# A box with more points than this is oversized and gets subdivided.
_MAX_POINTS_PER_BOX = 64


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are in range and not the (0, 0) of a receiver without a GPS fix."""
    return F.expr(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"
    )


def count_neighbours(
    df: DataFrame,
    metres: float,
    by: Sequence[str] = (),
    box_points: int = _MAX_POINTS_PER_BOX,
) -> DataFrame:
    """Add `neighbours`: the number of other rows within `metres` that have the same non-null `by` columns."""
    point_keys = [*by, *_AXES]
    cartesian_df = materialize(_with_cartesian_coordinates(df, metres))
    points_df = cartesian_df.groupBy(*point_keys).agg(F.count("*").alias("weight"))
    query_points_df = _explode_nearby_blocks(points_df.drop("weight"))
    match_dfs = []
    for boxes_df, is_last_level in _iter_octree_levels(points_df, by, box_points):
        candidates_df = _join_nearby_boxes(query_points_df, boxes_df, by)
        match_dfs.append(
            _explode_matched_members(candidates_df).select(
                *point_keys, "reached.weight"
            )
        )
        if (
            is_last_level
            or (
                query_points_df := materialize_if_nonempty(
                    _get_unresolved_points(candidates_df).select(*point_keys, "parent")
                )
            )
            is None
        ):
            break
    counts_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy(*point_keys)
        .agg((F.sum("weight") - 1).alias("neighbours"))
    )
    return lookup_join(cartesian_df, materialize(counts_df), point_keys).select(
        *df.columns, "neighbours"
    )


def cluster_by_distance(
    df: DataFrame, metres: float, box_points: int = _MAX_POINTS_PER_BOX
) -> DataFrame:
    """Add `component`: the connected component ID, where rows at most `metres` apart are connected.

    Edges connect cells rather than points, and the search between two cells stops at their first edge.
    """
    cartesian_df = materialize(
        _with_cartesian_coordinates(df, metres).withColumn("_cell", _cell())
    )
    points_df = cartesian_df.select(
        *_AXES, F.col("_cell").alias("a"), F.lit(1).alias("weight")
    ).distinct()
    query_points_df = _explode_nearby_blocks(points_df.drop("weight"))
    edge_dfs = []
    for boxes_df, is_last_level in _iter_octree_levels(points_df, (), box_points):
        candidates_df = _join_nearby_boxes(
            query_points_df, boxes_df.withColumnRenamed("cell", "b"), ()
        ).filter("a < b")
        edge_dfs.append(_explode_matched_members(candidates_df).select("a", "b"))
        if is_last_level:
            break
        edge_dfs[-1] = materialize(edge_dfs[-1].distinct())
        unresolved_df = _get_unresolved_points(candidates_df).select(
            *query_points_df.columns, "b"
        )
        unconnected_df = lookup_join(
            unresolved_df, edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if (
            query_points_df := materialize_if_nonempty(unconnected_df.drop("b"))
        ) is None:
            break
    return label_components(
        cartesian_df, "_cell", reduce(DataFrame.union, edge_dfs)
    ).drop("_cell", *_AXES)


def _with_cartesian_coordinates(df: DataFrame, metres: float) -> DataFrame:
    radius = (
        _SEARCH_RADIUS / (2 * math.sin(metres / (2 * EARTH_RADIUS_METRES)))
        if metres > 0
        else math.inf
    )
    if radius >= 2 ** (_CELL_BITS - 1) - 1 or metres > math.pi * EARTH_RADIUS_METRES:
        raise ValueError("the distance must lie between 11 metres and half the globe")
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return df.withColumns(
        {
            "x": radius * F.cos(latitude) * F.cos(longitude),
            "y": radius * F.cos(latitude) * F.sin(longitude),
            "z": radius * F.sin(latitude),
        }
    )


def _cell() -> Column:
    """Return the ID of the cell that contains a point."""
    return sum(
        F.shiftleft(F.floor(axis), _CELL_BITS * index)
        for index, axis in enumerate(_AXES)
    )


def _grid_cell(side: float) -> Column:
    """Return the coordinates of a point's cell in a grid with the given side length."""
    return F.array(*(F.floor(F.col(axis) / side) for axis in _AXES))


def _is_within_radius(offsets: Iterable[Column]) -> Column:
    return sum(offset * offset for offset in offsets) <= _SEARCH_RADIUS**2


def _explode_nearby_blocks(points_df: DataFrame) -> DataFrame:
    """Explode each point into one row per `parent` block that its search radius intersects."""
    block_cols = [f"block_{axis}" for axis in _AXES]
    for axis, block_col in zip(_AXES, block_cols):
        first, last = (
            F.floor((F.col(axis) + offset) / _BLOCK_SIDE)
            for offset in (-_SEARCH_RADIUS, _SEARCH_RADIUS)
        )
        points_df = points_df.withColumn(block_col, F.explode(F.sequence(first, last)))
    return points_df.withColumn("parent", F.array(*block_cols)).drop(*block_cols)


def _iter_octree_levels(
    points_df: DataFrame, by: Sequence[str], box_points: int
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield (boxes, is_last_level) for the cells, then for the octants of oversized boxes, and so on."""
    member = F.struct(*_AXES, "weight")
    parent_side = _BLOCK_SIDE
    side = 1.0
    while True:
        points_df = points_df.withColumns(
            {"parent": _grid_cell(parent_side), "box": _grid_cell(side)}
        )
        oversized_df = find_oversized_keys(points_df, [*by, "box"], box_points)
        if oversized_df is None:
            yield _aggregate_boxes(points_df, by, member), True
            return
        flags_df = oversized_df.withColumn("crowded", F.lit(True))
        flagged_df = materialize(lookup_join(points_df, flags_df, [*by, "box"], "left"))
        yield _aggregate_boxes(
            flagged_df, by, F.when(F.isnull("crowded"), member)
        ), False
        points_df = flagged_df.filter("crowded").drop("crowded")
        parent_side = side
        side = side / 2


def _aggregate_boxes(
    points_df: DataFrame, by: Sequence[str], member: Column
) -> DataFrame:
    """Return one row per box with its total weight, its bounds and a list of the non-null `member` values."""
    return points_df.groupBy(*by, "parent", "box", _cell().alias("cell")).agg(
        F.sum("weight").alias("weight"),
        F.collect_list(member).alias("members"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _join_nearby_boxes(
    query_points_df: DataFrame, boxes_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each point to the boxes in its `parent` that its radius intersects; `covers` flags containment."""
    bound_offsets = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(f"high_{axis}") - F.col(axis))
        for axis in _AXES
    ]
    intersects = _is_within_radius(
        F.greatest(low, -high, F.lit(0.0)) for low, high in bound_offsets
    )
    covers = _is_within_radius(F.greatest(-low, high) for low, high in bound_offsets)
    return (
        lookup_join(query_points_df, boxes_df, [*by, "parent"])
        .filter(intersects)
        .withColumn("covers", covers)
    )


def _explode_matched_members(candidates_df: DataFrame) -> DataFrame:
    """Explode the members within the radius into `reached`. A covered box is one member at the query point."""
    members = F.when(F.col("covers"), F.array(F.struct(*_AXES, "weight"))).otherwise(
        F.col("members")
    )
    is_in_radius = _is_within_radius(
        F.col(f"reached.{axis}") - F.col(axis) for axis in _AXES
    )
    return candidates_df.withColumn("reached", F.explode(members)).filter(is_in_radius)


def _get_unresolved_points(candidates_df: DataFrame) -> DataFrame:
    """Return the points that partially cover an oversized box, with that box as the next `parent` to search."""
    return candidates_df.filter((F.size("members") == 0) & ~F.col("covers")).withColumn(
        "parent", F.col("box")
    )
