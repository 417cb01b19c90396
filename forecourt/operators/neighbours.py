"""Exact geospatial radius search that avoids enumerating all pairs in dense areas.

Space is split into cubic grid cells twice the radius wide, so each search intersects about eight of them. Sparse
cells are checked point by point. Dense cells are subdivided: subcells entirely inside the radius count
as one *patch* without checking their individual points, those entirely outside are pruned, and only
those on the boundary are subdivided again. Callers aggregate per patch and combine the results.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.geo import to_cartesian, chord_km
from forecourt.operators.joins import lookup
from forecourt.operators.skew import repartition_if_small
from forecourt.sources.folders import materialize

DENSE_CELL_THRESHOLD = 48

_AXES = ("x", "y", "z")
# Coordinates are scaled so that a top-level cell has width 1.
_RADIUS = 0.5
# Cells at depth 1 are half the radius wide, so any two points in the same cell are neighbours.
_DIVISIONS = 4
# At this depth the cell size reaches the precision of the coordinates.
_MAX_DEPTH = 20
_SEARCH_BYTES_PER_TASK = 64 << 10


@dataclass(frozen=True)
class Neighbourhoods:
    """The points within a radius of each point, grouped into disjoint patches.

    ``reach`` has one row per ``id`` and ``patch`` within its radius, with the patch's ``n_points`` and
    ``is_home``, which is true for the patch containing the point itself. ``block`` and ``patch_block``
    identify the depth-1 cells of the point and the patch; all points in such a cell are mutual neighbours.
    ``members`` maps each ``patch`` to its ``id`` values.
    """

    reach: DataFrame
    members: DataFrame


def find_neighbourhoods(
    points: DataFrame, radius_km: float, dense_threshold: int = DENSE_CELL_THRESHOLD
) -> Neighbourhoods:
    """Run a radius search around each point. Requires a unique integer ``id``, ``latitude`` and ``longitude``."""
    position = to_cartesian(F.col("latitude"), F.col("longitude"))
    scaled_coords = (
        (position[axis] * (_RADIUS / chord_km(radius_km))).alias(axis) for axis in _AXES
    )
    candidates = points.select("id", *scaled_coords).withColumn("block", _cell_id(1))
    point_cols = candidates.columns

    queries = repartition_if_small(candidates, "id", _SEARCH_BYTES_PER_TASK)
    for axis in _AXES:
        cell_indices = F.sequence(
            F.floor(F.col(axis) - _RADIUS), F.floor(F.col(axis) + _RADIUS)
        )
        queries = queries.withColumn(f"cube_{axis}", F.explode(cell_indices))
    queries = queries.select(
        *point_cols,
        _format_cell_id(0, *(F.col(f"cube_{axis}") for axis in _AXES)).alias("cube"),
    )

    reach_dfs, member_dfs = [], []
    for depth in range(_MAX_DEPTH + 1):
        assigned = materialize(_assign_patches(candidates, depth, dense_threshold))
        intersecting = _find_intersecting_patches(queries, assigned, depth)
        reach_dfs.append(
            intersecting.filter("is_inside").select(
                "id", "patch", "n_points", "is_home", "block", "patch_block"
            )
        )
        member_dfs.append(assigned.select("patch", "id"))
        candidates = assigned.filter("is_crowded").select(*point_cols)
        if candidates.isEmpty():
            break
        on_boundary = intersecting.filter("n_points > 1 AND NOT is_inside").select(
            *point_cols, F.col("patch").alias("cube")
        )
        queries = repartition_if_small(
            materialize(on_boundary), "id", _SEARCH_BYTES_PER_TASK
        )
        if queries.isEmpty():
            break
    return Neighbourhoods(
        reduce(DataFrame.union, reach_dfs), reduce(DataFrame.union, member_dfs)
    )


def _assign_patches(points: DataFrame, depth: int, dense_threshold: int) -> DataFrame:
    """Assign each point to a patch: a subcell if its cell is dense, otherwise a singleton patch."""
    with_cell = points.withColumn("cube", _cell_id(depth))
    cell_density = with_cell.groupBy("cube").agg(
        (F.count("*") > dense_threshold).alias("is_crowded")
    )
    flagged = lookup(
        with_cell,
        cell_density.filter(F.col("is_crowded") & F.lit(depth < _MAX_DEPTH)),
        ["cube"],
        "left",
    )
    return flagged.withColumn(
        "patch",
        F.when(F.col("is_crowded"), _cell_id(depth + 1)).otherwise(
            _singleton_patch_id()
        ),
    )


def _find_intersecting_patches(
    queries: DataFrame, assigned: DataFrame, depth: int
) -> DataFrame:
    """Return the patches in each queried cell whose bounding box intersects the query point's search radius."""
    bounding_boxes = assigned.groupBy(
        "cube", "patch", F.col("block").alias("patch_block")
    ).agg(
        F.count("*").alias("n_points"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    offsets = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in _AXES
    ]
    min_distance = _euclidean_norm(
        [F.greatest(below, above, F.lit(0.0)) for below, above in offsets]
    )
    max_distance = _euclidean_norm([F.least(below, above) for below, above in offsets])
    # A subcell contains the query point if and only if its bounding box does. A singleton patch may be
    # a different point at the same coordinates.
    is_own_patch = (min_distance == 0) & (
        F.col("patch").contains(" ") | (F.col("patch") == _singleton_patch_id())
    )
    intersecting = lookup(queries, bounding_boxes, ["cube"]).filter(
        min_distance <= _RADIUS
    )
    return intersecting.withColumns(
        {"is_inside": max_distance <= _RADIUS, "is_home": is_own_patch}
    )


def _cell_id(depth: int) -> Column:
    return _format_cell_id(
        depth, *(F.floor(F.col(axis) * _DIVISIONS**depth) for axis in _AXES)
    )


def _format_cell_id(depth: int, *indices: Column) -> Column:
    return F.concat_ws(" ", F.lit(depth), *indices)


def _singleton_patch_id() -> Column:
    return F.col("id").cast("string")


def _euclidean_norm(vector: list[Column]) -> Column:
    return F.sqrt(reduce(add, (x * x for x in vector)))
