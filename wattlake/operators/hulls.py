"""Convex and concave hulls of large point sets.

Each task first prunes points that provably cannot affect the hull, and only the rest are shuffled.
For a convex hull, this leaves the vertices of each partition's local hull. A concave hull depends
only on the points that lie on a sufficiently large empty circle.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.operators.reshape import union_with_schema_merge
from wattlake.session import materialize, register_module_by_value, spread

register_module_by_value(__name__)

MERGE_TASKS = 64
# Initial estimate of the smallest empty-circle radius that affects the hull, as a fraction of the points' extent.
INITIAL_RADIUS = 1 / 32
# Grids used to prune points, as (cells per radius, offset in cells).
GRIDS = ((64, 0), (64, 0.5), (8, 0), (8, 0.5), (2, 0), (2, 0.5))
# Coordinates are quantized to integer multiples of this size so that the geometric predicates are exact.
RESOLUTION = 1e-9

Point = tuple[int, int]


def _orientation(a, b, c):
    """Return the cross product, positive if a -> b -> c turns left. Accepts points or arrays of points."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _convex_hull_vertices(points: np.ndarray) -> list[Point]:
    """Return the convex hull's vertices in counterclockwise order (Andrew's monotone chain)."""
    if len(points) > 64:
        # Points well inside the octagon formed by the extreme points cannot be hull vertices.
        coords = points.astype(float)
        angles = np.arange(8) * np.pi / 4
        octagon = coords[
            (coords @ np.array([np.cos(angles), np.sin(angles)])).argmax(axis=0)
        ]
        edges = [
            (a, b)
            for a, b in zip(octagon, np.roll(octagon, -1, axis=0))
            if (a != b).any()
        ]
        inside = [_orientation(a, b, coords.T) > np.abs(b - a).sum() for a, b in edges]
        points = points[~np.all(inside, axis=0)] if edges else points[:1]
    sorted_points = sorted(set(map(tuple, points.tolist())))
    ring: list[Point] = []
    for sweep in (sorted_points, sorted_points[::-1]):
        chain: list[Point] = []
        for point in sweep:
            while len(chain) > 1 and _orientation(chain[-2], chain[-1], point) <= 0:
                chain.pop()
            chain.append(point)
        ring += chain[:-1]
    return ring or sorted_points


def _in_circle(a: Point, b: Point, c: Point, point: Point) -> bool:
    def squared_dist(vertex: Point) -> int:
        return (vertex[0] - point[0]) ** 2 + (vertex[1] - point[1]) ** 2

    return (
        squared_dist(a) * _orientation(point, b, c)
        + squared_dist(b) * _orientation(point, c, a)
        + squared_dist(c) * _orientation(point, a, b)
        > 0
    )


def _triangulate(points: set[Point]) -> dict[tuple[Point, Point], Point]:
    """Return the Delaunay triangulation as a mapping from each directed edge to the apex on its left."""
    apex: dict[tuple[Point, Point], Point] = {}
    lower: list[Point] = []
    upper: list[Point] = []
    for point in sorted(points):
        pending_edges = []
        while len(lower) > 1 and _orientation(lower[-2], lower[-1], point) < 0:
            pending_edges.append((lower.pop(), lower[-1]))
        while len(upper) > 1 and _orientation(upper[-2], upper[-1], point) > 0:
            pending_edges.append((upper[-2], upper.pop()))
        lower.append(point)
        upper.append(point)
        while pending_edges:
            a, b = pending_edges.pop()
            opposite = apex.get((b, a))
            if opposite and _in_circle(a, b, point, opposite):
                del apex[b, a], apex[a, opposite], apex[opposite, b]
                pending_edges += [(a, opposite), (opposite, b)]
            else:
                apex[a, b], apex[b, point], apex[point, a] = point, a, b
    return apex


def _convex_hull_boundary(points: np.ndarray) -> list[Point]:
    """Return the convex hull's vertices and the collinear points on its edges, in boundary order."""
    vertices = _convex_hull_vertices(points)
    exact_coords = points.astype(object).T
    boundary = []
    for a, b in zip(vertices, vertices[1:] + vertices[:1]):
        edge_points = sorted(
            map(tuple, points[_orientation(a, b, exact_coords) == 0].tolist()),
            key=lambda point: math.dist(a, point),
        )
        boundary += edge_points[:-1]
    return boundary


def _erode_boundary(
    points: np.ndarray, min_distance: float, ratio: float
) -> tuple[list[Point], float]:
    """Remove triangles with long boundary edges (Duckham et al. 2008). Return the ring and edge length threshold.

    The threshold is infinite if the ring stays convex for any triangulation, e.g. around a full lattice.
    """
    vertices = _convex_hull_vertices(points)
    if len(vertices) < 3 or ratio >= 1:
        return vertices, math.inf
    boundary = _convex_hull_boundary(points)
    if (
        ratio > 0
        and max(math.dist(a, b) for a, b in pairwise(boundary + boundary[:1]))
        <= min_distance
    ):
        return vertices, math.inf
    apex = _triangulate(set(map(tuple, points.tolist())))
    threshold = (1 - ratio) * min_distance + ratio * max(
        math.dist(*edge) for edge in apex
    )
    next_vertex = {a: b for a, b in apex if (b, a) not in apex}
    edge_heap = sorted((-math.dist(*edge), edge) for edge in next_vertex.items())
    while edge_heap and -edge_heap[0][0] >= threshold:
        a, b = heapq.heappop(edge_heap)[1]
        if (inner := apex[a, b]) not in next_vertex:
            next_vertex[a], next_vertex[inner] = inner, b
            for edge in ((a, inner), (inner, b)):
                heapq.heappush(edge_heap, (-math.dist(*edge), edge))
    ring = [min(next_vertex)]
    while next_vertex[ring[-1]] != ring[0]:
        ring.append(next_vertex[ring[-1]])
    return ring, threshold


def _filter_boundary_candidates(points: np.ndarray, radius: float) -> np.ndarray:
    """Prune interior points without changing which circles of at least ``radius`` are empty.

    Such a circle can enter the octagon of a cell's extreme points only across an edge, and only as
    far as its arc over that edge. Points further inside can be neither on nor within the circle.
    """
    directions = [
        direction for direction in product((-1, 0, 1), repeat=2) if any(direction)
    ]
    directions.sort(key=lambda direction: math.atan2(direction[1], direction[0]))
    for cells_per_radius, offset in GRIDS:
        cells = np.floor(points * (cells_per_radius / radius) + offset)
        order = np.lexsort(cells.T)
        points = points[order]
        is_cell_start = np.append(True, np.diff(cells[order], axis=0).any(axis=1))
        starts = np.flatnonzero(is_cell_start)
        cell_ids = np.cumsum(is_cell_start) - 1
        coords, octagons = (points - points[starts][cell_ids]).astype(float), []
        for direction in directions:
            projections = coords @ direction
            extreme_indices = np.where(
                projections == np.maximum.reduceat(projections, starts)[cell_ids],
                np.arange(len(coords)),
                0,
            )
            octagons.append(
                coords[np.maximum.reduceat(extreme_indices, starts)][cell_ids].T
            )
        is_interior = np.any(
            [(vertex != octagons[0]).any(axis=0) for vertex in octagons], axis=0
        )
        for a, b in pairwise(octagons + octagons[:1]):
            edge_length = np.hypot(*(b - a))
            arc_depth = radius - np.sqrt(radius**2 - edge_length**2 / 4)
            is_interior &= _orientation(a, b, coords.T) >= edge_length * (arc_depth + 1)
        points = points[~is_interior]
    return points


def _quantize_points(points: DataFrame) -> DataFrame:
    return points.select(
        "name",
        *(F.rint(F.col(axis) / RESOLUTION).cast("bigint").alias(axis) for axis in "xy"),
    )


def _thin_points(points: DataFrame) -> DataFrame:
    """Prune the points of each ``name``, keeping at least those that can lie on an empty circle of its ``radius``."""

    def thin_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        candidates: dict[tuple[str, float], np.ndarray] = {}
        for batch in batches:
            coords = batch[["x", "y"]].to_numpy()
            for (name, radius), indices in batch.groupby(
                ["name", "radius"]
            ).indices.items():
                merged = np.vstack(
                    [coords[indices], candidates.get((name, radius), coords[:0])]
                )
                candidates[name, radius] = (
                    np.array(_convex_hull_vertices(merged))
                    if math.isinf(radius)
                    else _filter_boundary_candidates(merged, radius)
                )
        for (name, radius), coords in candidates.items():
            yield pd.DataFrame(
                {"name": name, "radius": radius, "x": coords[:, 0], "y": coords[:, 1]}
            )

    schema = "name string, radius double, x bigint, y bigint"
    local_candidates = points.select("name", "radius", "x", "y").mapInPandas(
        thin_partition, schema
    )
    return local_candidates.repartition(
        "name", F.pmod(F.hash("x", "y"), MERGE_TASKS)
    ).mapInPandas(thin_partition, schema)


def _closest_pair_distances(points: DataFrame, extents: DataFrame) -> DataFrame:
    """Compute the closest-pair distance for each ``name`` using Rabin's algorithm.

    The minimum distance among O(n) random pairs sets the grid cell size, so on average each point
    has only a few others in its neighbouring cells.
    """
    point = F.struct("x", "y")
    distance = F.expr("hypot(one.x - other.x, one.y - other.y)")
    buckets = points.join(extents, "name").groupBy(
        "name", F.pmod(F.xxhash64(point), F.ceil(F.col("n_points") / 2))
    )
    sampled_pairs = buckets.agg(
        F.min(point).alias("one"), F.max(point).alias("other")
    ).where("one != other")
    gridded = points.join(
        materialize(
            sampled_pairs.groupBy("name").agg((F.min(distance) + 1).alias("size"))
        ),
        "name",
    )

    def cell(dx: int, dy: int) -> Column:
        return F.array(
            F.floor(F.col("x") / F.col("size")) + dx,
            F.floor(F.col("y") / F.col("size")) + dy,
        )

    neighbour_cells = F.explode(
        F.array(cell(0, 0), cell(0, 1), cell(1, -1), cell(1, 0), cell(1, 1))
    )
    left_points = gridded.select("name", point.alias("one"), cell(0, 0).alias("cell"))
    candidate_pairs = left_points.join(
        gridded.select("name", point.alias("other"), neighbour_cells.alias("cell")),
        ["name", "cell"],
    )
    return (
        candidate_pairs.where("one != other")
        .groupBy("name")
        .agg(F.min(distance).alias("shortest"))
    )


def _closed_ring(vertices: list[Point]) -> list[list[float]] | None:
    return (
        (np.array(vertices + vertices[:1]) / round(1 / RESOLUTION)).tolist()
        if len(vertices) > 2
        else None
    )


def convex_hulls(points: DataFrame) -> DataFrame:
    """Return the convex hull of the ``x``, ``y`` points per ``name`` as a closed ``ring``, or null if collinear."""

    def compute_hull(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "name": pdf["name"][:1],
                "ring": [
                    _closed_ring(_convex_hull_vertices(pdf[["x", "y"]].to_numpy()))
                ],
            }
        )

    vertices = _thin_points(
        _quantize_points(points).withColumn("radius", F.lit(math.inf))
    )
    return vertices.groupBy("name").applyInPandas(
        compute_hull, "name string, ring array<array<double>>"
    )


def concave_hulls(points: DataFrame, ratio: float) -> DataFrame:
    """Return concave hulls of distinct points, in the same format as :func:`convex_hulls`.

    Each ring is simple and contains all of its points. ``ratio`` sets the boundary edge length
    threshold between the shortest (0) and longest (1) edge of the Delaunay triangulation, so 1 gives
    the convex hull. An edge of that length lies on empty circles with a radius of at least half its
    length. If the points were pruned with a larger radius, the hull is recomputed, so the result
    always matches the hull of the full point set.
    """

    def compute_hull(pdf: pd.DataFrame) -> pd.DataFrame:
        name, radius, min_distance = (
            pdf[column].iloc[0] for column in ("name", "radius", "shortest")
        )
        ring, threshold = _erode_boundary(
            _filter_boundary_candidates(pdf[["x", "y"]].to_numpy(), radius),
            min_distance,
            ratio,
        )
        next_radius = (
            None
            if threshold >= 2 * radius
            else max(min(threshold, radius) / 2, min_distance / 4)
        )
        return pd.DataFrame(
            {
                "name": [name],
                "ring": [_closed_ring(ring)],
                "radius": next_radius,
                "shortest": min_distance,
            }
        )

    points = _quantize_points(points)
    extent = F.greatest(*(F.max(axis) - F.min(axis) + 1 for axis in "xy"))
    extents = points.groupBy("name").agg(
        F.count("*").alias("n_points"), (extent * INITIAL_RADIUS).alias("radius")
    )
    extents = materialize(extents)
    pending = materialize(
        extents.join(_closest_pair_distances(points, extents), "name", "left")
    )
    completed = []
    while not completed or not pending.isEmpty():
        thinned = _thin_points(points.join(pending.select("name", "radius"), "name"))
        by_name = spread(
            thinned.join(pending.select("name", "shortest"), "name"), "name"
        ).groupBy("name")
        schema = (
            "name string, ring array<array<double>>, radius double, shortest double"
        )
        hulls = materialize(by_name.applyInPandas(compute_hull, schema))
        completed.append(hulls.where("radius is null").select("name", "ring"))
        pending = hulls.where("radius is not null")
    return union_with_schema_merge(completed)
