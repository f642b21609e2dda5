"""Planar geometry on nested arrays.

Geometries use the GeoJSON MultiPolygon layout: a geometry is an array of polygons, a polygon is an array
of closed rings (the exterior ring first, then its holes), and a ring is an array of ``[x, y]`` vertices.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.text import column, evaluate_once

GEOMETRY_SCHEMA = "array<array<array<array<double>>>>"
# Polygons and MultiPolygons have different nesting depths, so coordinates are first read as a string.
GEOJSON_GEOMETRY_SCHEMA = "struct<type string, coordinates string>"


def _null_if_malformed(geometry: Column) -> Column:
    def is_valid_ring(ring: Column) -> Column:
        return (F.size(ring) >= 4) & F.forall(
            ring, lambda vertex: (F.get(vertex, 0) + F.get(vertex, 1)).isNotNull()
        )

    rings = F.flatten(geometry)
    return F.when((F.size(rings) > 0) & F.forall(rings, is_valid_ring), geometry)


def geometry_of(geojson: Column) -> Column:
    """Convert a ``GEOJSON_GEOMETRY_SCHEMA`` struct to a geometry, or null if it is not a well-formed Polygon or MultiPolygon."""
    wrapped_coordinates = F.concat(F.lit("["), geojson["coordinates"], F.lit("]"))
    coordinates_json = F.when(geojson["type"] == "Polygon", wrapped_coordinates)
    parsed = F.from_json(
        coordinates_json.when(
            geojson["type"] == "MultiPolygon", geojson["coordinates"]
        ),
        GEOMETRY_SCHEMA,
    )
    return evaluate_once(parsed, _null_if_malformed)


def parse_geometry(geojson_text: str | Column) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon string into a geometry."""
    return evaluate_once(
        F.from_json(geojson_text, GEOJSON_GEOMETRY_SCHEMA), geometry_of
    )


def vertices(geometry: str | Column) -> Column:
    """Return all vertices, including each ring's closing vertex."""
    return F.flatten(F.flatten(geometry))


def map_rings(geometry: str | Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every ring of the geometry."""
    return F.transform(geometry, lambda polygon: F.transform(polygon, func))


def _ring_edges(ring: Column) -> Column:
    n_edges = F.size(ring) - 1
    return F.zip_with(
        F.slice(ring, 1, n_edges),
        F.slice(ring, 2, n_edges),
        lambda a, b: F.struct(
            a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")
        ),
    )


def edges(geometry: str | Column) -> Column:
    """Return the edges of all rings as structs of ``x1``, ``y1``, ``x2`` and ``y2``."""
    return F.flatten(F.transform(F.flatten(geometry), _ring_edges))


def _moments(area: Column, x: Column, y: Column) -> Column:
    return F.struct(area.alias("area"), x.alias("x"), y.alias("y"))


def area_and_centroid(geometry: str | Column) -> Column:
    """Return the total area and centroid, excluding holes, as a struct of ``area``, ``x`` and ``y``.

    Uses the shoelace formula with coordinates relative to the first vertex. This avoids floating-point
    precision loss for small polygons at large coordinates, such as a 10 m building at a northing of five million.
    """
    zero = _moments(F.lit(0.0), F.lit(0.0), F.lit(0.0))

    def compute_from_origin(origin: Column) -> Column:
        def add_edge(acc: Column, edge: Column) -> Column:
            x1 = edge["x1"] - origin[0]
            x2 = edge["x2"] - origin[0]
            y1 = edge["y1"] - origin[1]
            y2 = edge["y2"] - origin[1]
            area = (x1 * y2 - x2 * y1) / 2
            return _moments(
                acc["area"] + area,
                acc["x"] + area * (x1 + x2),
                acc["y"] + area * (y1 + y2),
            )

        def compute_ring_moments(ring: Column, index: Column) -> Column:
            sums = F.aggregate(_ring_edges(ring), zero, add_edge)
            return F.struct(
                sums.alias("sums"),
                F.when(index == 0, 1.0).otherwise(-1.0).alias("weight"),
            )

        def add_ring(acc: Column, ring: Column) -> Column:
            sign = F.signum(ring["sums"]["area"]) * ring["weight"]
            return _moments(
                *(acc[name] + sign * ring["sums"][name] for name in ("area", "x", "y"))
            )

        def finish(acc: Column) -> Column:
            x, y = (F.try_divide(acc[name], 3 * acc["area"]) for name in ("x", "y"))
            return _moments(acc["area"], origin[0] + x, origin[1] + y)

        ring_moments = F.flatten(
            F.transform(
                column(geometry),
                lambda polygon: F.transform(polygon, compute_ring_moments),
            )
        )
        return F.aggregate(ring_moments, zero, add_ring, finish)

    return evaluate_once(F.get(vertices(geometry), 0), compute_from_origin)


def ring_length(ring: str | Column) -> Column:
    """Return the perimeter of a closed ring."""
    return F.aggregate(
        _ring_edges(column(ring)),
        F.lit(0.0),
        lambda acc, edge: acc
        + F.hypot(edge["x2"] - edge["x1"], edge["y2"] - edge["y1"]),
    )


def polygon_wkt(ring: str | Column) -> Column:
    """Format a closed ring as a well-known text (WKT) polygon."""
    points = F.transform(
        ring, lambda vertex: F.array_join(vertex.cast("array<string>"), " ")
    )
    return F.concat(F.lit("POLYGON (("), F.array_join(points, ", "), F.lit("))"))
