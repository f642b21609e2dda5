"""Convert UTM coordinates to longitude and latitude using the Krueger series (Karney 2011, J. Geodesy 85(8))."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.geometry import map_rings

# GRS80 ellipsoid parameters and constants for the northern UTM zones.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101
SCALE = 0.9996
FALSE_EASTING = 500000.0

# Series expansions in the third flattening. Four terms keep the error well below a millimetre.
N = FLATTENING / (2 - FLATTENING)
RADIUS = SCALE * SEMI_MAJOR_AXIS / (1 + N) * (1 + N**2 / 4 + N**4 / 64)
TO_SPHERE_COEFFICIENTS = (
    N / 2 - 2 * N**2 / 3 + 37 * N**3 / 96 - N**4 / 360,
    N**2 / 48 + N**3 / 15 - 437 * N**4 / 1440,
    17 * N**3 / 480 - 37 * N**4 / 840,
    4397 * N**4 / 161280,
)
TO_LATITUDE_COEFFICIENTS = (
    2 * N - 2 * N**2 / 3 - 2 * N**3 + 116 * N**4 / 45,
    7 * N**2 / 3 - 8 * N**3 / 5 - 227 * N**4 / 45,
    56 * N**3 / 15 - 136 * N**4 / 35,
    4279 * N**4 / 630,
)


def _to_conformal_sphere(vertex: Column) -> Column:
    east = (vertex[0] - FALSE_EASTING) / RADIUS
    north = vertex[1] / RADIUS
    terms = [
        (coeff, 2 * order * north, 2 * order * east)
        for order, coeff in enumerate(TO_SPHERE_COEFFICIENTS, 1)
    ]
    return F.array(
        east
        - sum(
            coeff * F.cos(north_angle) * F.sinh(east_angle)
            for coeff, north_angle, east_angle in terms
        ),
        north
        - sum(
            coeff * F.sin(north_angle) * F.cosh(east_angle)
            for coeff, north_angle, east_angle in terms
        ),
    )


def _to_spherical_angles(vertex: Column) -> Column:
    east, north = vertex[0], vertex[1]
    return F.array(
        F.atan2(F.sinh(east), F.cos(north)), F.asin(F.sin(north) / F.cosh(east))
    )


def utm_to_degrees(geometry: str | Column, zone: int) -> Column:
    """Convert each vertex of a geometry from metres in a northern UTM zone to longitude and latitude.

    Zone 32 is EPSG:25832. No datum shift is applied.
    """
    central_meridian = 6 * zone - 183

    def to_lon_lat(vertex: Column) -> Column:
        conformal_lat = vertex[1]
        correction = sum(
            coeff * F.sin(2 * order * conformal_lat)
            for order, coeff in enumerate(TO_LATITUDE_COEFFICIENTS, 1)
        )
        return F.array(
            central_meridian + F.degrees(vertex[0]),
            F.degrees(conformal_lat + correction),
        )

    return map_rings(
        geometry,
        lambda ring: F.transform(
            F.transform(F.transform(ring, _to_conformal_sphere), _to_spherical_angles),
            to_lon_lat,
        ),
    )
