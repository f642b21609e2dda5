"""Reference implementations of geospatial jobs. Polygon operations use exact rational arithmetic."""

import json
import math
import re
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np

from tests.plain.answers import consumption_series, non_null_curve_points
from tests.plain.archives import register_shards
from tests.plain.reading import (
    first_value_by_key,
    grouped,
    known,
    mean,
    number,
    times,
    total,
    parse_valid_documents,
)
from tests.plain.sheets import charger_register_load

VARIABLES = ("t2m", "ssr", "u10", "v10", "tp")


def polygons(geometry):
    return (
        [geometry["coordinates"]]
        if geometry["type"] == "Polygon"
        else geometry["coordinates"]
    )


def rings(geometry):
    return [ring for polygon in polygons(geometry) for ring in polygon]


def area_and_centroid(geometry):
    area = x = y = 0
    for polygon in polygons(geometry):
        for ring_index, ring in enumerate(polygon):
            vertices = [tuple(map(Fraction, vertex)) for vertex in ring]
            edge_terms = [
                (a[0] * b[1] - b[0] * a[1], a[0] + b[0], a[1] + b[1])
                for a, b in pairwise(vertices)
            ]
            sign = (1 if sum(cross for cross, _, _ in edge_terms) > 0 else -1) * (
                -1 if ring_index else 1
            )
            area += sign * sum(cross for cross, _, _ in edge_terms) / 2
            x += sign * sum(cross * x_sum for cross, x_sum, _ in edge_terms) / 6
            y += sign * sum(cross * y_sum for cross, _, y_sum in edge_terms) / 6
    return float(area), float(x / area), float(y / area)


def classify_point(shape_rings, x, y):
    """Classify a point as inside, outside or on the border of a shape by casting a ray upwards."""
    crossings = 0
    for a, b in (edge for ring in shape_rings for edge in pairwise(ring)):
        (x1, y1), (x2, y2) = sorted((a, b))
        if x1 <= x <= x2:
            x1, y1, x2, y2, px, py = map(Fraction, (x1, y1, x2, y2, x, y))
            orientation = (y1 - py) * (x2 - x1) + (y2 - y1) * (px - x1)
            if orientation == 0 and min(y1, y2) <= py <= max(y1, y2):
                return "border"
            crossings += orientation > 0 and px < x2
    return "inside" if crossings % 2 else "outside"


@cache
def _read_shapes(tables):
    shapes = sorted(tables.rows("area_shapes"), key=lambda shape: shape["shape_id"])
    for shape in shapes:
        shape["geometry"] = json.loads(shape["geojson"])
        xs, ys = zip(*(vertex for ring in rings(shape["geometry"]) for vertex in ring))
        shape["box"] = min(xs), max(xs), min(ys), max(ys)
    return shapes


def _filter_shapes(shapes, **wanted):
    return [
        shape
        for shape in shapes
        if all(shape[name] == value for name, value in wanted.items())
    ]


@cache
def _shapes_containing(tables, y, x):
    candidates = (
        s
        for s in _read_shapes(tables)
        if s["box"][0] < x < s["box"][1] and s["box"][2] < y < s["box"][3]
    )
    return [
        shape
        for shape in candidates
        if classify_point(rings(shape["geometry"]), x, y) == "inside"
    ]


def region_codes(tables, place, layer="nuts", **wanted):
    return known(
        shape["area_code"]
        for shape in _filter_shapes(
            _shapes_containing(tables, *place), layer=layer, **wanted
        )
    )


def region_centroid_load(tables):
    for shape in _filter_shapes(_read_shapes(tables), layer="nuts"):
        attributes = (
            shape[name] for name in ("shape_id", "area_code", "levl_code", "cntr_code")
        )
        yield *attributes, *area_and_centroid(shape["geometry"])


def postcode_region_map(tables):
    districts = _filter_shapes(
        _read_shapes(tables), layer="nuts", levl_code=3, cntr_code="DE"
    )
    centroids = first_value_by_key(
        (s["area_code"], area_and_centroid(s["geometry"])[1:])
        for s in districts
        if s["area_code"]
    )
    rows = tables.lines("postcode_list", delimiter=";", quotechar="'")
    for postcode, nuts in {(row["CODE"], row["NUTS3"]) for _, row in rows}:
        yield postcode, nuts, nuts and nuts[:4], nuts and nuts[:3], *centroids.get(
            nuts, (None, None)
        )


def country_column_regions(tables):
    headers = [
        header
        for path, header, _ in tables.sheets("capacity_factor")
        if path.startswith("solar/")
    ]
    rows = []
    for code in {
        name.lower()
        for header in headers
        for name in header
        if re.fullmatch("[a-z]{2}", name.lower())
    }:
        shapes = _filter_shapes(
            _read_shapes(tables), layer="nuts", levl_code=0, cntr_code=code.upper()
        )
        match = (
            (shapes[0]["area_code"], *area_and_centroid(shapes[0]["geometry"])[1:])
            if shapes
            else (None,) * 3
        )
        rows.append((match[0] is None, code, match))
    return [
        (code, position, *match)
        for position, (_, code, match) in enumerate(sorted(rows), 1)
    ]


def _read_features(tables):
    for path, collection in parse_valid_documents(tables.texts("heat_density")).items():
        yield from (
            (path, feature["properties"], feature["geometry"])
            for feature in collection["features"]
        )


def heat_density_load(tables):
    for path, building, geometry in _read_features(tables):
        area, x, y = area_and_centroid(geometry) if geometry else (None,) * 3
        heat = building["heat_kwh"]
        density = heat / area if area and heat is not None else None
        yield path, building["building_id"], building[
            "usage"
        ], heat, area, x, y, density


def _to_utm_32(longitude, latitude):
    """Project to UTM zone 32 using Snyder, Map Projections: A Working Manual, formulas 8-9 and 8-10."""
    radius, ecc_sq = 6378137.0, 0.00669438002290
    phi = math.radians(latitude)
    second_ecc_sq = ecc_sq / (1 - ecc_sq)
    t = math.tan(phi) ** 2
    c = second_ecc_sq * math.cos(phi) ** 2
    a = math.radians(longitude - 9) * math.cos(phi)
    normal_radius = radius / math.sqrt(1 - ecc_sq * math.sin(phi) ** 2)
    nodes, weights = _quadrature()
    meridian_arc = (
        radius
        * (1 - ecc_sq)
        * phi
        / 2
        * (weights @ (1 - ecc_sq * np.sin(phi / 2 * (nodes + 1)) ** 2) ** -1.5)
    )
    x_series = (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * second_ecc_sq) * a**5 / 120
    )
    y_series = a**2 / 2 + (5 - t + 9 * c + 4 * c * c) * a**4 / 24
    y_series += (61 - 58 * t + t * t + 600 * c - 330 * second_ecc_sq) * a**6 / 720
    return 500000 + 0.9996 * normal_radius * x_series, 0.9996 * (
        meridian_arc + normal_radius * math.tan(phi) * y_series
    )


@cache
def _quadrature():
    return np.polynomial.legendre.leggauss(12)


def _from_utm_32(east, north):
    longitude, latitude = 9.0, north / 111_000
    for _ in range(12):
        x, y = _to_utm_32(longitude, latitude)
        longitude += (east - x) / (111_400 * math.cos(math.radians(latitude)))
        latitude += (north - y) / 111_200
    return longitude, latitude


def building_reprojection(tables):
    for path, building, geometry in _read_features(tables):
        if geometry:
            xs, ys = zip(
                *(_from_utm_32(*vertex) for ring in rings(geometry) for vertex in ring)
            )
            yield path, building["building_id"], len(xs), min(xs), max(xs), min(
                ys
            ), max(ys)


def _weather_grid_rows(tables, *required_columns):
    """Return rows with no nulls in the required columns, deduplicated and sorted by location, then timestamp."""
    rows = {
        (
            (round(row["latitude"], 2), round(row["longitude"], 2)),
            row["valid_time"],
        ): row
        for row in tables.rows("weather_grid")
        if all(row[name] is not None for name in required_columns)
    }
    return [(place, ts, rows[place, ts]) for place, ts in sorted(rows)]


def weather_region_means(tables):
    previous_ssr, region_values = {}, []
    for place, ts, row in _weather_grid_rows(tables, *VARIABLES):
        radiation = (
            max(row["ssr"] - previous_ssr.get(place, row["ssr"]), 0) if ts.hour else 0
        )
        previous_ssr[place] = row["ssr"]
        values = (
            *place,
            row["t2m"],
            radiation,
            row["u10"],
            row["v10"],
            math.hypot(row["u10"], row["v10"]),
            row["tp"],
        )
        region_values += [
            ((ts, region), values) for region in set(region_codes(tables, place))
        ]
    return [
        (*key, len(rows), *map(mean, zip(*rows)))
        for key, rows in grouped(region_values).items()
    ]


def weather_first_region_means(tables):
    groups = grouped(
        ((ts, region, region[:2]), [row[name] for name in VARIABLES])
        for place, ts, row in _weather_grid_rows(tables)
        for region in region_codes(tables, place)[:1]
    )
    return [(*key, *map(mean, zip(*rows))) for key, rows in groups.items()]


def grid_postcode_map(tables):
    for place in {place for place, _, _ in _weather_grid_rows(tables)}:
        layers = {shape["layer"] for shape in _shapes_containing(tables, *place)}
        sea_codes = [
            code
            for sea, code in (("baltic", "100001"), ("nordic", "100000"))
            if sea in layers
        ]
        postcode = [*sea_codes, *region_codes(tables, place, "postcode"), "0"][0]
        yield *place, postcode, postcode[:3]


def gas_entry_rate_and_temperature(tables):
    def floor_to_window(ts):
        return ts.replace(hour=ts.hour // 6 * 6, minute=0, second=0, microsecond=0)

    readings = tables.latest(
        "gas_flows",
        "indicator_name operatorkey pointkey directionkey periodfrom",
        "lastupdate",
    )
    flows = grouped(
        (floor_to_window(row["periodfrom"]), row["flow_value"] / 6)
        for row in readings
        if (row["indicator_name"], row["directionkey"], row["operatorkey"][:2])
        == ("Physical Flow", "entry", "DE")
        and row["flow_value"] is not None
    )
    complete_rows = _weather_grid_rows(tables, *VARIABLES)
    german_temps = (
        (ts, row["t2m"])
        for place, ts, row in complete_rows
        if "DE" in region_codes(tables, place)
    )
    temperatures = grouped(
        (floor_to_window(ts), mean(values) - 273.15)
        for ts, values in grouped(german_temps).items()
    )
    return [
        (start, total(flows[start]), mean(temperatures[start]))
        for start in {*flows, *temperatures}
    ]


def country_wind_yield(tables):
    speeds_by_country = grouped(
        (country, math.sqrt(row["u10"] ** 2 + row["v10"] ** 2))
        for place, _, row in _weather_grid_rows(tables, "u10", "v10")
        for country in set(region_codes(tables, place, levl_code=0))
    )
    for turbine, document in tables.documents("turbine_curve").items():
        points = non_null_curve_points(document) or {0: 0}
        for country, speeds in speeds_by_country.items():
            yield country, turbine, len(speeds), np.interp(
                speeds, list(points), list(points.values()), 0, 0
            ).mean()


def register_capacity_by_region(tables):
    units = grouped(
        (
            (
                table,
                record["EinheitMastrNummer"],
                number(record.get("Breitengrad")),
                number(record.get("Laengengrad")),
            ),
            number(record.get("Bruttoleistung")),
        )
        for _, table, shard in register_shards(tables)
        for record in shard
        if table in ("EinheitenSolar", "EinheitenWind")
        and record.get("EinheitMastrNummer")
        and not record.get("DatumEndgueltigeStilllegung")
    )
    region_capacities = []
    for (table, _, *place), capacities in units.items():
        if None not in place:
            districts = _filter_shapes(
                _shapes_containing(tables, *place), layer="nuts", levl_code=3
            )
            code = districts and districts[0]["area_code"]
            region_capacities.append(
                ((code or "x", table), max(known(capacities), default=None))
            )
    return [
        (*key, len(values), total(values))
        for key, values in grouped(region_capacities).items()
    ]


def covered_points(tables):
    """Return the distinct points of each dataset, omitting datasets with no points."""
    plants = {
        (number(row["lon"]), number(row["lat"]))
        for _, row in tables.lines("plant_list")
    }
    region_rings = [
        ring
        for shape in _filter_shapes(_read_shapes(tables), layer="nuts")
        for ring in rings(shape["geometry"])
    ]
    points_by_dataset = {
        "weather": {place[::-1] for place, _, _ in _weather_grid_rows(tables)},
        "plants": {point for point in plants if None not in point},
        "regions": {tuple(vertex) for ring in region_rings for vertex in ring},
    }
    return {name: points for name, points in points_by_dataset.items() if points}


def chargers_by_region(tables):
    devices = grouped(
        ((row[1], *row[8:]), row[3:6]) for row in charger_register_load(tables)
    )
    region_chargers = []
    for (charger_id, *place), records in devices.items():
        if None not in (charger_id, *place):
            point_counts, power_ratings, dates = map(known, zip(*records))
            districts = _filter_shapes(
                _shapes_containing(tables, *place), layer="nuts", levl_code=3
            )
            key = districts and districts[0]["area_code"] or "x", (
                min(dates).year if dates else None
            )
            region_chargers.append(
                (
                    key,
                    (max(point_counts, default=None), max(power_ratings, default=None)),
                )
            )
    return [
        (*key, len(chargers), *map(total, zip(*chargers)))
        for key, chargers in grouped(region_chargers).items()
    ]


def heat_demand_tiles(tables):
    buildings = {
        (building_id, heat, area, x, y)
        for _, building_id, _, heat, area, x, y, _ in heat_density_load(tables)
        if area
    }
    tiles = grouped(
        ((size, int(round(x, 3) // size) * size, int(round(y, 3) // size) * size), heat)
        for _, heat, _, x, y in buildings
        for size in (100, 1000, 10_000)
    )
    for tile, demands in tiles.items():
        yield *tile, len(demands), total(demands), times(
            total(demands), 10 / tile[0] ** 2
        )


def region_degree_days(tables):
    hourly_readings = {
        (
            (round(row["latitude"], 2), round(row["longitude"], 2)),
            row["valid_time"],
            row["t2m"],
        )
        for row in tables.rows("weather_grid")
        if row["t2m"] is not None
    }
    daily_readings = grouped(
        ((place, ts.date()), kelvin) for place, ts, kelvin in hourly_readings
    )
    means_by_region_day = grouped(
        ((code, date), round(mean(kelvins) - 273.15, 10))
        for (place, date), kelvins in daily_readings.items()
        for code in set(region_codes(tables, place))
    )
    for key, means in means_by_region_day.items():
        heating_degree_days = mean(
            18 - celsius if celsius <= 15 else 0 for celsius in means
        )
        cooling_degree_days = mean(
            celsius - 21 if celsius >= 24 else 0 for celsius in means
        )
        yield *key, len(means), mean(means), heating_degree_days, cooling_degree_days


def building_master_load(tables):
    readings_by_building = grouped(
        (building, (medium, ts, value))
        for (building, medium, ts), value in consumption_series(tables)
    )
    for row in (row for row in tables.rows("master_data") if row["kind"] == "building"):
        place, readings = (row["lat"], row["lon"]), readings_by_building.get(
            row["code"], []
        )
        districts = (
            []
            if None in place
            else _filter_shapes(
                _shapes_containing(tables, *place), layer="nuts", levl_code=3
            )
        )
        attributes = [
            row[name]
            for name in (
                "code",
                "building_id",
                "lat",
                "lon",
                "beschreibung",
                "strasse",
                "plz",
                "stadt",
            )
        ]
        totals = [
            total(value for kind, _, value in readings if kind == medium)
            for medium in ("strom", "wasser", "waerme")
        ]
        yield *attributes, districts and districts[0]["area_code"] or "x", len(
            {ts for _, ts, _ in readings}
        ), *totals


def outlined_datasets(tables):
    """Yield the matched region codes and distinct points of each dataset with a spatial extent in the registry."""
    headers = [
        name
        for _, header, _ in tables.sheets("capacity_factor")
        for name in known(header)
    ]
    codes_by_dataset = {
        "national_capacity": {
            row.get("country") for _, row in tables.lines("national_capacity")
        }
        - {None},
        "capacity_factor": {name.upper().split("_")[0] for name in headers},
    }
    units = [record for _, _, shard in register_shards(tables) for record in shard]
    coverage = {
        "unit_register": (
            (),
            {
                (number(unit.get("Laengengrad")), number(unit.get("Breitengrad")))
                for unit in units
            },
        ),
        "buildings": (
            (),
            {(row["lon"], row["lat"]) for row in tables.rows("master_data")},
        ),
    }
    for name, codes in codes_by_dataset.items():
        shapes = [
            shape
            for shape in _filter_shapes(_read_shapes(tables), layer="nuts")
            if shape["area_code"] in codes
        ]
        vertices = {
            tuple(vertex)
            for shape in shapes
            for ring in rings(shape["geometry"])
            for vertex in ring
        }
        coverage[name] = {shape["area_code"] for shape in shapes}, vertices
    for name, (matched_codes, points) in coverage.items():
        if valid_points := {point for point in points if None not in point}:
            yield name, matched_codes, valid_points
