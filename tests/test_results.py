"""Validate every built-in job against its DuckDB query, its Python reference implementation or its invariants."""

import inspect
import json
import math
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import cache
from itertools import combinations, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pytest

import wattlake
from tests.plain import answers, archives, grib, places, series, sheets
from tests.plain.reading import Tables, first_value_by_key, grouped, mean, number
from tests.support import assert_same_rows, at, collect_rows, write_landing
from wattlake.jobs import PACKAGES, discover_jobs
from wattlake.sources.landing import SCHEMAS

JOBS = discover_jobs()
PACKAGE_DIR = Path(wattlake.__file__).parent
SQL_FILES = {
    path.stem: path
    for package in PACKAGES
    for path in sorted(PACKAGE_DIR.glob(f"{package}/*.sql"))
}
EXPECTED_COLUMNS = json.loads(
    Path(__file__).with_name("result_columns.json").read_text()
)
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (answers, archives, grib, places, series, sheets)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if name in JOBS
}
# These jobs need looser tolerances because their reference implementations use a different numerical method.
TOLERANCES = {
    "turbine_curve_load": 1e-6,
    "building_heat_signature": 1e-6,
    "building_reprojection": 1e-8,
}

get_cached_tables = cache(Tables)


@pytest.fixture(scope="module", params=["awkward", "empty", "sample"])
def folder(request, landing_dirs):
    return landing_dirs[request.param]


@pytest.fixture(scope="module")
def tables(folder):
    return get_cached_tables(folder)


@pytest.fixture(scope="module")
def result(request, spark, folder):
    """Yield a function returning a job's rows by name. Jobs named in the selected tests are prefetched in parallel."""

    def run_and_check_schema(name):
        df = JOBS[name](spark, folder)
        assert ", ".join(map(" ".join, df.dtypes)) == EXPECTED_COLUMNS[name]
        return collect_rows(df)

    with ThreadPoolExecutor(4) as pool:
        submit_job = cache(lambda name: pool.submit(run_and_check_schema, name))
        for test in request.session.items:
            for name in EXPECTED_COLUMNS:
                if test.module is request.module and name in test.name:
                    submit_job(name)
        yield lambda name: submit_job(name).result()
        pool.shutdown(cancel_futures=True)


def test_every_job_is_covered():
    dedicated_tests = {name.removeprefix("test_") for name in globals()}
    assert set(JOBS) <= {*SQL_FILES, *REFERENCE_IMPLEMENTATIONS, *dedicated_tests}
    assert set(SQL_FILES) <= set(JOBS)


@pytest.mark.parametrize("name", SQL_FILES)
def test_job_matches_reference_sql(name, result, folder):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        assert_same_rows(
            result(name), connection.sql(SQL_FILES[name].read_text()).fetchall()
        )


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(name, result, tables):
    assert_same_rows(
        result(name),
        REFERENCE_IMPLEMENTATIONS[name](tables),
        TOLERANCES.get(name, 1e-9),
    )


def meter_values(tables):
    """Return (household, tariff, time, kWh) for readings with a non-null timestamp and value."""
    rows = (
        (
            row["lclid"],
            row["stdortou"],
            row["read_at"],
            number((row["kwh_hh"] or "").strip(" ")),
        )
        for row in tables.rows("meter_readings")
    )
    return [row for row in rows if None not in row[2:]]


def test_bid_delivered_days_wide(spark, folder, result):
    (row,) = JOBS["bid_delivered_days_wide"](spark, folder).collect()
    assert row.asDict() == {
        json.dumps(days): count for days, count in result("bid_delivered_days")
    }


def test_dataset_statistics_refresh(result, tables):
    datasets = {
        "gas": ["gas_flows"],
        "households": ["meter_readings"],
        "weather": ["weather_grid", "area_shapes"],
        "power": ["power_series", "auctions", "auction_bids"],
        "public": ["registry_updates", "market_rates"],
    }
    rows = result("dataset_statistics_refresh")
    expected = [
        (name, len(sources), sum(len(tables.rows(t)) for t in sources))
        for name, sources in datasets.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(size > 0 and str(date) == "2024-05-01" for *_, size, date in rows)


def test_active_meter_counts(result, tables):
    households_by_period = grouped(
        (period, household)
        for household, _, time, _ in meter_values(tables)
        for period in (f"{time:%Y-%m-%d}", f"{time:%Y-%m}", "OVERALL")
    )
    rows = result("active_meter_counts")
    assert_same_rows(
        [row[:2] for row in rows],
        [(period, len(ids)) for period, ids in households_by_period.items()],
    )
    for period, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(households_by_period[period])), rel=0.05, abs=2
        )


def test_meter_load_quantiles(result, tables):
    groups = grouped(
        ((tariff, time.hour * 2 + time.minute // 30), kwh)
        for _, tariff, time, kwh in meter_values(tables)
        if tariff is not None
    )
    rows = result("meter_load_quantiles")
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for tariff, slot, size, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(sorted(groups[tariff, slot]), 1)
                if value == quantile
            ]
            assert (
                min(abs(rank - probability * size) for rank in ranks)
                <= 0.005 * size + 1
            )


def best_kmeans_inertia(points, k):
    """Return the lowest inertia (sum of squared distances) across 300 k-means restarts."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(300):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(15):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        inertias.append(squared_distances.min(axis=1).sum())
    return min(inertias)


def test_household_profile_clusters(result, tables):
    profiles, counts = {}, {}
    for household, readings in grouped(
        (row[0], (row[2].hour, row[3])) for row in meter_values(tables)
    ).items():
        means = np.array(
            [mean(values) for _, values in sorted(grouped(readings).items())]
        )
        if len(means) == 24 and means.sum() > 0:
            profiles[household], counts[household] = means / means.sum(), len(readings)
    rows = result("household_profile_clusters")
    assert_same_rows([row[:2] for row in rows], counts.items())
    members = grouped(
        (cluster, profiles[household]) for household, _, cluster, _ in rows
    )
    assert set(members) <= {0, 1, 2, 3}
    for household, _, cluster, distance in rows:
        assert distance == pytest.approx(
            math.dist(profiles[household], np.mean(members[cluster], axis=0)), abs=1e-12
        )
    best_inertia = (
        best_kmeans_inertia(np.array(list(profiles.values())), 4)
        if len(profiles) > 4
        else 0
    )
    assert sum(distance**2 for *_, distance in rows) <= 1.05 * best_inertia + 1e-20


def test_household_load_forecast(result, tables):
    kwh_by_key = grouped(
        ((household, time), kwh) for household, _, time, kwh in meter_values(tables)
    )
    readings = [(*key, max(values)) for key, values in kwh_by_key.items()]
    training = grouped(
        (household, kwh) for household, time, kwh in readings if time < at("2013-01-01")
    )
    baselines = {
        household: mean(values)
        for household, values in training.items()
        if len(values) >= 48
    }
    holdout = [
        (*row, baselines[row[0]])
        for row in readings
        if row[0] in baselines and row[1] >= at("2013-01-01")
    ]
    rows = result("household_load_forecast")
    assert_same_rows([row[:4] for row in rows], holdout)
    assert all(0 <= row[4] < math.inf for row in rows)
    if len(rows) >= 500:
        actual, baseline, forecast = np.array([row[2:] for row in rows]).T
        assert np.linalg.norm(forecast - actual) <= 0.8 * np.linalg.norm(
            baseline - actual
        )


def test_forecast_has_no_target_leakage(spark, tmp_path):
    def run_forecast(holdout_kwh):
        values = {
            step: 1 + step % 7 if step < 0 else holdout_kwh for step in range(-500, 100)
        }
        rows = [
            ("H", "Std", at("2013-01-01") + step * timedelta(minutes=30), str(kwh))
            for step, kwh in values.items()
        ]
        folder = write_landing(tmp_path / str(holdout_kwh), meter_readings=rows)
        return [
            (*row[:2], *row[3:])
            for row in collect_rows(JOBS["household_load_forecast"](spark, folder))
        ]

    assert len(low_load_forecast := run_forecast(1)) == 100
    assert_same_rows(run_forecast(99), low_load_forecast)


def test_appliance_state_detection(result, tables):
    readings = (
        row[:4] for row in sheets.appliance_load_ingest(tables) if None not in row[:4]
    )
    samples = sorted(
        first_value_by_key(
            ((house, time), main > 0) for house, time, _, main in readings
        ).items()
    )
    houses = grouped((house, (house, time, is_on)) for (house, time), is_on in samples)
    rows = result("appliance_state_detection")
    assert_same_rows(
        [row[:3] for row in rows],
        [row for log in houses.values() for row in log[len(log) * 7 // 10 :]],
    )
    assert all(isinstance(row[3], bool) for row in rows)
    if len(rows) >= 500:
        assert mean(actual == predicted for *_, actual, predicted in rows) >= 0.75


def validate_ring(wkt, area, points):
    ring = [
        tuple(map(float, pair.split()))
        for pair in re.fullmatch(r"POLYGON \(\((.*)\)\)", wkt)[1].split(",")
    ]
    assert (
        ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 and set(ring) <= points
    )
    assert area == pytest.approx(
        places.area_and_centroid({"type": "Polygon", "coordinates": [ring]})[0]
    )
    return ring


def validate_outlines(rows, tables):
    """Validate point counts, areas and perimeters, and yield (coordinates, ring) for each dataset with a polygon."""
    points = places.covered_points(tables)
    assert_same_rows(
        [row[:2] for row in rows],
        [(name, len(point_set)) for name, point_set in points.items()],
    )
    for name, _, area, perimeter, wkt in rows:
        coords = np.array(list(points[name]))
        if np.linalg.matrix_rank(coords - coords[0], tol=1e-9) < 2:
            assert (area, perimeter, wkt) == (0, 0, None)
            continue
        ring = validate_ring(wkt, area, points[name])
        assert perimeter == pytest.approx(
            sum(math.dist(a, b) for a, b in pairwise(ring))
        )
        yield coords, ring


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def test_coverage_convex_hull(result, tables):
    for coords, ring in validate_outlines(result("coverage_convex_hull"), tables):
        assert all(turn(a, b, coords.T).min() > -1e-9 for a, b in pairwise(ring))


def assert_simple_enclosing_ring(ring, coords):
    inside = np.zeros(len(coords), bool)
    on_boundary = np.zeros(len(coords), bool)
    for a, b in pairwise(ring):
        orientation = turn(a, b, coords.T)
        inside ^= ((a[1] > coords[:, 1]) != (b[1] > coords[:, 1])) & (
            (orientation > 0) == (b[1] > a[1])
        )
        on_boundary |= (abs(orientation) < 1e-9) & (
            ((coords - a) * (coords - b)).sum(axis=1) <= 0
        )
    assert (inside | on_boundary).all()
    for (a, b), (c, d) in combinations(pairwise(ring), 2):
        assert (
            turn(a, b, c) * turn(a, b, d) > -1e-18
            or turn(c, d, a) * turn(c, d, b) > -1e-18
        )


def test_coverage_concave_hull(result, tables):
    convex_areas = {row[0]: row[2] for row in result("coverage_convex_hull")}
    rows = result("coverage_concave_hull")
    assert all(area <= convex_areas[name] + 1e-9 for name, _, area, *_ in rows)
    for coords, ring in validate_outlines(rows, tables):
        assert_simple_enclosing_ring(ring, coords)


def test_registry_outline_refresh(result, tables):
    outlines = {name: fields for name, *fields in result("registry_outline_refresh")}
    for name, codes, points in places.outlined_datasets(tables):
        n_codes, n_points, area, wkt = outlines.pop(name)
        assert (n_codes, n_points) == (len(codes), len(points))
        coords = np.array(list(points))
        if np.linalg.matrix_rank(coords - coords[0], tol=1e-9) < 2:
            assert (area, wkt) == (0, None)
        else:
            assert_simple_enclosing_ring(validate_ring(wkt, area, points), coords)
    assert not outlines
