"""Test operators against reference computations on inputs that span chunk, block and task boundaries."""

import math
import random
from datetime import timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward_landing import box
from tests.plain import places
from tests.plain.reading import known
from tests.support import assert_same_rows, at, collect_rows
from wattlake.analytics.flow_tracing import renewable_shares
from wattlake.analytics.wind_yield import mean_outputs
from wattlake.functions.geometry import GEOMETRY_SCHEMA
from wattlake.operators import graph, hulls, reshape
from wattlake.operators.hulls import concave_hulls, convex_hulls
from wattlake.operators.keys import collect_few
from wattlake.operators.ordered import (
    Series,
    join_as_of,
    runs,
    with_neighbours,
    with_position,
)
from wattlake.operators.spatial import join_shapes
from wattlake.session import create_literal_df

STEP = timedelta(hours=6)
SERIES = Series(["name"], "ts", chunk_size=1)


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def samples(chance):
    """Return three time-ordered series spanning the Unix epoch: one with gaps, one without, one with only nulls."""
    return [
        (
            name,
            at("1969-12-20") + index * STEP,
            index if chance.random() < non_null_rate else None,
        )
        for name, row_fraction, non_null_rate in (
            ("gaps", 0.8, 0.1),
            (None, 1, 0.5),
            ("null", 0.3, 0),
        )
        for index in range(120)
        if chance.random() < row_fraction
    ]


@pytest.fixture
def frame(spark, samples):
    return create_literal_df(spark, samples, "name string, ts timestamp_ntz, value int")


def group_by_series(samples):
    return [list(rows) for _, rows in groupby(samples, lambda row: row[0])]


def test_neighbours_are_found_across_chunks(frame, samples):
    def first_non_null(rows):
        return next(iter(known(value for *_, value in rows)), None)

    expected = [
        (
            *row,
            first_non_null(reversed(rows[:index])),
            first_non_null(rows[index + 1 :]),
        )
        for rows in group_by_series(samples)
        for index, row in enumerate(rows)
    ]
    assert_same_rows(
        collect_rows(
            with_neighbours(frame, SERIES, {"earlier": "value"}, {"later": "value"})
        ),
        expected,
    )


def test_positions_are_consecutive_across_chunks(frame, samples):
    expected = [
        (*row, position, len(rows))
        for rows in group_by_series(samples)
        for position, row in enumerate(rows, 1)
    ]
    assert_same_rows(
        collect_rows(
            with_position(frame, SERIES, "no", "of").select(*frame.columns, "no", "of")
        ),
        expected,
    )


def test_runs_are_merged_across_chunks(frame, samples):
    groups = groupby(
        enumerate(samples), lambda pair: (pair[1][0], pair[1][1] - pair[0] * STEP)
    )
    islands = [[row for _, row in pairs] for _, pairs in groups]
    expected = [
        (
            *rows[0][:2],
            rows[-1][1],
            len(rows),
            max(known(row[2] for row in rows), default=None),
        )
        for rows in islands
    ]
    assert_same_rows(
        collect_rows(runs(frame, SERIES, STEP, "value").drop("least")), expected
    )


@pytest.mark.parametrize(
    ("side", "expected"),
    [("before", [None, 20, 20, 90]), ("after", [20, 20, 90, None])],
)
def test_as_of_join_matches_exact_or_nearest_time(spark, side, expected):
    days_df = create_literal_df(spark, [(1,), (2,), (2,), (5,), (10,)], "day int")
    rates_df = create_literal_df(
        spark, [(2, 20), (5, None), (9, 90)], "day int, rate int"
    )
    joined_df = join_as_of(
        days_df, rates_df, Series([], "day", chunk_size=2), "rate", side
    )
    assert [rate for _, rate in sorted(collect_rows(joined_df))] == expected


def test_explode_distributes_large_arrays_across_partitions_and_preserves_positions(
    spark,
):
    df = spark.sql("select 'file' as name, sequence(0, 20000) as items")
    exploded_df = reshape.explode_distributed(
        df, "items", "name", into=("position", "item"), skip=1
    )
    tagged_df = exploded_df.withColumn("task", F.spark_partition_id())
    n_matching, n_partitions = tagged_df.selectExpr(
        "count_if(position = item)", "count(distinct task)"
    ).first()
    assert n_matching == exploded_df.count() == 20000 and n_partitions > 3


def test_collect_few_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="More than 3 columns"):
        collect_few(spark.range(4), 3, "columns")


def test_connected_components_of_chain_and_hub_without_local_contraction(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(
        graph,
        "_contracted",
        lambda df: graph.materialize(df.filter("high != low").distinct()),
    )
    chain = chance.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(200, 260)),
        (900, None),
        (None, None),
    ]
    result_df = graph.connected_components(
        create_literal_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert dict(collect_rows(result_df)) == dict.fromkeys(chain, 0) | dict.fromkeys(
        [500, *range(200, 260)], 200
    ) | {900: 900}


@pytest.fixture
def star_passes(monkeypatch):
    """Record the input edge count of each large-star iteration."""
    large_star, edge_counts = graph._large_star, []

    def large_star_spy(edges_df):
        edge_counts.append(edges_df.count())
        return large_star(edges_df)

    monkeypatch.setattr(graph, "_large_star", large_star_spy)
    return edge_counts


def test_small_graph_skips_star_steps_with_many_shuffle_partitions(
    spark, chance, wide_shuffles, star_passes
):
    chain = chance.sample(range(300), 300)
    result_df = graph.connected_components(
        create_literal_df(spark, zip(chain, chain[1:]), "a int, b int"), "a", "b"
    )
    assert dict(collect_rows(result_df)) == dict.fromkeys(chain, 0)
    assert star_passes == []


def test_large_graph_is_contracted_in_tasks_of_bounded_size(
    spark, chance, monkeypatch, star_passes
):
    contract = graph._contract

    def contract_with_size_check(batches):
        batches = list(batches)
        if sum(map(len, batches)) > 110:
            raise ValueError("A task holds too many links.")
        return contract(batches)

    monkeypatch.setattr(graph, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(graph, "_contract", contract_with_size_check)
    chain = chance.sample(range(300), 300)
    spokes = range(400, 600)
    edges = [*zip(chain, chain[1:]), *((900, spoke) for spoke in spokes)] * 2
    result_df = graph.connected_components(
        create_literal_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert dict(collect_rows(result_df)) == dict.fromkeys(chain, 0) | dict.fromkeys(
        [900, *spokes], 400
    )
    assert star_passes


def test_renewable_shares_are_independent_of_block_size(spark):
    hours = at("2024-01-01 00:00"), at("2024-01-01 01:00")
    rows = [
        ("generation", area, source, hours[0], 900.0)
        for area, source in zip("ABC", ("Solar", "Gas", "Wind"))
    ]
    rows += [
        ("crossborder_flows", *pair, hours[0], 9.0)
        for pair in ("AB", "BC", "CA", "BA", "XA")
    ]
    rows += [("generation", "A", "Gas", hours[1], 1.0)]
    schema = "dataset string, area string, column_label string, ts timestamp_ntz, cell_value double"
    df = create_literal_df(spark, rows, schema)
    assert_same_rows(
        collect_rows(renewable_shares(df, areas_per_block=1)),
        collect_rows(renewable_shares(df)),
    )


def test_renewable_shares_are_exact_for_large_network_with_high_loop_flows(spark):
    rng = np.random.default_rng(5)
    n_areas = 2100
    hour = at("2024-01-01")
    generation = rng.uniform(1, 900, n_areas)
    is_solar = rng.random(n_areas) < 0.5
    flows = np.zeros((n_areas, n_areas))
    for offset in (1, 7):
        flows[np.arange(n_areas), np.arange(offset, n_areas + offset) % n_areas] = (
            rng.uniform(1, 500, n_areas)
        )
    for area in range(0, 40, 2):
        generation[area : area + 2], flows[area, area + 1], flows[area + 1, area] = (
            1,
            1000,
            1000,
        )
    rows = [
        ("generation", str(area), ["Gas", "Solar"][int(is_solar[area])], mw)
        for area, mw in enumerate(generation)
    ]
    rows += [
        ("crossborder_flows", str(src), str(dst), flows[src, dst])
        for src, dst in np.argwhere(flows)
    ]
    schema = "ts timestamp_ntz, dataset string, area string, column_label string, cell_value double"
    result_df = renewable_shares(
        create_literal_df(spark, [(hour, *row) for row in rows], schema)
    )
    imports = flows.sum(axis=0)
    shares = np.linalg.solve(
        np.diag(generation + imports) - flows.T, generation * is_solar
    )
    assert_same_rows(
        collect_rows(result_df.drop("ts")),
        zip(map(str, range(n_areas)), generation, imports, shares),
    )


def test_mean_outputs_are_exact_for_dense_knots_and_speeds_on_knots(spark, chance):
    def sample_speeds(count):
        return [5 + step / 1000 for step in chance.sample(range(60), count)]

    curves = [
        (n, sorted(sample_speeds(n)), [chance.uniform(0, 900) for _ in range(n)])
        for n in range(1, 9)
    ]
    winds = {"north": sample_speeds(40) * 2 + [0.0, 30.0], "calm": [1.0]}
    outputs_df = mean_outputs(
        create_literal_df(
            spark,
            [*curves, (0, [], [])],
            "turbine_id int, speeds array<double>, powers array<double>",
        ),
        create_literal_df(
            spark,
            [(name, speed) for name in winds for speed in winds[name]],
            "country string, speed double",
        ),
    )
    expected = [
        (
            country,
            turbine_id,
            len(speeds),
            np.interp(speeds, knots, powers, 0, 0).mean(),
        )
        for country, speeds in winds.items()
        for turbine_id, knots, powers in [*curves, (0, [0], [0])]
    ]
    assert_same_rows(collect_rows(outputs_df), expected, tolerance=1e-7)


@pytest.mark.parametrize("pieces_per_edge", [1, 256, 4096])
def test_spatial_join_handles_points_on_polygon_edges_and_cell_boundaries(
    spark, chance, pieces_per_edge
):
    def make_star_polygon(x, y):
        polar_coords = [
            (chance.uniform(2, 5), step * math.tau / 12) for step in range(12)
        ]
        ring = [
            [x + round(r * math.cos(a) * 2) / 2, y + round(r * math.sin(a) * 2) / 2]
            for r, a in polar_coords
        ]
        return [ring + ring[:1], box(x - 0.5, y - 0.5, x + 1, y + 0.5)]

    def densify(ring):
        """Add vertices along each edge. Halving is exact in floating point, so the boundary is unchanged."""
        segments = (
            np.linspace(a, b, pieces_per_edge, endpoint=False)
            for a, b in pairwise(ring)
        )
        return np.vstack([*segments, ring[:1]]).tolist()

    shapes = [
        (1, [make_star_polygon(0, 0)]),
        (2, [make_star_polygon(1, -1), make_star_polygon(12, 3)]),
    ]
    densified = [
        (shape_id, [list(map(densify, rings)) for rings in parts])
        for shape_id, parts in shapes
    ]
    points = [(x / 4, y / 4) for x in range(-24, 70) for y in range(-26, 34)]
    joined_df = join_shapes(
        create_literal_df(spark, points, "longitude double, latitude double"),
        create_literal_df(
            spark, [*densified, (3, None)], f"shape_id int, geometry {GEOMETRY_SCHEMA}"
        ),
    )
    expected = [
        (*p, shape_id)
        for shape_id, parts in shapes
        for p in points
        if places.classify_point(sum(parts, []), *p) == "inside"
    ]
    assert_same_rows(collect_rows(joined_df), expected)


def test_concave_hull_preserves_concavity(spark):
    u_shape = [
        ("u", x / 10, y / 10)
        for x in range(101)
        for y in range(101)
        if not (20 < x < 80 and y > 20)
    ]
    points_df = create_literal_df(
        spark, u_shape, "name string, x double, y double"
    ).repartition(5)

    def compute_area(hulls_df):
        return places.area_and_centroid(
            {"type": "Polygon", "coordinates": [hulls_df.first().ring]}
        )[0]

    assert (
        compute_area(convex_hulls(points_df))
        == compute_area(concave_hulls(points_df, 1))
        == 100
    )
    assert 52 <= compute_area(concave_hulls(points_df, 0.5)) < 62


def test_concave_hulls_match_hulls_of_unfiltered_points(spark):
    rng = np.random.default_rng(6)
    lattice = np.mgrid[:121, :121].reshape(2, -1).T
    angles = np.linspace(0, math.tau, 5000, endpoint=False)
    coast = (3 + np.sin(5 * angles) + rng.uniform(0, 0.05, 5000)) * np.array(
        [np.cos(angles), np.sin(angles)]
    )
    point_clouds = {
        "inlet": lattice[(abs(lattice[:, 0] - 60) >= 2) | (lattice[:, 1] <= 20)] / 10,
        "lattice": lattice / 10,
        "coast": coast.T,
        "towns": rng.normal(size=(6000, 2)) / 20
        + rng.uniform(0, 9, (12, 2)).repeat(500, axis=0),
    }
    rows = [
        (name, x, y)
        for name, points in point_clouds.items()
        for x, y in points.tolist()
    ]
    rings = dict(
        collect_rows(
            concave_hulls(
                create_literal_df(spark, rows, "name string, x double, y double"), 0.5
            )
        )
    )
    areas = {
        name: places.area_and_centroid(
            {"type": "Polygon", "coordinates": [rings[name]]}
        )[0]
        for name in rings
    }
    assert areas["lattice"] == 144 and areas["inlet"] == pytest.approx(140, abs=0.05)
    for name in ("coast", "towns"):
        quantized = np.rint(point_clouds[name] / hulls.RESOLUTION).astype(int)
        min_distance = min(
            np.hypot(*(quantized[index + 1 :] - point).T).min()
            for index, point in enumerate(quantized[:-1])
        )
        ring, threshold = hulls._erode_boundary(quantized, min_distance, 0.5)
        assert (
            rings[name] == hulls._closed_ring(ring)
            and len(hulls._filter_boundary_candidates(quantized, threshold / 2))
            < len(quantized) / 2
        )
