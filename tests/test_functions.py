"""Edge case tests for column functions."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, collect_rows
from wattlake.functions import html, numbers, times
from wattlake.functions.geometry import GEOMETRY_SCHEMA, parse_geometry, vertices
from wattlake.functions.projection import utm_to_degrees
from wattlake.functions.splines import fill_cubic
from wattlake.session import create_literal_df


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = create_literal_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [
            result for (result,) in collect_rows(df.select(function(F.col("value"))))
        ]

    return evaluate


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            numbers.number,
            {"-0.5": -0.5, "007": 7},
            ["", "1e3", "NaN", "Infinity", "1d", "+1", ".5", "1,5", "1\n"],
        ),
        (numbers.whole_number, {"-12": -12}, ["1.5", "9" * 20, "1L"]),
        (
            numbers.german_number,
            {"1.200": 1200, "-1.234.567,5": -1234567.5, "1200,25": 1200.25},
            [],
        ),
        (numbers.german_number, {}, ["1.2", "1,", "k. A."]),
        (
            times.iso_time,
            {"2024-03-31 02:30:00": at("2024-03-31 02:30")},
            ["2024-03-31", "2024-01-01 24:00:00", "now"],
        ),
        (
            times.day_first_time,
            {"29.02.2024 23:59": at("2024-02-29 23:59")},
            ["29.02.2023 00:00", "2024-01-01 00:00"],
        ),
        (
            html.plain_text,
            {'<a title="a>b">&lt;10</a><!-- <b> -->': "<10", "a <5 &#x20AC;": "a <5 €"},
            [],
        ),
        (html.plain_text, {"<b>&#x110000;</b>": "&#x110000;"}, []),
    ],
)
def test_parses_valid_input_and_returns_null_for_malformed_input(
    apply, function, readable, unreadable
):
    assert apply(function, [*readable, *unreadable, None]) == [
        *readable.values(),
        *[None] * (len(unreadable) + 1),
    ]


def test_from_epoch_returns_null_when_out_of_range(apply):
    assert apply(times.from_epoch, [-1, 10**18, -(10**18)], "bigint") == [
        at("1969-12-31 23:59:59"),
        None,
        None,
    ]


def test_parse_geometry_returns_null_for_malformed_rings(apply):
    # The malformed polygons are synthetic test data.
    valid = "[[[0,0],[1,0],[0,1],[0,0]]]"
    malformed = ["[[[0,0],[1],[0,1],[0,0]]]", "[[[0,0]]]", "[[]]", "[null]", "[]"]
    polygons = [
        f'{{"type": "Polygon", "coordinates": {rings}}}'
        for rings in (valid, *malformed)
    ]
    assert [geometry is None for geometry in apply(parse_geometry, polygons)] == [
        False
    ] + [True] * len(malformed)


def test_german_range_parses_operator_and_bounds(apply):
    cases = {
        "2,5-1.000": ("-", 2.5, 1000),
        "-5 - -1": ("-", -5, -1),
        "größer 7": ("größer", 7, 7),
        "-3": ("", -3, -3),
    }
    ranges = [
        tuple(parsed.values())
        for parsed in apply(numbers.german_range, [*cases, "5 bis", "", None])
    ]
    assert ranges == [*cases.values(), *[(None, None, None)] * 3]


@pytest.mark.parametrize("seconds", [1, 900, 3600, 21600, 7 * 86400])
def test_time_buckets_are_epoch_aligned_before_and_after_1970(apply, seconds):
    width = timedelta(seconds=seconds)
    timestamps = [
        at("1969-12-31 23:59:59.5"),
        at("1970-01-01"),
        at("2024-03-31 02:44:59.999999"),
        at("2024-10-27 02:30"),
    ]
    buckets = apply(
        lambda ts: times.time_bucket(ts, width), timestamps, "timestamp_ntz"
    )
    assert buckets == [ts - (ts - at("1970-01-01")) % width for ts in timestamps]


def test_only_dst_fall_back_hour_is_ambiguous(apply):
    timestamps = [
        at(f"2023-10-29 {time}") for time in ("01:59", "02:00", "02:59", "03:00")
    ] + [at("2024-03-31 01:30")]
    is_ambiguous = apply(
        lambda ts: times.is_ambiguous_time(ts, "Europe/Berlin"),
        timestamps,
        "timestamp_ntz",
    )
    assert is_ambiguous == [False, True, True, False, False]


def test_utm_to_degrees_on_central_meridian(apply):
    meridian_arc_to_45_degrees = 4984944.3779
    ring = [[500000.0, 0.0], [500000.0, 0.9996 * meridian_arc_to_45_degrees]]
    (converted,) = apply(
        lambda geometry: vertices(utm_to_degrees(geometry, 33)),
        [[[ring]]],
        GEOMETRY_SCHEMA,
    )
    assert_same_rows(converted, [[15, 0], [15, 45]])


def test_spline_reproduces_cubic_on_nonuniform_knots(apply):
    xs = [0.0, 0.5, 1.0, 1.1, 3.0, 3.5, 4.0, 7.0, 7.25, 9.0]
    ys = [x**3 - 4 * x**2 + 2 for x in xs]
    sparse = [None if index in (0, 2, 5, 8) else y for index, y in enumerate(ys)]
    (filled,) = apply(
        lambda values: fill_cubic(F.lit(xs), values), [sparse], "array<double>"
    )
    assert filled[0] is None and filled[1:] == pytest.approx(ys[1:])
