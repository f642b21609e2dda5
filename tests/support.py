"""Test helpers for building landing directories and comparing rows."""

import io
import math
import zipfile
from datetime import datetime
from itertools import count
from numbers import Real
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattlake.sources.landing import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DOWNLOAD_LOGS = ("text_files", "binary_files", "grib_files", "api_responses")
_serial_counter = count(1)

at = datetime.fromisoformat


def write_landing(landing_dir, **tables):
    """Append a Parquet file to each given landing table and create any other missing tables as empty.

    Rows are tuples. Download log rows are ``(feed, source, payload)`` and are assigned increasing IDs.
    """
    for name, schema in SCHEMAS.items():
        table_dir = Path(landing_dir) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            rows = tables.get(name, [])
            if name in DOWNLOAD_LOGS:
                rows = [
                    (next(_serial_counter), feed, source, at("2024-05-01"), payload)
                    for feed, source, payload in rows
                ]
            arrow_schema = pa.schema(
                [
                    (column, ARROW_TYPES[dtype])
                    for column, dtype in map(str.split, schema.split(","))
                ]
            )
            table = pa.Table.from_pylist(
                [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
                arrow_schema,
            )
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(table, table_dir / f"{next(_serial_counter):08d}.parquet")
    return str(landing_dir)


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def collect_rows(df):
    """Collect a DataFrame's rows as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, Real):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections contain the same rows, in any order and within floating-point tolerance."""
    actual, expected = list(actual), list(expected)
    float_cols = {
        index
        for row in actual
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        exact = [
            str(value) for index, value in enumerate(row) if index not in float_cols
        ]
        return exact, [
            -math.inf if row[index] is None else float(f"{row[index]:.7g}")
            for index in sorted(float_cols)
        ]

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _is_close(
            left, right, tolerance
        ), f"got {left}, expected {right} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)
