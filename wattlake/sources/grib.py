"""Reader for GRIB weather files, uncompressed or compressed with zip, bzip2 or gzip.

Supports the subset used by the reanalyses: edition 1 (WMO FM 92) with simple packing and an optional
bitmap, on a regular or rotated latitude/longitude grid. Python tasks only split files into messages
and unpack their bit strings. Timestamps, coordinates and physical values are computed with Spark
expressions. Octets are numbered from 1, as in the WMO manual.
"""

import bz2
import gzip
import io
import zipfile
from collections.abc import Iterator
from datetime import timedelta
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import lookup
from wattlake.functions.times import add_intervals
from wattlake.session import register_module_by_value, spread
from wattlake.sources.archives import (
    CORRUPTION_ERRORS,
    reject_corrupt_sources,
    expand_rows,
    list_archive_files,
)

register_module_by_value(__name__)

# Variable names keyed by parameter table, parameter, level type and level. Unmapped variables use that key as their name.
VARIABLES = {
    "128.165.1.0": "u10",
    "128.166.1.0": "v10",
    "128.167.1.0": "t2m",
    "128.176.1.0": "ssr",
    "128.228.1.0": "tp",
    "2.11.105.2": "temp_air",
    "2.33.105.10": "wind_zonal",
    "2.34.105.10": "wind_meridional",
    "2.71.1.0": "cloud_cover",
    "2.111.1.0": "ghi",
    "201.22.1.0": "dni",
    "201.23.1.0": "dhi",
    "201.102.1.0": "rain_gsp",
    "201.113.1.0": "rain_con",
}
# If a zip archive contains this member, the other members are only documentation.
DATA_MEMBER = "data.grib"
MISSING = -1
MINUTES_PER_TIME_UNIT = {0: 1, 1: 60, 2: 1440, 13: 15}
REGULAR_GRID, ROTATED_GRID = 0, 10
UNPACKED_SCHEMA = "line_no int, product binary, grid binary, data binary, packed array<bigint>, rejected string"


def _open_streams(payload: bytes) -> Iterator[BinaryIO]:
    if payload.startswith(b"PK"):
        archive = zipfile.ZipFile(io.BytesIO(payload))
        yield from map(
            archive.open,
            (
                [DATA_MEMBER]
                if DATA_MEMBER in archive.namelist()
                else list_archive_files(archive)
            ),
        )
    else:
        decompress = {b"BZ": bz2.open, b"\x1f\x8b": gzip.open}.get(
            payload[:2], lambda stream: stream
        )
        yield decompress(io.BytesIO(payload))


def _iter_messages(payload: bytes) -> Iterator[bytes]:
    for stream in _open_streams(payload):
        magic = stream.read(4)
        while len(magic) == 4:
            if magic != b"GRIB":
                magic = magic[1:] + stream.read(1)
                continue
            length = int.from_bytes(stream.read(3))
            edition = stream.read(1)
            body = stream.read(max(length - 8, 0))
            if edition != b"\x01" or not body.endswith(b"7777"):
                raise ValueError("not a whole message of edition 1")
            yield body.removesuffix(b"7777")
            magic = stream.read(4)


def _split_file(payload: bytes, **origin) -> Iterator[dict]:
    message_number = 0
    try:
        for message_number, message in enumerate(_iter_messages(payload), 1):
            yield origin | {"line_no": message_number, "message": message}
    except CORRUPTION_ERRORS:
        message_number = 0
    if not message_number:
        yield origin | {"rejected": "unreadable file"}


def _unpack_bits(octets: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(octets, np.uint8))[:count]


def _decode_message(message: bytes) -> dict:
    """Return a message's section headers and the ``packed`` integer for each grid point (``MISSING`` if absent)."""
    sections = []
    while message:
        length = max(int.from_bytes(message[:3]), 4)
        sections.append(message[:length])
        message = message[length:]
    product, grid, *bitmap, data = sections
    n_points = int.from_bytes(grid[6:8]) * int.from_bytes(grid[8:10])
    bit_width = data[10]
    if (
        grid[5] not in (REGULAR_GRID, ROTATED_GRID)
        or data[3] & 0xD0
        or b"\xff\xff" in (grid[6:8], grid[8:10])
    ):
        raise ValueError("unsupported grid or packing")
    indexes = (
        np.flatnonzero(_unpack_bits(bitmap[0][6:], n_points).view(bool))
        if bitmap
        else np.arange(n_points)
    )
    packed = np.full(n_points, MISSING)
    bit_weights = 1 << np.arange(bit_width)[::-1]
    packed[indexes] = (
        _unpack_bits(data[11:], len(indexes) * bit_width).reshape(
            len(indexes), bit_width
        )
        @ bit_weights
    )
    return {"product": product, "grid": grid, "data": data[:11], "packed": packed}


def _decode_message_rows(message: bytes | None, **origin) -> Iterator[dict]:
    try:
        decoded = {} if message is None else _decode_message(message)
    except (ValueError, IndexError):
        decoded = {"rejected": "unreadable message"}
    yield origin | decoded


def _read_unsigned(section: str, octet: int, length: int = 1) -> Column:
    return F.expr(
        f"try_cast(conv(hex(substring({section}, {octet}, {length})), 16, 10) as int)"
    )


def _read_signed(section: str, octet: int, length: int) -> Column:
    """Read a sign-magnitude integer, where the most significant bit is the sign."""
    value = _read_unsigned(section, octet, length)
    sign_bit = 1 << (8 * length - 1)
    return F.when(value >= sign_bit, sign_bit - value).otherwise(value)


def _read_degrees(octet: int) -> Column:
    return _read_signed("grid", octet, 3) / 1000


def _valid_time() -> Column:
    """Return the reference time plus the forecast step, or the end of the period for time-range values."""
    year = (_read_unsigned("product", 25) - 1) * 100 + _read_unsigned("product", 13)
    reference_time = F.try_make_timestamp_ntz(
        year, *(_read_unsigned("product", octet) for octet in range(14, 18)), F.lit(0)
    )
    time_range_indicator = _read_unsigned("product", 21)
    steps = (
        F.when(time_range_indicator == 10, _read_unsigned("product", 19, 2))
        .when(time_range_indicator.between(2, 5), _read_unsigned("product", 20))
        .otherwise(_read_unsigned("product", 19))
    )
    return add_intervals(
        reference_time,
        steps * lookup(_read_unsigned("product", 18), MINUTES_PER_TIME_UNIT),
        timedelta(minutes=1),
    )


def _grid_layout() -> dict[str, Column]:
    scanning_mode = _read_unsigned("grid", 28)
    is_rotated = _read_unsigned("grid", 6) == ROTATED_GRID
    lon_direction = 1 - 2 * F.getbit(scanning_mode, F.lit(7))
    return {
        "n_columns": _read_unsigned("grid", 7, 2),
        "n_rows": _read_unsigned("grid", 9, 2),
        "by_column": F.getbit(scanning_mode, F.lit(5)) == 1,
        "first_north": _read_degrees(11),
        "first_east": _read_degrees(14),
        "north_span": _read_degrees(18) - _read_degrees(11),
        "east_span": lon_direction
        * F.pmod(lon_direction * (_read_degrees(21) - _read_degrees(14)), 360),
        "tilt": F.when(is_rotated, F.radians(90 + _read_degrees(33))),
        "pole_east": F.when(is_rotated, _read_degrees(36)),
    }


def _scaling_columns() -> dict[str, Column]:
    """Return the columns needed to convert packed integers to physical values.

    Each value is ``least`` (the reference value, an IBM float) plus the packed integer times ``unit``,
    scaled by a power of ten.
    """
    sign_and_exponent = _read_unsigned("data", 7)
    decimal_scale = _read_signed("product", 27, 2)
    return {
        "least": (1 - 2 * F.getbit(sign_and_exponent, F.lit(7)))
        * _read_unsigned("data", 8, 3)
        * F.pow(16.0, sign_and_exponent % 128 - 70),
        "unit": F.pow(2.0, _read_signed("data", 5, 2)),
        # Use a separate factor and divisor because negative powers of ten are inexact in floating point.
        "factor": F.pow(10.0, F.greatest(-decimal_scale, F.lit(0))),
        "divisor": F.pow(10.0, F.greatest(decimal_scale, F.lit(0))),
    }


def read_fields(files: DataFrame) -> DataFrame:
    """Return one row per message (``line_no``) with its valid time, variable, grid definition and packed values.

    All input columns except ``payload`` are preserved. An unreadable file or message produces a
    single row with the reason in ``rejected``.
    """
    passthrough_ddl = files.drop("payload").schema.toNullable().toDDL()
    messages = expand_rows(
        files,
        _split_file,
        f"{passthrough_ddl}, line_no int, message binary, rejected string",
    )
    repartitioned = spread(reject_corrupt_sources(messages), "source", "line_no")
    unpacked = expand_rows(
        repartitioned, _decode_message_rows, f"{passthrough_ddl}, {UNPACKED_SCHEMA}"
    )
    variable_key = F.concat_ws(
        ".",
        *(_read_unsigned("product", octet) for octet in (4, 9, 10)),
        _read_unsigned("product", 11, 2),
    )
    product_columns = {
        "valid_time": _valid_time(),
        "variable": F.coalesce(lookup(variable_key, VARIABLES), variable_key),
    }
    fields = unpacked.withColumns(
        product_columns | _grid_layout() | _scaling_columns()
    ).drop("product", "grid", "data")
    return fields.withColumn(
        "rejected",
        F.coalesce("rejected", F.when(F.isnull("valid_time"), "unreadable time")),
    )


def _unrotate_coordinates(points: DataFrame) -> DataFrame:
    """Convert ``north`` and ``east`` to latitude and longitude, inverting the pole rotation for rotated grids."""
    grid_lat = F.radians("north")
    grid_lon = F.radians("east")
    tilt = F.col("tilt")
    x = F.cos(grid_lat) * F.cos(grid_lon)
    y = F.cos(grid_lat) * F.sin(grid_lon)
    z = F.sin(grid_lat)
    unrotated_lat = F.degrees(F.asin(F.sin(tilt) * x + F.cos(tilt) * z))
    unrotated_lon = F.degrees(F.atan2(y, F.cos(tilt) * x - F.sin(tilt) * z)) + F.col(
        "pole_east"
    )
    coordinates = {
        "latitude": F.when(tilt.isNull(), F.col("north")).otherwise(unrotated_lat),
        "longitude": F.pmod(
            F.when(tilt.isNull(), F.col("east")).otherwise(unrotated_lon) + 180, 360
        )
        - 180,
    }
    return points.withColumns(
        {name: F.rint(degrees * 1e6) / 1e6 for name, degrees in coordinates.items()}
    )


def grid_values(fields: DataFrame) -> DataFrame:
    """Explode each message into one row per grid point, with its coordinates and ``value`` (null if missing)."""
    points = fields.select(
        *fields.drop("packed").columns, F.posexplode("packed").alias("index", "steps")
    )
    row_index = F.expr("if(by_column, index % n_rows, index div n_columns)")
    column_index = F.expr("if(by_column, index div n_rows, index % n_columns)")
    decoded_points = points.withColumns(
        {
            "north": F.col("first_north")
            + F.col("north_span")
            * row_index
            / F.greatest(F.col("n_rows") - 1, F.lit(1)),
            "east": F.col("first_east")
            + F.col("east_span")
            * column_index
            / F.greatest(F.col("n_columns") - 1, F.lit(1)),
            "value": F.when(
                F.col("steps") != MISSING,
                F.expr("(least + steps * unit) * factor / divisor"),
            ),
        }
    )
    return _unrotate_coordinates(decoded_points)
