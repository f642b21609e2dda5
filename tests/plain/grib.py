"""Reference implementations of jobs that read GRIB files. Decoding uses exact rational arithmetic."""

import bz2
import io
import math
import zipfile
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cache

from tests.plain.places import VARIABLES, region_codes
from tests.plain.reading import grouped, mean

# Variable names keyed by (parameter table, parameter, level type, level).
VARIABLE_NAMES = {
    (128, 165, 1, 0): "u10",
    (128, 166, 1, 0): "v10",
    (128, 167, 1, 0): "t2m",
    (128, 176, 1, 0): "ssr",
    (128, 228, 1, 0): "tp",
    (2, 11, 105, 2): "temp_air",
    (2, 33, 105, 10): "wind_zonal",
    (2, 34, 105, 10): "wind_meridional",
    (2, 71, 1, 0): "cloud_cover",
    (2, 111, 1, 0): "ghi",
    (201, 22, 1, 0): "dni",
    (201, 23, 1, 0): "dhi",
    (201, 102, 1, 0): "rain_gsp",
    (201, 113, 1, 0): "rain_con",
}


def _decode_signed(octets):
    magnitude = int.from_bytes(octets) % 2 ** (8 * len(octets) - 1)
    return -magnitude if octets[0] >= 128 else magnitude


def _to_bit_string(octets):
    return "".join(f"{octet:08b}" for octet in octets)


def _decode_cells(message):
    stream = io.BytesIO(message[8:])

    def read_section():
        length_prefix = stream.read(3)
        return length_prefix + stream.read(int.from_bytes(length_prefix) - 3)

    product, grid = read_section(), read_section()
    num_columns = int.from_bytes(grid[6:8])
    num_rows = int.from_bytes(grid[8:10])
    bitmap = (
        _to_bit_string(read_section()[6:])
        if product[7] & 64
        else "1" * num_columns * num_rows
    )
    data = read_section()
    variable_key = product[3], product[8], product[9], int.from_bytes(product[10:12])
    lead_hours = {
        0: product[18],
        3: product[19],
        4: product[19],
        10: int.from_bytes(product[18:20]),
    }[product[20]]
    valid_time = datetime(
        (product[24] - 1) * 100 + product[12], *product[13:17]
    ) + timedelta(hours=lead_hours)
    first_lat, first_lon, last_lat, last_lon = (
        _decode_signed(grid[start : start + 3]) / 1000 for start in (10, 13, 17, 20)
    )
    reference_value = (
        int.from_bytes(data[7:10])
        * Fraction(16) ** (data[6] % 128 - 70)
        * (-1 if data[6] >= 128 else 1)
    )
    binary_scale = Fraction(2) ** _decode_signed(data[4:6])
    decimal_scale = Fraction(10) ** _decode_signed(product[26:28])
    bits = io.StringIO(_to_bit_string(data[11:]))
    for index in range(num_columns * num_rows):
        row, column = divmod(index, num_columns)
        latitude = round(
            first_lat + (last_lat - first_lat) * row / max(num_rows - 1, 1), 2
        )
        longitude = round(
            first_lon + (last_lon - first_lon) * column / max(num_columns - 1, 1), 2
        )
        value = (
            float(
                (reference_value + int("0" + bits.read(data[10]), 2) * binary_scale)
                / decimal_scale
            )
            if bitmap[index] == "1"
            else None
        )
        yield (
            valid_time,
            latitude,
            longitude,
            VARIABLE_NAMES.get(variable_key, ".".join(map(str, variable_key))),
        ), value


def _split_messages(payload):
    try:
        if payload.startswith(b"PK"):
            payload = zipfile.ZipFile(io.BytesIO(payload)).read("data.grib")
        content = bz2.decompress(payload) if payload.startswith(b"BZ") else payload
    except (zipfile.BadZipFile, ValueError):
        return []
    messages = []
    while content := content.lstrip(b"\0"):
        length = int.from_bytes(content[4:7])
        if content[length - 4 : length] != b"7777":
            return []
        messages.append(content[:length])
        content = content[length:]
    return messages


@cache
def _decode_values(tables):
    files = sorted(
        tables.latest("grib_files", "file_path", "file_id"),
        key=lambda row: row["file_id"],
    )
    cells = {
        (row["feed"], *cell): value
        for row in files
        for message in _split_messages(row["payload"])
        for cell, value in _decode_cells(message)
    }
    return [(*cell, value) for cell, value in cells.items() if value is not None]


def weather_grib_decode(tables):
    return _decode_values(tables)


def grib_region_weather(tables):
    previous_ssr, region_values = {}, []
    for (feed, ts, *place), pairs in sorted(
        grouped((row[:4], row[4:]) for row in _decode_values(tables)).items()
    ):
        place, values, regions = tuple(place), dict(pairs), region_codes(tables, place)
        if feed == "grib_series":
            regions = regions[:1]
        elif set(VARIABLES) <= set(values):
            ssr_delta = (
                values["ssr"] - previous_ssr.get(place, values["ssr"]) if ts.hour else 0
            )
            values |= {
                "ghi": max(ssr_delta, 0),
                "wind_speed": math.hypot(values["u10"], values["v10"]),
            }
            previous_ssr[place] = values["ssr"]
        else:
            continue
        region_values += [
            ((feed, ts, region, name), value)
            for region in set(regions)
            for name, value in values.items()
        ]
    return [
        (*key, len(values), mean(values))
        for key, values in grouped(region_values).items()
    ]
