"""Tests for the delimited text, directory tree, archive and GRIB readers. Corrupt files are synthetic."""

import bz2
import csv
import gzip
import io
import sqlite3
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward_landing import edge_case_tables, grib_message, register_shard
from tests.support import assert_same_rows, at, collect_rows, write_landing, make_zip
from wattlake.datasets.exchange import exchange_report_routing
from wattlake.datasets.statistics import heat_profile_load
from wattlake.datasets.weather_files import weather_grib_decode
from wattlake.functions.numbers import number
from wattlake.jobs import discover_jobs
from wattlake.plans.loading import REJECTED
from wattlake.session import create_literal_df
from wattlake.sources import archives, grib
from wattlake.sources.delimited import Dialect, Field, melt_cells, read_records
from wattlake.sources.landing import Landing
from wattlake.warehouse.catalog import Catalog
from wattlake.warehouse.store import Dataset, Table

CELLS = st.text(st.sampled_from('ab ,;"\r\n\\ü'), max_size=6)
SHEETS = st.lists(
    st.lists(st.lists(CELLS, min_size=2, max_size=4), max_size=5),
    min_size=10,
    max_size=20,
)


def binaries(spark, **files):
    return create_literal_df(spark, files.items(), "source string, payload binary")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(sheets=SHEETS, separator=st.sampled_from(",;\t"))
def test_csv_writer_output_round_trips(spark, sheets, separator):
    def to_csv(rows):
        buffer = io.StringIO(newline="")
        csv.writer(buffer, delimiter=separator).writerows(rows)
        return buffer.getvalue()

    files = create_literal_df(
        spark, enumerate(map(to_csv, sheets)), "source int, payload string"
    )
    expected = [
        (
            source,
            line_no,
            [cell.strip() for cell in row],
            *(cell.strip() or None for cell in [*row, "", ""][:4]),
        )
        for source, rows in enumerate(sheets)
        for line_no, row in enumerate(rows, 1)
    ]
    fields = {f"field_{position}": Field(position) for position in range(1, 5)}
    assert_same_rows(
        collect_rows(read_records(files, Dialect(separator, header=False), fields)),
        expected,
    )


def test_fields_are_resolved_per_file_header(spark):
    texts = {
        "a": "x, y\n1 , 2\n3",
        "b": "old y,x,y\r\n4,5,6,7\r\n\r\n",
        "c": "old y,,z\n8,9,-",
    }
    files = create_literal_df(spark, texts.items(), "source string, payload string")
    fields = {"x": Field("x"), "y": Field(("y", "old y"), number)}
    records = read_records(files, fields=fields, labels=F.col("header"))
    assert_same_rows(
        collect_rows(records.select(*fields)),
        [("1", 2), ("3", None), ("5", 6), (None, 8)],
    )
    cells = melt_cells(records.filter("source != 'b'"), number).select("label", "value")
    assert_same_rows(
        collect_rows(cells),
        [("x", 1), ("y", 2), ("x", 3), ("y", None), ("old y", 8), ("z", None)],
    )


def test_large_quoted_cell_and_wide_record_are_not_truncated(spark):
    text = 'a,b\n"' + 'x""\n,' * 100_000 + '"' + ",1" * 100_000
    records = read_records(
        create_literal_df(spark, [("big", text)], "source string, payload string")
    )
    assert records.selectExpr("length(cells[0])", "size(cells)").collect() == [
        (400_000, 100_001)
    ]


def test_reads_feed_from_directory_tree(spark, tmp_path):
    relative_path = "market_data/power/de/spot/csv/2024/1/Results ü+ 1%.csv"
    path = tmp_path / "my landing" / "exchange_report" / relative_path
    path.parent.mkdir(parents=True)
    path.write_text("# Data type(IL);Level\nIL;1,5\n")
    cells = exchange_report_routing(spark, str(tmp_path / "my landing"))
    assert collect_rows(cells) == [
        (relative_path, 2, "Level", "power_de_spot_IL", "1,5", 1.5)
    ]


def test_reads_text_feeds_from_zip_and_sqlite_files(spark, tmp_path):
    feed_dir = tmp_path / "heat_profile"
    times = ("2019-10-27T00:00:00Z", "2019-10-27T02:00:00+0200")
    feed_dir.mkdir()
    with sqlite3.connect(feed_dir / "a.sqlite") as connection:
        connection.execute(
            "CREATE TABLE heat (utc_timestamp, cet_cest_timestamp, DE_cop REAL, AT_cop REAL)"
        )
        connection.execute("INSERT INTO heat VALUES (?, ?, 1e-7, null)", times)
    connection.close()
    (feed_dir / "b.zip").write_bytes(
        make_zip(
            {"1.csv": f"utc_timestamp,cet_cest_timestamp,FR_cop\n{','.join(times)},2"}
        )
    )
    (feed_dir / "cut.sqlite").write_bytes((feed_dir / "a.sqlite").read_bytes()[:200])
    (feed_dir / "cut.zip").write_bytes((feed_dir / "b.zip").read_bytes()[:50])
    values = heat_profile_load(spark, str(tmp_path), str(tmp_path / "stored")).select(
        "file_path", "country", "value"
    )
    expected = [
        ("a/heat.csv", "DE", 1e-7),
        ("a/heat.csv", "AT", None),
        ("b/1.csv", "FR", 2),
    ]
    assert_same_rows(collect_rows(values), expected)
    rejected = Dataset.open(spark, tmp_path / "stored").read(REJECTED)
    assert sorted(row.source for row in rejected.collect()) == ["cut.sqlite", "cut.zip"]


@pytest.mark.parametrize(
    ("name", "content"),
    [
        (
            "meter_readings.csv",
            'lclid,stdortou,read_at,kwh_hh\n"H\n""1""",,2012-03-25 02:30:00, 0.5 \n',
        ),
        (
            "meter_readings.json",
            '{"lclid": "H\\n\\"1\\"", "read_at": "2012-03-25T02:30:00", "kwh_hh": " 0.5 "}\n',
        ),
    ],
)
def test_reads_landing_tables_from_csv_and_json(spark, tmp_path, name, content):
    (tmp_path / name).write_text(content)
    landing = Landing(spark, tmp_path)
    catalog = Catalog.scratch(spark)
    catalog.attach("landed", str(tmp_path / "home"), Table("meter_readings"), landing)
    for df in (*landing.tables().values(), catalog.read(*catalog.tables())):
        assert collect_rows(df) == [('H\n"1"', None, at("2012-03-25 02:30"), " 0.5 ")]
    with pytest.raises(FileNotFoundError, match="gas_flows"):
        landing.table("gas_flows")


@pytest.mark.parametrize(
    ("feed", "job"),
    [
        ("building_meter", "building_meter_ingest"),
        ("carbon_price", "carbon_price_daily"),
        ("gas_reference", "gas_reference_load"),
        ("gas_storage", "gas_storage_ingest"),
        ("heat_density", "heat_density_load"),
        ("oil_price", "oil_price_eur"),
        ("station_list", "charging_price_load"),
        ("turbine_curve", "turbine_curve_load"),
    ],
)
def test_document_truncated_at_any_offset_yields_no_rows(spark, tmp_path, feed, job):
    table = "text_files" if feed == "heat_density" else "api_responses"
    source, payload = max(
        (row[1:] for row in edge_case_tables()[table] if row[0] == feed),
        key=lambda row: len(row[1]),
    )
    truncated_rows = [
        (feed, f"{source}/{length}", payload[:length])
        for length in range(len(payload.rstrip()))
    ]
    assert discover_jobs()[job](
        spark, write_landing(tmp_path, **{table: truncated_rows})
    ).isEmpty()


def test_large_archive_members_are_split_into_blocks_with_headers(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_BYTES", 100)
    text = "number,square\n" + "".join(f"{n},{n**2}\n" for n in range(200))
    blocks = archives.read_text_members(
        binaries(spark, a=make_zip({"m.csv": text})), repeat_header=True
    )
    assert blocks.count() > 10
    actual = collect_rows(read_records(blocks).select("header", "cells"))
    assert_same_rows(
        actual, [(["number", "square"], [str(n), str(n**2)]) for n in range(200)]
    )


def test_xml_records_are_parsed_across_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_BYTES", 7)
    shard = register_shard(*({"Id": str(index), "Ort": "Köln"} for index in range(50)))
    blocks = archives.read_xml_members(binaries(spark, a=make_zip({"A.xml": shard})))
    expected = [(["Id", "Ort"], [str(index), "Köln"]) for index in range(50)]
    assert collect_rows(blocks.select(F.inline("records"))) == expected


def test_corrupt_last_archive_member_discards_earlier_blocks(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_BYTES", 10)
    archive = make_zip({"a.csv": "line\n" * 20, "b.csv": "more\n" * 20})
    checksum = zlib.crc32(b"more\n" * 20).to_bytes(4, "little")
    blocks = archives.read_text_members(
        binaries(spark, damaged=archive.replace(checksum, bytes(4)))
    )
    assert collect_rows(blocks.select("source", "payload", "rejected")) == [
        ("damaged", None, "unreadable archive")
    ]


def test_corrupt_archives_and_members_are_rejected_entirely(spark):
    shard = register_shard({"Id": "1"}, {"Id": "2", "Name": ""})
    archive = make_zip({"A.xml": shard[2:], "B.xml": shard[:-20]})
    corrupt_archive = archive[:50] + bytes([archive[50] ^ 0xFF]) + archive[51:]
    blocks = archives.read_xml_members(
        binaries(spark, whole=archive, flipped=corrupt_archive)
    )
    assert_same_rows(
        collect_rows(
            blocks.selectExpr(
                "source", "member_fields", "array_size(records)", "rejected"
            )
        ),
        [
            ("whole", ["Id", "Name"], 2, None),
            ("whole", None, None, "unreadable member B.xml"),
            ("flipped", None, None, "unreadable archive"),
        ],
    )


@pytest.mark.parametrize(
    "pack",
    [
        bytes,
        bz2.compress,
        gzip.compress,
        lambda content: make_zip({"data.grib": content}),
    ],
)
def test_grib_distinguishes_unmapped_variables_and_levels(spark, tmp_path, pack):
    content = (
        grib_message(165)
        + bytes(7)
        + grib_message(165, level=(105, 100))
        + grib_message(134)
    )
    content += grib_message(176, bitmap=bytes([0b01000100, 0]))
    df = weather_grib_decode(
        spark, write_landing(tmp_path, grib_files=[("grib_bundle", "a", pack(content))])
    )
    values = [(-118.625 + index / 2) / 10 for index in range(6)]
    grid = [
        (latitude, longitude) for latitude in (51, 50) for longitude in (-0.5, 0, 0.5)
    ]
    points_by_variable = {
        "u10": grid,
        "128.165.105.100": grid,
        "128.134.1.0": grid,
        "ssr": [grid[1], grid[5]],
    }
    cells = [
        (*point, name, value)
        for name, points in points_by_variable.items()
        for point, value in zip(points, values)
    ]
    assert_same_rows(
        collect_rows(df),
        [("grib_bundle", at("2001-01-01 01:00"), *cell) for cell in cells],
    )


def test_grib_handles_scanning_order_rotation_and_corruption(spark):
    files = binaries(
        spark,
        by_column=grib_message(167, scanning=0x20),
        rotated=grib_message(167, south_pole=bytes.fromhex("813880 002710 00000000")),
        cut=grib_message(167) + grib_message(167)[:-9],
        spectral=grib_message(167, packing=0x80),
        empty=b"",
    )
    fields = grib.read_fields(files)
    values = grib.grid_values(fields).orderBy("value").collect()
    assert [row.latitude for row in values if row.source == "by_column"] == [51, 50] * 3
    # Rotating the south pole to 80 S, 10 E shifts points on the zero meridian 10 degrees north and east.
    assert [(row.latitude, row.longitude) for row in values if row.source == "rotated"][
        1
    ] == (61, 10)
    reasons = {
        "cut": "unreadable file",
        "empty": "unreadable file",
        "spectral": "unreadable message",
    }
    assert dict(collect_rows(fields.select("source", "rejected").dropna())) == reasons
