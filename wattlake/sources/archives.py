"""Readers for zip archives, the XML record files they contain, and SQLite files.

Spark cannot read these natively, so they are processed in Python tasks. Archive members are
repartitioned while still compressed, then decompressed once and emitted in blocks of bounded size.
"""

import csv
import io
import lzma
import re
import sqlite3
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from decimal import Decimal
from functools import partial
from itertools import batched
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattlake.operators.keys import exclude_values
from wattlake.session import materialize, register_module_by_value, spread

register_module_by_value(__name__)

BLOCK_BYTES = 1 << 20
BLOCK_RECORDS = 1000
BLOCKS_PER_BATCH = 16
BUNDLE_NAME_PATTERN = r"\.(?:zip|sqlite)\z"
CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
UNREADABLE_ARCHIVE = "unreadable archive"
# With Parquet's default row group size, a reader would hold thousands of blocks in memory at once.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 23,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}


def expand_rows(
    df: DataFrame, expand_row: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``expand_row`` over ``df``, emitting the large output rows in small batches to bound memory use."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        for outputs in batched(
            (output for row in inputs for output in expand_row(**row)), BLOCKS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(outputs), arrow_schema)

    return df.mapInArrow(expand_batches, spark_schema)


def reject_corrupt_sources(
    df: DataFrame, corrupt_condition: str = "rejected is not null"
) -> DataFrame:
    """Keep the blocks of fully readable sources and reduce each corrupt source to a single rejection row.

    Corruption is only detected during the read, so all blocks are materialized before any is passed downstream.
    """
    df = materialize(df, SMALL_ROW_GROUP_OPTIONS)
    corrupt_df = df.where(corrupt_condition)
    return exclude_values(df, corrupt_df.select("source").distinct()).union(
        corrupt_df.dropDuplicates(["source"])
    )


def list_archive_files(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """List an archive's members, excluding directories."""
    return [member for member in archive.infolist() if not member.is_dir()]


def _extract_raw_members(pattern: str, source: str, payload: bytes) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        members = list_archive_files(archive)
        for member in (
            member for member in members if re.fullmatch(pattern, member.filename)
        ):
            # Opening validates the 30-byte local header, which ends with the file name and extra field lengths.
            archive.open(member).close()
            start = (
                member.header_offset
                + 30
                + sum(struct.unpack_from("<HH", payload, member.header_offset + 26))
            )
            content = payload[start : start + member.compress_size]
            packed = {
                "method": member.compress_type,
                "crc": member.CRC,
                "size": member.file_size,
                "content": content,
            }
            yield {
                "source": source,
                "member": member.filename,
                "n_members": len(members),
                "packed": packed,
            }
    except CORRUPTION_ERRORS:
        yield {"source": source}


def _open_decompressed_stream(
    method: int, crc: int, size: int, content: bytes
) -> BinaryIO:
    """Open a stream that decompresses a member and verifies its checksum at EOF."""
    member = zipfile.ZipInfo()
    member.compress_type, member.CRC, member.file_size, member.compress_size = (
        method,
        crc,
        size,
        len(content),
    )
    return zipfile.ZipExtFile(io.BytesIO(content), "r", member)


def _read_members(
    archives_df: DataFrame,
    pattern: str,
    iter_blocks: Callable[[str, BinaryIO], Iterator[dict]],
    block_ddl: str,
) -> DataFrame:
    def read_member(
        source: str, member: str | None, n_members: int | None, packed: dict | None
    ) -> Iterator[dict]:
        try:
            for block in (
                iter_blocks(member, _open_decompressed_stream(**packed))
                if packed
                else ()
            ):
                yield {
                    "source": source,
                    "member": member,
                    "n_members": n_members,
                    **block,
                }
        except CORRUPTION_ERRORS:
            packed = None
        if not packed:
            yield {"source": source, "rejected": UNREADABLE_ARCHIVE}

    source_ddl = "source string, member string, n_members int"
    packed_ddl = (
        "packed struct<method: int, crc: bigint, size: bigint, content: binary>"
    )
    members_df = expand_rows(
        archives_df,
        partial(_extract_raw_members, pattern),
        f"{source_ddl}, {packed_ddl}",
    )
    blocks_df = expand_rows(
        spread(members_df, "source", "member"),
        read_member,
        f"{source_ddl}, {block_ddl}, rejected string",
    )
    return reject_corrupt_sources(blocks_df, f"rejected = '{UNREADABLE_ARCHIVE}'")


def read_text_members(archives_df: DataFrame, repeat_header: bool = False) -> DataFrame:
    """Read zip archive members as text ``payload`` blocks split on line boundaries.

    Rows include ``source``, ``member`` and ``n_members``. If ``repeat_header`` is set, every block starts
    with its member's first line. An unreadable archive produces a single ``rejected`` row.
    """

    def iter_text_blocks(member: str, stream: BinaryIO) -> Iterator[dict]:
        header = stream.readline() if repeat_header else b""
        while block := stream.read(BLOCK_BYTES):
            yield {
                "payload": (header + block + stream.readline()).decode(errors="replace")
            }

    return _read_members(archives_df, "(?s).*", iter_text_blocks, "payload string")


def _read_zip_texts(payload: bytes) -> Iterator[tuple[str, str]]:
    archive = zipfile.ZipFile(io.BytesIO(payload))
    for member in list_archive_files(archive):
        try:
            text = archive.read(member).decode(errors="replace")
        except CORRUPTION_ERRORS:
            text = ""
        yield member.filename, text


def _read_sqlite_texts(payload: bytes) -> Iterator[tuple[str, str]]:
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(payload)
        for (name,) in connection.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table'"
        ).fetchall():
            cursor, buffer = (
                connection.execute(f"SELECT * FROM `{name.replace('`', '``')}`"),
                io.StringIO(),
            )
            csv.writer(buffer).writerow(column[0] for column in cursor.description)
            csv.writer(buffer).writerows(
                map(_format_fixed_point, row) for row in cursor
            )
            yield f"{name}.csv", buffer.getvalue()


def _format_fixed_point(value: object) -> object:
    return f"{Decimal(repr(value)):f}" if isinstance(value, float) else value


def _read_bundle_texts(source: str, payload: bytes, serial: int) -> Iterator[dict]:
    directory = source.rpartition(".")[0]
    is_valid = False
    try:
        for name, text in (
            _read_sqlite_texts(payload)
            if payload.startswith(b"SQLite")
            else _read_zip_texts(payload)
        ):
            yield {"source": f"{directory}/{name}", "payload": text, "serial": serial}
            is_valid = True
    except (*CORRUPTION_ERRORS, sqlite3.DatabaseError):
        is_valid = False
    if not is_valid:
        yield {"source": source, "payload": "", "serial": serial}


def unpack_bundles(df: DataFrame) -> DataFrame:
    """Decode files as text, treating ``NAME.zip`` and ``NAME.sqlite`` as directories of members or tables.

    Each table becomes ``NAME/TABLE.csv``. An unreadable bundle or member gets an empty payload,
    which marks it as a failed download.
    """
    is_bundle = df["source"].rlike(BUNDLE_NAME_PATTERN)
    members_df = expand_rows(
        df.where(is_bundle),
        _read_bundle_texts,
        "source string, payload string, serial bigint",
    )
    return (
        df.where(~is_bundle)
        .withColumn("payload", df["payload"].cast("string"))
        .unionByName(members_df)
    )


def _iter_record_elements(stream: BinaryIO) -> Iterator[ElementTree.Element]:
    """Yield the children of the XML root, removing fully parsed elements from the tree to limit memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while block := stream.read(BLOCK_BYTES):
        parser.feed(block)
        for root in document:
            yield from root[:-1]
            del root[:-1]
    parser.close()
    yield from document[0]


def _flatten_record(record: ElementTree.Element) -> tuple[list[str], list[str | None]]:
    return [field.tag for field in record], [
        (field.text or "").strip() or None for field in record
    ]


def _iter_record_blocks(member: str, stream: BinaryIO) -> Iterator[dict]:
    """Yield a member's records in blocks, followed by their field names if all records were parsed."""
    fields: set[str] = set()
    try:
        for block in batched(
            map(_flatten_record, _iter_record_elements(stream)), BLOCK_RECORDS
        ):
            fields.update(*(names for names, _ in block))
            yield {"records": list(block)}
        yield {"member_fields": sorted(fields)}
    except (ElementTree.ParseError, LookupError, ValueError):
        # Drain the stream: only the checksum at EOF distinguishes malformed XML from a corrupt archive.
        while stream.read(BLOCK_BYTES):
            pass
        yield {"rejected": f"unreadable member {member}"}


def read_xml_members(archives_df: DataFrame, pattern: str = r".*\.xml") -> DataFrame:
    """Read blocks of flat records from the XML members whose names match ``pattern``.

    Each row has ``source``, ``member``, ``member_fields`` (all field names in that member) and
    ``records``. Each record holds its field names in ``labels`` and their trimmed values in ``cells``
    (null if empty). An unreadable archive or member produces a single ``rejected`` row.
    """
    block_ddl = "member_fields array<string>, records array<struct<labels array<string>, cells array<string>>>"
    blocks_df = _read_members(archives_df, pattern, _iter_record_blocks, block_ddl)
    fields_df = blocks_df.where("member_fields is not null").select(
        "source", "member", "member_fields"
    )
    records_df = blocks_df.where("records is not null").drop("member_fields")
    valid_df = records_df.join(
        materialize(fields_df.dropDuplicates(["source", "member"])),
        ["source", "member"],
    )
    return valid_df.unionByName(blocks_df.where("rejected is not null"))
