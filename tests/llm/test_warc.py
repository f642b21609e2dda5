"""Test WARC archive round trips and format compliance. All pages are synthetic test data."""

import base64
import gzip
import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import create_partitioned_df
from tests.support import assert_same_rows, collect_rows
from wattlake.llm.queries import archived_pages
from wattlake.llm.warc import WebArchive

SCHEMA = "page_id long, url string, html string"
PAGES = [
    *(
        (i, f"https://www.site{i % 9}.example.org/{i}", f"<p>{i % 150}")
        for i in range(200)
    ),
    *((i, "http://busy.example.com/", f"<p>visit {i}") for i in range(200, 300)),
    (300, None, None),
    (301, "no address", ""),
    (
        302,
        "http://example.com/a b\r\nWARC-Type: forged",
        "ä\r\n\r\nWARC/1.1\r\n\r\n\x00",
    ),
    (303, "http://notexample.com:8080/\u2028\x0b", "long " * 500_000),
    (
        305,
        "http://line\nbreak.example/?a b&a!",
        "escaping changes the order of these parameters",
    ),
    *2 * [(304, "http://example.com/twice", "twice")],
    (None, "http://example.com/nameless", "<p>1"),
]


def expected_records(pages, min_revisit_bytes=0):
    max_ids = {
        html or "": page_id
        for page_id, _, html in sorted(page for page in pages if page[0] is not None)
    }
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = (
            page_id is not None
            and page_id < max_ids[html or ""]
            and len(payload) >= min_revisit_bytes
        )
        yield page_id, "revisit" if is_revisit else "response", (
            max_ids[html or ""] if is_revisit else None
        ), payload


def read_warc_records(path):
    """Yield each record's headers and content block, reading sequentially like a standard WARC reader."""
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers = dict(
                line.decode().removesuffix("\r\n").split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            yield headers, stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    pages_df = create_partitioned_df(spark, PAGES, SCHEMA).withColumns(
        {name: F.lit(1) for name in ("payload", "digest", "record")}
    )
    WebArchive(spark, archive_dir).write(pages_df, file_bytes=10_000, block_lines=7)
    return archive_dir


def test_all_pages_round_trip_through_index(spark, folder):
    archive = WebArchive(spark, folder)
    records_df = archive.read(
        archive.index.captures_of(create_partitioned_df(spark, PAGES, SCHEMA))
    )
    assert_same_rows(collect_rows(records_df.drop("url")), expected_records(PAGES))


def test_writes_valid_records_and_deduplicates_payloads(folder):
    files = [list(read_warc_records(path)) for path in (folder / "records").iterdir()]
    assert len(files) > 8 and all(
        records[0][0]["WARC-Type"] == "warcinfo" for records in files
    )
    records_by_id = {
        headers["WARC-Record-ID"]: (headers, block)
        for records in files
        for headers, block in records[1:]
    }
    assert len(records_by_id) == len(PAGES)
    for headers, block in records_by_id.values():
        if headers["WARC-Type"] == "revisit":
            assert block.partition(b"\r\n\r\n")[2] == b""
            block = records_by_id[headers["WARC-Refers-To"]][1]
        assert headers["WARC-Payload-Digest"] == "sha1:" + digest(
            block.partition(b"\r\n\r\n")[2]
        )


def test_lookups_match_normalized_urls_and_domains(spark, folder):
    index = WebArchive(spark, folder).index
    urls = [
        ("HTTP://Site7.example.org:80/x/../16/?utm_source=a#b",),
        ("http://aaa.aaa/",),
        ("http://zzz.zzz/",),
    ]
    assert collect_rows(
        index.captures_of(create_partitioned_df(spark, urls, "url string")).select(
            "page_id"
        )
    ) == [(16,)]
    captures_df = index.captures_below(
        create_partitioned_df(spark, [("example.com",), (None,)], "domain string")
    )
    assert_same_rows(
        collect_rows(captures_df.select("page_id")),
        [(page_id,) for page_id in (*range(200, 300), 302, 304, 304, None)],
    )


def test_lookup_reads_only_required_blocks_and_detects_corruption(spark, tmp_path):
    pages_df = create_partitioned_df(
        spark, [(i, f"http://example.com/{i:03d}", "same") for i in range(400)], SCHEMA
    )
    archive = WebArchive(spark, tmp_path)
    archive.write(pages_df, min_revisit_bytes=5, block_lines=5)
    # Deliberately corrupt the first index block.
    first_shard = tmp_path / "index" / archive.index.shards[0]["directory"]["file"]
    content = first_shard.read_bytes()
    assert zlib.decompressobj(31).decompress(content).startswith(b"com,example)/000 {")
    first_shard.write_bytes(bytes(20) + content[20:])
    intact_df = archive.read(archive.index.captures_of(pages_df.filter("page_id > 5")))
    assert collect_rows(intact_df.groupBy("record_type").count()) == [("response", 394)]
    with pytest.raises(PythonException):
        archive.index.captures_of(pages_df.filter("page_id = 0")).collect()


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    archive = WebArchive(spark, tmp_path)
    pages_df = create_partitioned_df(spark, PAGES[:3], SCHEMA)
    archive.write(pages_df.limit(0))
    assert collect_rows(archive.read(archive.index.captures_of(pages_df))) == []
    with pytest.raises(FileExistsError):
        archive.write(pages_df)


def test_archived_pages_preserves_payload_size_and_digest(spark, sample_dir):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    records_df = archived_pages(spark, sample_dir)
    assert records_df.columns == [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    expected = [
        (page_id, len(payload), digest(payload), *meta)
        for page_id, *meta, payload in expected_records(pages)
    ]
    assert_same_rows(collect_rows(records_df), expected)
