"""Web archives in the WARC 1.1 format (ISO 28500), with revisit records and a capture index.

An archive is a folder containing ``records/*.warc.gz`` and an ``index``. Each record is a separate
gzip member, so it can be read by byte range. The index is the source of truth: a failed task may
leave an orphaned file behind, but that file is never read.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.files import Folder
from wattlake.llm.bloom import bloom_anti_join
from wattlake.llm.capture_index import CAPTURE_SCHEMA, CaptureIndex, write_index
from wattlake.llm.gzip_members import MemberReader, MemberWriter
from wattlake.llm.tasks import map_records
from wattlake.llm.urls import sanitize_url
from wattlake.session import materialize, register_module_by_value, spread

register_module_by_value(__name__)

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
DOUBLE_CRLF = b"\r\n\r\n"
PLACEHOLDER_URL = "about:blank"
READ_BYTES_PER_TASK = 1 << 22


def base32_sha1(payload: Column) -> Column:
    """Return the payload's SHA-1 in Base32 (RFC 4648), the conventional WARC digest encoding."""
    digest = F.sha1(payload)
    chunks = [
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(
        F.concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _record(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + DOUBLE_CRLF + block + DOUBLE_CRLF
    )


def _build_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Target-URI": page["url"] or PLACEHOLDER_URL,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE % page["size"]
    if not (response := page.get("response")):
        return _record(
            "response", page["record_id"], date, fields, http_header + page["payload"]
        )
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": response["record_id"],
        "WARC-Refers-To-Target-URI": response["url"] or PLACEHOLDER_URL,
        "WARC-Refers-To-Date": date,
    }
    return _record("revisit", page["record_id"], date, fields, http_header)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a page record into its WARC header fields and payload."""
    header, _, body = record.partition(DOUBLE_CRLF)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])].partition(DOUBLE_CRLF)[2]


def _page_id(fields: dict[str, str]) -> int | None:
    return int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None


def _write_records(
    pages: DataFrame, folder: str, date: str, file_bytes: int
) -> DataFrame:
    """Write each partition's pages to its own WARC files and return the record locations."""

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_page in rows:
            with MemberWriter(folder, ".warc.gz") as writer:
                warcinfo_fields = {
                    "WARC-Filename": writer.name,
                    "Content-Type": "application/warc-fields",
                }
                writer.write(
                    _record(
                        "warcinfo",
                        f"<{uuid.uuid4().urn}>",
                        date,
                        warcinfo_fields,
                        b"software: wattlake\r\n",
                    )
                )
                for page in chain([first_page], rows):
                    page["record_id"] = f"<{uuid.uuid4().urn}>"
                    yield page | {
                        "record": writer.write(_build_page_record(page, date)),
                        "payload": None,
                    }
                    if writer.size >= file_bytes:
                        break

    return materialize(
        map_records(
            pages, write_partition, f"{CAPTURE_SCHEMA}, record_id string, content long"
        )
    )


class WebArchive:
    """A WARC archive stored in a folder that must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
        block_lines: int = 3000,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``, using the UTF-8 HTML as the payload.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
        ID is stored as a response and the others as revisits of it. Files roll over once they reach
        ``file_bytes``. Archives are write-once, but an interrupted run can be retried.

        Null HTML becomes an empty payload, and payloads are never truncated. A page without a URL is
        stored under ``about:blank``, and a page without an ID is always a response. Duplicate rows
        each get a record. Other columns are ignored, and empty input produces an empty archive.
        """
        if self.folder.exists("index/shards"):
            raise FileExistsError(f"{self.folder.path} already holds an archive.")
        folder = f"{self.folder.path}/records"
        date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        payload = F.coalesce("html", F.lit("")).cast("binary")
        pages = pages.select(
            F.col("page_id").cast("long"),
            sanitize_url(F.col("url")).alias("url"),
            base32_sha1(payload).alias("digest"),
            F.xxhash64(payload).alias("content"),
            F.octet_length(payload).alias("size"),
            payload.alias("payload"),
        )
        payload_key = ["digest", "content"]
        eligible = materialize(
            pages.drop("payload")
            .dropna(subset="page_id")
            .filter(F.col("size") >= min_revisit_bytes)
        )
        id_bounds = eligible.groupBy(*payload_key).agg(
            F.min("page_id").alias("least"), F.max("page_id").alias("largest")
        )
        shared_payloads = materialize(id_bounds.filter("least < largest"))
        duplicates = materialize(
            eligible.join(shared_payloads, payload_key).filter("page_id < largest")
        )

        captures = _write_records(
            bloom_anti_join(pages, duplicates.select("page_id", "content")),
            folder,
            date,
            file_bytes,
        )
        if not duplicates.isEmpty():
            originals = (
                captures.join(shared_payloads, payload_key)
                .filter("page_id = largest")
                .groupBy(*payload_key)
            )
            originals = materialize(
                originals.agg(
                    F.min(F.struct("record_id", "url", "record")).alias("response")
                )
            )
            revisits = duplicates.join(originals, payload_key).withColumn(
                "original", F.col("response.record")
            )
            revisits = spread(revisits, "page_id").sortWithinPartitions(*payload_key)
            captures = captures.union(
                _write_records(revisits, folder, date, file_bytes)
            )
        write_index(
            captures.drop("record_id", "content"),
            f"{self.folder.path}/index",
            block_lines,
        )

    @property
    def index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.folder.path}/index")

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the records for captures from the :attr:`index` into a DataFrame with ``RECORD_SCHEMA``.

        A revisit resolves to the payload of the response it ``refers_to``. A corrupt record fails its
        gzip checksum and raises an error.
        """
        folder = f"{self.folder.path}/records"

        def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
            with MemberReader(folder) as record_reader, MemberReader(
                folder
            ) as original_reader:
                for capture in rows:
                    fields, payload = _parse_record(
                        record_reader.read(**capture["record"])
                    )
                    response_fields = {}
                    if fields["WARC-Type"] == "revisit":
                        response_fields, payload = _parse_record(
                            original_reader.read(**capture["original"])
                        )
                    yield {
                        "page_id": _page_id(fields),
                        "url": fields["WARC-Target-URI"],
                        "record_type": fields["WARC-Type"],
                        "refers_to": _page_id(response_fields),
                        "payload": payload,
                    }

        offset_bucket = F.floor(F.col("record.offset") / READ_BYTES_PER_TASK)
        partitioned = spread(
            captures.select("record", "original"), "record.file", offset_bucket
        )
        return map_records(
            partitioned.sortWithinPartitions("record"), read_partition, RECORD_SCHEMA
        )
