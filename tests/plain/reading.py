"""Helpers for reading landing tables and parsing their values with the standard library."""

import csv
import io
import json
import re
import zipfile
from collections import defaultdict
from datetime import datetime
from functools import cache

import pyarrow.parquet as pq


class Tables:
    """Read the tables in a landing directory as lists of dicts."""

    def __init__(self, folder, filters=None):
        self.folder = folder
        self.rows = cache(
            lambda name: pq.read_table(
                f"{folder}/{name}.parquet", filters=filters
            ).to_pylist()
        )

    def _current(self, table, id_column, source_column, feed):
        rows = sorted(
            (row for row in self.rows(table) if row["feed"] == feed),
            key=lambda row: row[id_column],
        )
        latest_by_source = {row[source_column]: row for row in rows}
        latest_rows = (
            row for row in rows if latest_by_source[row[source_column]] is row
        )
        return {
            row[source_column]: row["payload"]
            for row in latest_rows
            if not has_failed(row["payload"])
        }

    def texts(self, feed):
        files = self._current("text_files", "file_id", "file_path", feed)
        return {
            path: text.removeprefix("\N{BYTE ORDER MARK}")
            for path, text in files.items()
        }

    def pages(self, feed):
        """Return the latest response per request key in arrival order, omitting keys whose latest response failed."""
        return self._current("api_responses", "response_id", "request_key", feed)

    def documents(self, feed):
        return parse_valid_documents(self.pages(feed))

    def latin1(self, feed):
        files = self._current("binary_files", "file_id", "file_path", feed)
        return {path: content.decode("latin-1") for path, content in files.items()}

    def archives(self, feed):
        for path, content in self._current(
            "binary_files", "file_id", "file_path", feed
        ).items():
            if zipfile.is_zipfile(io.BytesIO(content)):
                archive = zipfile.ZipFile(io.BytesIO(content))
                yield path, {
                    name: archive.read(name)
                    for name in archive.namelist()
                    if not name.endswith("/")
                }

    def sheets(self, feed, **dialect):
        """Yield each CSV file's path, header and rows, padding short rows with None."""
        for path, text in self.texts(feed).items():
            header, *rows = records(text, **dialect)
            yield path, header, [
                row + [None] * (len(header) - len(row)) for row in rows
            ]

    def lines(self, feed, **dialect):
        """Yield the file path and a dict keyed by column name for each CSV row."""
        for path, header, rows in self.sheets(feed, **dialect):
            yield from ((path, dict(zip(header, row))) for row in rows)

    def latest(self, table, key_columns, version_column):
        rows = sorted(self.rows(table), key=lambda row: row[version_column])
        return list(
            {
                tuple(row[column] for column in key_columns.split()): row
                for row in rows
            }.values()
        )


def has_failed(payload):
    return not payload or "<h1>503" in str(payload)


def parse_valid_documents(texts):
    documents = {}
    for key, text in texts.items():
        try:
            documents[key] = json.loads(text)
        except json.JSONDecodeError:
            continue
    return documents


def records(text, skip=0, **dialect):
    body = "\n".join(text.split("\n")[skip:])
    reader = csv.reader(io.StringIO(body, newline=""), **dialect)
    return [[cell.strip() or None for cell in row] for row in reader if row]


def number(text):
    return float(text) if text and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def integer(text):
    return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None


def german(text):
    if text and re.fullmatch(r"-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?", text):
        return float(text.replace(".", "").replace(",", "."))
    return None


def time(text, fmt="%Y-%m-%d %H:%M:%S"):
    try:
        return datetime.strptime(text or "", fmt)
    except ValueError:
        return None


def day(text, fmt="%Y-%m-%d"):
    return time(text, fmt) and time(text, fmt).date()


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def first_value_by_key(pairs):
    return {key: values[0] for key, values in grouped(pairs).items()}


def known(values):
    return [value for value in values if value is not None]


def total(values):
    values = known(values)
    return sum(values) if values else None


def mean(values):
    values = known(values)
    return sum(values) / len(values) if values else None


def times(left, right):
    return None if left is None or right is None else left * right
