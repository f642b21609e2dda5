"""Readers for delimited text whose schema varies between files.

Spark's CSV reader applies one schema to all files and reads only from a file system. Here each
file has its own header, so records are parsed into arrays of cells. Declared fields are selected by
positions resolved once per file, and dynamic columns are unpivoted into rows.
Everything runs as JVM expressions.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import WHITESPACE, empty_as_null, trimmed
from wattlake.operators.reshape import explode_distributed


@dataclass(frozen=True)
class Dialect:
    """Format options for a feed's delimited files."""

    separator: str = ","
    quote: str | None = '"'
    preamble_lines: int = 0
    preamble_prefix: str | None = None
    header: bool = True

    @property
    def _preamble(self) -> str:
        line = r"[^\n]*+(?:\n|\z)"
        comments = (
            f"(?:{re.escape(self.preamble_prefix)}{line})*+"
            if self.preamble_prefix
            else ""
        )
        return rf"^\uFEFF?(?:{line}){{{self.preamble_lines}}}+{comments}"

    @property
    def _cell(self) -> str:
        unquoted_pattern = rf"[^{self.separator}\n]*+"
        if not self.quote:
            return unquoted_pattern
        quote = self.quote
        return f"(?: *+{quote}(?:[^{quote}]++|{quote}{quote})*+{quote})?+{unquoted_pattern}"

    @property
    def _record(self) -> str:
        return f"{self._cell}(?:{re.escape(self.separator)}{self._cell})*+"

    def first_record(self, text: Column) -> Column:
        return F.regexp_extract(text, f"{self._preamble}({self._record})", 1)

    def records(self, text: Column) -> Column:
        """Split the text after the preamble into records, preserving line breaks inside quotes."""
        body = F.regexp_replace(text, self._preamble, "")
        if not self.quote:
            return F.split(body, "\n")
        matches = F.regexp_extract_all(body, F.lit(rf"({self._record})(?:\n|\z)"), 1)
        return F.when(text.contains(self.quote), matches).otherwise(F.split(body, "\n"))

    def cells(self, record: Column) -> Column:
        """Parse a record into unquoted, trimmed cells. Most records take the fast path of a plain split."""
        line = F.btrim(record, F.lit(WHITESPACE.replace(self.separator, "")))
        cleanup_markers = {
            self.quote,
            f" {self.separator}",
            f"{self.separator} ",
            "\t",
            "\r",
        } - {None, self.separator}
        needs_cleanup = reduce(or_, map(line.contains, sorted(cleanup_markers)))
        return F.when(needs_cleanup, self._cleaned_cells(line)).otherwise(
            F.split(line, re.escape(self.separator))
        )

    def names(self, record: Column) -> Column:
        """Parse a header record into column names, using null for unnamed columns."""
        return F.transform(self.cells(record), empty_as_null)

    def _cleaned_cells(self, record: Column) -> Column:
        separator = re.escape(self.separator)
        if not self.quote:
            return F.transform(F.split(record, separator), trimmed)
        terminated_record = F.concat(record, F.lit(self.separator))
        matches = F.regexp_extract_all(
            terminated_record, F.lit(f"({self._cell}){separator}"), 1
        )
        return F.transform(
            F.transform(matches, trimmed), lambda text: self._unquoted(text)
        )

    def _unquoted(self, text: Column) -> Column:
        inner = F.substr(text, F.lit(2), F.length(text) - 2)
        inner = trimmed(F.replace(inner, F.lit(2 * self.quote), F.lit(self.quote)))
        return F.when(
            text.startswith(self.quote) & text.endswith(self.quote), inner
        ).otherwise(text)


CSV = Dialect()


class Field(NamedTuple):
    """A declared feed column and its parser.

    ``found_at`` is a header name, a tuple of candidate names in priority order, or a 1-based position.
    """

    found_at: str | tuple[str, ...] | int
    parse: Callable[[Column], Column] = empty_as_null

    def position(self) -> Column:
        if isinstance(self.found_at, int):
            return F.lit(self.found_at)
        return (
            header_position(self.found_at)
            if isinstance(self.found_at, str)
            else header_position(*self.found_at)
        )


def header_position(*names: str) -> Column:
    """Return the 1-based position of the first of ``names`` present in ``header``, or null if none is."""
    return F.coalesce(
        *(F.nullif(F.array_position("header", name), F.lit(0)) for name in names)
    ).cast("int")


def headers_after(position: int | Column) -> Column:
    """Return ``header`` with the names up to and including the 1-based ``position`` set to null."""
    return F.transform("header", lambda name, index: F.when(index >= position, name))


def cell_at(position: int | Column) -> Column:
    """Return the cell text at the 1-based ``position``, or null if the record is too short."""
    return F.get("cells", position - 1)


def read_headers(df: DataFrame, dialect: Dialect = CSV) -> DataFrame:
    """Replace each file's ``payload`` with a ``header`` array of its column names."""
    return df.withColumn("payload", dialect.first_record(F.col("payload"))).select(
        *df.drop("payload").columns, dialect.names(F.col("payload")).alias("header")
    )


def read_lines(df: DataFrame) -> DataFrame:
    """Explode each ``payload`` into one row per non-blank ``line``, with its ``line_no``."""
    df = df.withColumn("payload", Dialect(quote=None).records(F.col("payload")))
    return explode_distributed(
        df, "payload", key="source", into=("line_no", "line")
    ).filter(trimmed("line") != "")


def read_records(
    df: DataFrame,
    dialect: Dialect = CSV,
    fields: Mapping[str, Field] | None = None,
    **per_file_cols: Column,
) -> DataFrame:
    """Parse each ``payload`` into one row per non-blank record, with a typed column for each of ``fields``.

    Preserves the other input columns and adds ``header`` (if the dialect has one), ``cells``
    and ``line_no``, the 1-based record number after the header. ``per_file_cols`` adds columns that
    depend only on the file and its header; they are evaluated per file rather than per record.
    """
    fields = fields or {}
    positions = {
        f"_position_of_{name}": field.position() for name, field in fields.items()
    }
    df = df.withColumn("_records", dialect.records(F.col("payload"))).drop("payload")
    if dialect.header:
        df = df.withColumn("header", dialect.names(F.get("_records", 0)))
    records_df = explode_distributed(
        df.withColumns(per_file_cols | positions),
        "_records",
        key="source",
        skip=int(dialect.header),
        parse=dialect.cells,
        into=("line_no", "cells"),
    )
    non_blank_df = records_df.filter((F.size("cells") > 1) | (cell_at(1) != ""))
    raw_df = non_blank_df.withColumns(
        {name: cell_at(F.col(position)) for name, position in zip(fields, positions)}
    )
    return raw_df.withColumns(
        {name: field.parse(F.col(name)) for name, field in fields.items()}
    ).drop(*positions)


def melt_cells(records_df: DataFrame, parse: Callable[[Column], Column]) -> DataFrame:
    """Unpivot records into one row per cell, with its ``label`` and parsed ``value``.

    The input must have parallel ``labels`` and ``cells`` arrays. Cells with a null label are dropped.
    """
    pairs = F.inline(F.arrays_zip("labels", "cells")).alias("label", "value")
    melted_df = records_df.select(
        *records_df.drop("header", "labels", "cells").columns, pairs
    )
    return melted_df.filter("label is not null").withColumn(
        "value", parse(F.col("value"))
    )
