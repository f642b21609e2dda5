"""Extract text, table cells and option values from HTML pages."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.text import column, empty_as_null, trimmed

ATTRIBUTES_PATTERN = r'(?:[^>"]++|"[^"]*+")*+'
TAG_PATTERN = rf"(?s)<!--.*?-->|<[/!]?[a-zA-Z]{ATTRIBUTES_PATTERN}>"


def plain_text(html: str | Column) -> Column:
    """Strip tags, decode entities and replace non-breaking spaces with regular spaces."""
    text = F.regexp_replace(html, TAG_PATTERN, "")
    escaped = F.replace(text, F.lit("&apos;"), F.lit("&#39;"))
    # Use the decoder bundled with Spark to avoid serializing text to a Python worker.
    decoded = F.try_reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        escaped,
    )
    return F.replace(
        F.coalesce(F.when(column(html).contains("&"), decoded), text),
        F.lit("\u00a0"),
        F.lit(" "),
    )


def extract_text_lines(html: str | Column) -> Column:
    """Return the trimmed, non-empty lines of a page's plain text."""
    return F.array_remove(
        F.transform(F.split(plain_text(html), r"[\r\n]+"), trimmed), ""
    )


def extract_first_table(html: str | Column) -> Column:
    """Return the inner HTML of a page's first table, or null if there is none."""
    return empty_as_null(
        F.regexp_extract(
            html, rf"(?i)<table\b{ATTRIBUTES_PATTERN}>((?:[^<]++|<(?!/table\b))*+)", 1
        )
    )


def _extract_elements(html: Column, tag: str, stop_tag_pattern: str) -> Column:
    return F.regexp_extract_all(
        html,
        F.lit(
            rf"(?i)<{tag}\b{ATTRIBUTES_PATTERN}>((?:[^<]++|<(?!/?{stop_tag_pattern}\b))*+)"
        ),
        1,
    )


def extract_table_rows(table: str | Column, n_cells: int) -> Column:
    """Return the inner HTML of the table rows that have exactly ``n_cells`` data cells."""
    rows = _extract_elements(column(table), "tr", "tr")
    return F.filter(
        rows, lambda row: F.regexp_count(row, F.lit(r"<[tT][dD]\b")) == n_cells
    )


def row_cells(row: Column) -> Column:
    """Return the trimmed text of each data cell in a table row."""
    return F.transform(
        _extract_elements(row, "td", "t[dh]"), lambda cell: trimmed(plain_text(cell))
    )


def extract_option_values(html: str | Column, css_class: str) -> Column:
    """Return the non-empty option values inside the first element with the class ``css_class``."""
    class_pattern = rf'\sclass="(?:[^"]*\s)?(?-i:{re.escape(css_class)})(?:\s[^"]*)?"'
    element = F.regexp_extract(
        html,
        rf"(?is)<(\w++)[^>]*?{class_pattern}{ATTRIBUTES_PATTERN}>(.*?)(?:</\1\s*>|\z)",
        2,
    )
    return F.regexp_extract_all(
        element, F.lit(r'(?i)<option\b[^>]*?\svalue="([^"]+)"'), 1
    )
