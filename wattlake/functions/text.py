"""Helpers for cleaning strings and normalizing headers and labels into identifiers."""

import re
from collections.abc import Callable, Container, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"


def column(value: str | Column) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and other punctuation are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str | None) -> str:
    """Format a string as an escaped SQL literal, for statements that do not support parameters."""
    return "null" if text is None else "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def trimmed(text: str | Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def empty_as_null(text: str | Column) -> Column:
    """Replace empty strings with null."""
    text = column(text)
    return F.when(text != "", text)


def replace_all(text: str | Column, replacements: Mapping[str, str]) -> Column:
    """Apply the replacements in order. For a few characters this is much faster than ``translate``."""
    text = column(text)
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def identifier(text: str | Column, remove: str = "", underscore: str = " ") -> Column:
    """Build a lowercase identifier: drop the characters in ``remove``, then replace those in ``underscore`` with ``_``."""
    cleaned = F.trim(replace_all(text, dict.fromkeys(remove, ""))) if remove else text
    return F.lower(replace_all(cleaned, dict.fromkeys(underscore, "_")))


def make_unique_name(base_name: str, existing_names: Container[str]) -> str:
    """Return ``base_name``, adding a numeric suffix if it is empty or its lowercase form is in ``existing_names``."""
    name, suffix = base_name, 1
    while not name or name.lower() in existing_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name


def lookup(key: str | Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), column(key))


def path_part(path: str | Column, position: int) -> Column:
    """Extract a segment of a slash-separated path or request key. Positions start at 1, or at -1 from the end."""
    return F.split_part(path, F.lit("/"), F.lit(position))
