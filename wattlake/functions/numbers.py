"""Strict number parsing. Strings in an unsupported format (``-``, ``n.a.``, ``1e3``) parse as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.text import column, evaluate_once

INTEGER_PATTERN = r"-?\d+"
NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"
GERMAN_NUMBER_PATTERN = r"-?(?:\d{1,3}(?:\.\d{3})+|\d+)(?:,\d+)?"


def _null_unless_matches(text: str | Column, pattern: str) -> Column:
    text = column(text)
    return F.when(text.rlike(rf"^{pattern}\z"), text)


def number(text: str | Column) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double."""
    return _null_unless_matches(text, NUMBER_PATTERN).cast("double")


def whole_number(text: str | Column) -> Column:
    """Parse digits with an optional minus sign as a bigint, returning null on overflow."""
    return _null_unless_matches(text, INTEGER_PATTERN).try_cast("bigint")


def small_whole_number(text: str | Column) -> Column:
    """Parse like :func:`whole_number`, but return an int."""
    return _null_unless_matches(text, INTEGER_PATTERN).try_cast("int")


def german_number(text: str | Column) -> Column:
    """Parse a number with a decimal comma and optional dots as thousands separators: ``1.200,5`` becomes 1200.5."""
    digits = F.replace(_null_unless_matches(text, GERMAN_NUMBER_PATTERN), F.lit("."))
    return F.replace(digits, F.lit(","), F.lit(".")).cast("double")


def german_range(text: str | Column) -> Column:
    """Parse a range such as ``2,5 - 5``, ``bis 5`` or ``5`` into a struct of ``form``, ``first`` and ``last``.

    ``form`` is ``-`` for two numbers. For a single number, it is the preceding word or symbol, which may be empty.
    ``first`` and ``last`` are null for any other input.
    """
    pattern = rf"^(?:([\p{{L}}<>]*)\s*({GERMAN_NUMBER_PATTERN})|({GERMAN_NUMBER_PATTERN})\s*(-)\s*({GERMAN_NUMBER_PATTERN}))\z"
    parts = F.split(
        F.regexp_replace(
            _null_unless_matches(text, pattern), pattern, "$1$4;$2$3;$2$5"
        ),
        ";",
    )

    def to_range_struct(parts: Column) -> Column:
        first = german_number(parts[1])
        last = german_number(parts[2])
        return F.struct(
            parts[0].alias("form"), first.alias("first"), last.alias("last")
        )

    return evaluate_once(parts, to_range_struct)
