"""Spark column expressions for parsing and normalising URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters used only for visitor tracking.
TRACKING_PARAM_PATTERN = r"^(?:utm_\w+|fbclid|gclid|msclkid)(?:=|\z)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, 2)


def _normalize_host(url: Column) -> Column:
    """Return the host without credentials, a leading ``www``, a trailing dot or a default HTTP(S) port."""
    return F.regexp_replace(
        extract_host(url), r"(?s)^(?:.*@)?(?:www\d*\.)?|\.?(?::(?:80|443)?)?\z", ""
    )


def _normalize_path_and_query(url: Column) -> Column:
    """Resolve dot segments, remove repeated and trailing slashes, drop tracking parameters and sort the query."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    segments = F.array_remove(F.array_remove(F.split(extract_path(url), "/"), ""), ".")
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), resolve_segment
    )
    path = F.array_join(
        F.when(url.contains("/.."), resolved_segments).otherwise(segments), "/"
    )
    parameters = F.array_remove(
        F.split(F.regexp_extract(url, URL_PARTS_PATTERN, 3), "&"), ""
    )
    query = F.array_join(
        F.sort_array(
            F.filter(
                parameters, lambda parameter: ~parameter.rlike(TRACKING_PARAM_PATTERN)
            )
        ),
        "&",
    )
    return F.concat_ws("?", F.concat(F.lit("/"), path), F.nullif(query, F.lit("")))


def canonical_url(url: Column) -> Column:
    """One form for the ways to write an address, such as ``example.com/a?b=1``; null without a host."""
    return F.when(
        extract_host(url) != "",
        F.concat(_normalize_host(url), _normalize_path_and_query(url)),
    )


def sanitize_url(url: Column) -> Column:
    """Replace invalid UTF-8 and percent-encode spaces, tabs and line breaks for safe use in headers and index lines."""
    url = F.make_valid_utf8(url)
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def reversed_host(url: Column) -> Column:
    """Return the normalised host in reverse domain order, such as ``com,example,blog``, followed by any port."""
    host = _normalize_host(sanitize_url(url))
    labels = F.split(F.regexp_replace(host, r":\d+\z", ""), r"\.")
    return F.concat(
        F.array_join(F.reverse(labels), ","), F.regexp_extract(host, r":\d+\z", 0)
    )


def sort_key(url: Column) -> Column:
    """The canonical URL with its host reversed, such as ``com,example)/a?b=1``, so that a domain sorts together.

    Null, and anything else without ``://``, has the key ``)/``.
    """
    return F.concat(
        reversed_host(url), F.lit(")"), _normalize_path_and_query(sanitize_url(url))
    )
