"""Helpers for parsing and bucketing timestamps.

Every timestamp in the warehouse is a ``timestamp_ntz``. These functions never use Spark's
time-zone-aware timestamp type, so results do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.text import column

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"


def moment(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the Python process's time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def iso_time(
    text: str | Column, form: str = f"{ISO_DATE_PATTERN} {TIME_PATTERN}"
) -> Column:
    """Parse an ISO timestamp. Return null if it does not fully match ``form`` or is invalid, such as 30 February."""
    text = column(text)
    return F.when(text.rlike(rf"^(?:{form})\z"), text).try_cast("timestamp_ntz")


def iso_midnight(text: str | Column) -> Column:
    """Parse a ``yyyy-mm-dd`` string as a timestamp at midnight, or return null if invalid."""
    return iso_time(text, ISO_DATE_PATTERN)


def iso_date(text: str | Column) -> Column:
    """Parse a ``yyyy-mm-dd`` string as a date, or return null if invalid."""
    return iso_midnight(text).cast("date")


def day_first_time(text: str | Column, clock: str = r" \d\d:\d\d") -> Column:
    """Parse ``dd.mm.yyyy`` followed by the ``clock`` pattern as a timestamp, or return null if invalid."""
    text = column(text)
    year = F.substring(text, 7, 4)
    month = F.substring(text, 4, 2)
    day = F.substring(text, 1, 2)
    iso_text = F.concat(
        year, F.lit("-"), month, F.lit("-"), day, F.substr(text, F.lit(11))
    )
    return F.when(text.rlike(rf"^\d\d\.\d\d\.\d{{4}}{clock}\z"), iso_text).try_cast(
        "timestamp_ntz"
    )


def day_first_date(text: str | Column) -> Column:
    """Parse a ``dd.mm.yyyy`` string as a date, or return null if invalid."""
    return day_first_time(text, clock="").cast("date")


def add_intervals(
    start: Column, n_intervals: str | Column, interval: timedelta
) -> Column:
    """Add a whole number of intervals to ``start``."""
    return start + F.lit(interval) * column(n_intervals)


def from_epoch(count: str | Column, unit: timedelta = SECOND) -> Column:
    """Convert ``count`` units since the Unix epoch to a UTC timestamp. Return null outside the years 1 to 9999."""
    in_range = column(count).between(
        (datetime.min - EPOCH) // unit, (datetime.max - EPOCH) // unit
    )
    return F.when(in_range, add_intervals(moment(EPOCH), count, unit))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in whole seconds."""
    return (column(end) - column(start)).cast("bigint")


def day_of(timestamp: str | Column) -> Column:
    """Return the calendar date of a timestamp."""
    return column(timestamp).cast("date")


def time_bucket(timestamp: str | Column, width: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its bucket. Buckets are aligned to the Unix epoch."""
    width_seconds, remainder = divmod(width, SECOND)
    if width_seconds < 1 or remainder:
        raise ValueError(
            f"A bucket is a positive number of whole seconds wide, not {width}."
        )
    epoch_seconds = (
        F.unix_date(day_of(timestamp)).cast("bigint") * 86400 + F.hour(timestamp) * 3600
    )
    if width_seconds % 3600:
        epoch_seconds += F.minute(timestamp) * 60 + F.second(timestamp)
    return add_intervals(
        moment(EPOCH), epoch_seconds - F.pmod(epoch_seconds, width_seconds), SECOND
    )


def to_utc(local_time: str | Column, time_zone: str) -> Column:
    """Convert a local time to UTC. Ambiguous times resolve to their first occurrence."""
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), column(local_time))


def is_ambiguous_time(local_time: str | Column, time_zone: str) -> Column:
    """Check whether a local time falls in the hour that repeats when daylight saving time ends."""
    local_time = column(local_time)
    return (
        seconds_between(
            to_utc(local_time, time_zone), to_utc(local_time + HOUR, time_zone)
        )
        > 3600
    )
