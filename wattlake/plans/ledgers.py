"""Ledgers that track a dataset's load state. Updates read these instead of the data tables to detect new input."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.times import DAY, day_of, moment
from wattlake.operators.keys import collect_few, latest
from wattlake.warehouse.store import MAX_PARTS, Dataset, Table

# One row per download loaded into a table. For each source, the highest serial takes precedence.
DOWNLOADS = Table("download_ledger", lookup=("target", "source"))
# One row per landed data file loaded into a table, with the time ranges loaded from it.
LANDED_FILES = Table("file_ledger", key=("target", "path"))
LANDED_FILE_SCHEMA = (
    "target string, path string, stamp string, ranges array<array<timestamp_ntz>>"
)
# The high watermark and row count of each series in a table.
SERIES_WATERMARKS = Table("series_ledger", key=("target", "series"))
LEDGERS = (DOWNLOADS, LANDED_FILES, SERIES_WATERMARKS)

# A half-open interval: [start, end).
type TimeRange = tuple[datetime, datetime]
UNBOUNDED_RANGE = (datetime.min, datetime.max)


def merge_ranges(ranges: Iterable[TimeRange]) -> tuple[TimeRange, ...]:
    """Merge overlapping and adjacent ranges, drop empty ones and return the result sorted."""
    merged: list[TimeRange] = []
    for start, end in sorted(map(tuple, ranges)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        elif start < end:
            merged.append((start, end))
    return tuple(merged)


def overlaps(time_range: TimeRange, ranges: Iterable[TimeRange]) -> bool:
    """Return whether ``time_range`` overlaps any of the ranges."""
    return any(start < time_range[1] and time_range[0] < end for start, end in ranges)


def in_time_ranges(time_col: str | None, ranges: Iterable[TimeRange]) -> Column:
    """Build a predicate that checks whether ``time_col`` falls within any of the ranges."""

    def build_range_filter(start: datetime, end: datetime) -> Column:
        if (start, end) == UNBOUNDED_RANGE:
            return F.lit(True)
        return (F.col(time_col) >= moment(start)) & (F.col(time_col) < moment(end))

    return reduce(or_, (build_range_filter(*bounds) for bounds in ranges), F.lit(False))


def get_effective_downloads(dataset: Dataset) -> DataFrame:
    """Return the latest download ledger entry for each ``target`` table, ``feed`` and ``source``."""
    return latest(
        dataset.read(DOWNLOADS),
        ["target", "feed", "source"],
        F.struct("serial", "version"),
    )


@dataclass(frozen=True)
class Arrivals:
    """The input to an incremental load of a table.

    ``unseen`` holds the landed rows not yet processed, and ``covered`` holds all landed rows in the
    time ranges of this or any earlier load.

    ``loaded`` holds the time ranges already loaded from any landed file; every covered row outside
    them is unseen. ``loaded_alike`` holds them only if they are identical for every file. ``counts``,
    if requested, has the unseen ``n_rows`` per series and period, timestamped with the period start.
    """

    unseen: DataFrame
    covered: DataFrame
    time: str | None
    is_first_load: bool
    loaded: tuple[TimeRange, ...] = ()
    loaded_alike: tuple[TimeRange, ...] = ()
    counts: DataFrame | None = None

    def whole_days(self) -> DataFrame:
        """Return all covered rows for the days that have at least one unseen row."""
        if self.is_first_load:
            return self.covered
        days = [
            day
            for (day,) in collect_few(
                self.unseen.select(day_of(self.time)).distinct(), MAX_PARTS, "days"
            )
        ]
        # The range predicate enables file skipping, which the list of days alone does not.
        range_filter = in_time_ranges(
            self.time, [(min(days), max(days) + DAY)] if days else []
        )
        return self.covered.filter(range_filter & day_of(self.time).isin(days))
