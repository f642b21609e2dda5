"""One run of a load job: where it reads, what it still has to load and what it rejects."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cache, cached_property, reduce, wraps
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.times import moment
from wattlake.operators.keys import join_null_safe, unseen, exclude_values
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.plans.ledgers import (
    UNBOUNDED_RANGE,
    DOWNLOADS,
    LANDED_FILE_SCHEMA,
    LANDED_FILES,
    SERIES_WATERMARKS,
    Arrivals,
    TimeRange,
    get_effective_downloads,
    merge_ranges,
    in_time_ranges,
)
from wattlake.session import materialize, create_literal_df
from wattlake.sources.landing import (
    TEXT_FILES,
    DownloadLog,
    Landing,
    is_failed_download,
    usable,
)
from wattlake.warehouse.merging import delete_by_keys
from wattlake.warehouse.store import Dataset, Table, Transaction

log = logging.getLogger(__name__)

REJECTED = Table("rejected", key=("feed", "source", "line_no", "reason"))
LATE_ROWS_MESSAGE = "rows came too late"


class Load(Transaction):
    """A transaction that fills a dataset from a landing zone.

    What the job cannot use goes to the dataset's ``rejected`` table instead of stopping it.
    ``now`` is the run's time in UTC, and ``recreate`` forces one-time loads to run again. Series
    that land as rows are loaded only for the ``times`` of this run. The ledgers change together
    with the tables, so a stopped run is simply done again.
    """

    def __init__(
        self,
        landing: Landing,
        stored: Dataset,
        now: datetime | None = None,
        recreate: bool = False,
        times: TimeRange = UNBOUNDED_RANGE,
    ):
        super().__init__(stored)
        self.landing = landing
        self.now = now or datetime.now(UTC).replace(tzinfo=None)
        self.recreate = recreate
        self.times = times
        self._entries: dict[Table, list[DataFrame]] = defaultdict(list)
        self._file_stamps = cache(landing.file_stamps)

    def report(self, feed: str | Column, rows: DataFrame, reason: str | Column) -> None:
        """Record rows, which have a ``source`` and perhaps a ``line_no``, as rejected."""
        line_no = F.col("line_no") if "line_no" in rows.columns else F.lit(None)
        columns = (F.lit(feed), F.col("source"), line_no.cast("bigint"), F.lit(reason))
        self._entries[REJECTED].append(rows.select(*columns).toDF(*REJECTED.key))

    def report_late(
        self, table: Table, passed: DataFrame, source: str, among: Column | str = "true"
    ) -> None:
        """Report each ``source`` that has gained or corrected rows which a resumed load has ``passed`` over.

        The table's stored rows are limited to those ``among`` the passed range. Only a count and a
        checksum per source are compared, so no rows are shuffled.
        """

        def summary(rows: DataFrame, *names: str) -> DataFrame:
            checksum = F.sum(F.xxhash64(*passed.columns).cast("decimal(19, 0)"))
            return (
                rows.groupBy(source).agg(F.count("*"), checksum).toDF("source", *names)
            )

        stored = summary(self.stored.read(table).filter(among), "n_stored", "stored")
        compared = join_null_safe(
            summary(passed, "n_landed", "landed"), stored, ["source"], "left"
        )
        self.report(
            table.name,
            compared.filter(
                "stored is null or n_landed >= n_stored and landed != stored"
            ),
            LATE_ROWS_MESSAGE,
        )

    def usable(self, feed: str, downloads: DataFrame) -> DataFrame:
        """Text downloads without the failed ones, which are reported."""
        self.report(feed, downloads.filter(is_failed_download()), "failed download")
        return usable(downloads)

    def texts(self, feed: str) -> DataFrame:
        """The feed's usable text files."""
        return self.usable(feed, self.landing.texts(feed))

    def accept(self, feed: str | Column, parsed: DataFrame) -> DataFrame:
        """The rows whose ``rejected`` reason is null. The others are reported; both are parsed once."""
        return self.accept_stored(feed, self.shared(parsed))

    def accept_stored(self, feed: str | Column, parsed: DataFrame) -> DataFrame:
        """Like :meth:`accept`, for rows that lie in files already and so need no cache."""
        self.report(feed, parsed.filter("rejected is not null"), F.col("rejected"))
        return parsed.filter("rejected is null").drop("rejected")

    def _entries_of(self, ledger: Table, table: Table) -> DataFrame | None:
        if ledger not in self.stored or table not in self.stored:
            return None
        entries = (
            get_effective_downloads(self.stored)
            if ledger == DOWNLOADS
            else self.stored.read(ledger)
        )
        return entries.filter(F.col("target") == table.name).drop("target")

    def changed_files(
        self,
        feeds: Sequence[str],
        *tables: Table,
        log: DownloadLog = TEXT_FILES,
        cached: bool = False,
    ) -> DataFrame:
        """The usable downloads, with their ``feed``, that are new to the tables or replace loaded ones.

        The rows of replaced downloads are withdrawn from the tables by their ``file_path``, also if
        the new download has failed. A job that needs the downloads several times asks for them
        ``cached``. The ledger is then filled from that cache too, so the payloads are read only once.
        """
        files = union_with_schema_merge(
            self.landing.current(feed, log).withColumn("feed", F.lit(feed))
            for feed in feeds
        )
        has_failed = (
            is_failed_download()
            if ("payload", "string") in files.dtypes
            else F.length("payload") == 0
        )
        replaced = create_literal_df(self.spark, [], "source string, replaces boolean")
        if any(table in self.stored for table in tables):
            files, replaced = self._due(files, tables)
        if cached:
            files = self.shared(files.withColumn("failed", has_failed))
            has_failed = F.col("failed")
            entries = files.select("feed", "source", "serial", "failed")
        else:
            entries = self.shared(
                files.select("feed", "source", "serial", has_failed.alias("failed"))
            )
        entries = entries.join(replaced, "source", "left").fillna(False, "replaces")
        self.report(F.col("feed"), entries.filter("failed"), "failed download")
        self.report(
            F.col("feed"), entries.filter("failed and replaces"), "rows withdrawn"
        )
        stamped = entries.withColumns(
            {"target": F.lit(tables[0].name), "version": F.lit(self.stored.version + 1)}
        )
        self._entries[DOWNLOADS].append(stamped)
        return files.filter(~has_failed).drop("failed")

    def _due(
        self, files: DataFrame, tables: Sequence[Table]
    ) -> tuple[DataFrame, DataFrame]:
        """The files whose source has a newer download than the ledger knows, and those sources that it has seen."""
        listed = files.select("feed", "source", "serial")
        if (loaded := self._entries_of(DOWNLOADS, tables[0])) is None:
            # Tables without a ledger, such as copies, may hold rows of any download.
            loaded = listed.withColumns({"serial": F.lit(None), "version": F.lit(0)})
        compared = listed.join(
            loaded.withColumnRenamed("serial", "loaded"), ["feed", "source"], "left"
        )
        is_due = F.bool_or(F.expr("loaded is null or serial > loaded")).alias("is_due")
        firsts = (F.min(name).alias(name) for name in ("serial", "version"))
        sources = self.shared(compared.groupBy("source").agg(is_due, *firsts))
        first_serial, first_version = (
            sources.filter("is_due").select(F.min("serial"), F.min("version")).first()
        )
        replaced = sources.filter("is_due and version is not null").select(
            "source", F.lit(True).alias("replaces")
        )
        if first_version is not None:
            paths = materialize(replaced.select(F.col("source").alias("file_path")))
            for table in tables:
                delete_by_keys(
                    self, table, paths, among=self.stored.written_from(first_version)
                )
        if first_serial is None:
            return files.limit(0), replaced
        is_recent = F.col("serial") >= first_serial
        unchanged = (
            listed.filter(is_recent)
            .join(sources.filter("not is_due"), "source", "left_semi")
            .select("source")
        )
        return exclude_values(files.filter(is_recent), unchanged), replaced

    @cached_property
    def _landed_files(self) -> list[dict]:
        return (
            self.stored.read(LANDED_FILES).toArrow().to_pylist()
            if LANDED_FILES in self.stored
            else []
        )

    def arrivals(
        self,
        table: Table,
        landed: str,
        time: str | None,
        wanted: Column | str = "true",
        limits: TimeRange = UNBOUNDED_RANGE,
        evolving: bool = False,
        series: Sequence[str] = (),
    ) -> Arrivals | None:
        """The ``wanted`` rows of a landed table that ``table`` has yet to see; None if no file holds any.

        Of rows with a ``time``, only those within both this run's times and the ``limits`` are due.
        If ``series`` names columns, the rows are counted by them, and ``wanted`` may test no others.
        Tables that have yet to see the same files and times share one pass for that count.
        """
        span = (
            (max(self.times[0], limits[0]), min(self.times[1], limits[1]))
            if time
            else UNBOUNDED_RANGE
        )
        entries = [
            entry for entry in self._landed_files if entry["target"] == table.name
        ]
        taken = {
            (entry["path"], entry["stamp"]): merge_ranges(entry["ranges"])
            for entry in entries
        }
        due, changes = defaultdict(list), []
        for path, stamp in self._file_stamps(landed).items():
            before = taken.get((path, stamp), ())
            if (after := merge_ranges([*before, span])) != before:
                due[before].append(path)
                changes.append((table.name, path, stamp, after))
        if not due and table in self.stored:
            return None
        self._entries[LANDED_FILES].append(
            create_literal_df(self.spark, changes, LANDED_FILE_SCHEMA)
        )

        new = union_with_schema_merge(
            self.landing.rows_in(landed, paths, evolving).filter(
                in_time_ranges(time, [span]) & ~in_time_ranges(time, before)
            )
            for before, paths in (due or {(): []}).items()
        )
        covered = self.landing.table(landed).filter(
            in_time_ranges(time, merge_ranges(chain([span], *set(taken.values()))))
        )
        loaded = merge_ranges(chain(*set(taken.values())))
        alike = next(
            (
                before
                for before, paths in due.items()
                if len(paths) == len(self._file_stamps(landed))
            ),
            (),
        )
        counts = self._counted(table, new, series).filter(wanted) if series else None
        return Arrivals(
            new.filter(wanted),
            covered.filter(wanted),
            time,
            not taken,
            loaded,
            alike,
            counts,
        )

    def _counted(
        self, table: Table, rows: DataFrame, series: Sequence[str]
    ) -> DataFrame:
        """The ``n_rows`` per series and period, cached unless an earlier job has asked for the same."""
        periods = rows.groupBy(
            *series, table.period().cast("timestamp_ntz").alias(table.time)
        )
        counts = periods.agg(F.count("*").alias("n_rows"))
        return (
            counts
            if any(map(counts.sameSemantics, self._cached))
            else self.shared(counts)
        )

    def only_extends(self, table: Table, arrivals: Arrivals) -> bool:
        """Whether the unseen rows are all that has landed for their times, and the table has none of those times.

        That is so when a run widens the loaded range. Its rows can then be appended without any comparison.
        Stored times are read only if the stored periods reach beyond the loaded range.
        """
        periods = {part.period for part in self.stored.parts(table) if part.period}
        for begin, end in arrivals.loaded_alike:
            if all(
                begin <= datetime.fromisoformat(period)
                and period < table.period_of(end)
                for period in periods
            ):
                return True
        return bool(arrivals.loaded_alike) and all(
            any(begin <= first and latest < end for begin, end in arrivals.loaded_alike)
            for first, latest in self.stored.time_ranges(table).values()
        )

    def resume(self, table: Table, rows: DataFrame, source: str) -> DataFrame:
        """The rows from each member's latest stored time on whose keys are not stored yet.

        The latest time is taken up again because a load may have ended with only some of its rows.
        A ``source`` with new or corrected rows before that time is reported.
        """
        starts = {
            member: latest
            for member, (_, latest) in self.stored.time_ranges(table).items()
        }
        if not starts:
            return rows
        name, time = table.member(), F.col(table.time)
        ranges = [
            (name == member) & (time >= moment(start))
            for member, start in starts.items()
        ]
        due = reduce(or_, ranges, ~name.isin(list(starts)))
        self.report_late(table, rows.filter(~due), source, among=~due)
        last_periods = {
            (member, table.period_of(start)) for member, start in starts.items()
        }
        overlap = (
            self.stored.only(lambda part: (part.member, part.period) in last_periods)
            .read(table)
            .filter(due)
        )
        return unseen(rows.filter(due), overlap, table.key)

    def append_beyond(
        self, table: Table, rows: DataFrame, series: str, mark: Column | None = None
    ) -> None:
        """Append the rows beyond the stored ones of their own series, by time or by a ``mark`` derived from it.

        A series that has gained rows for times that it has already passed is reported.
        """
        mark = (F.col(table.time) if mark is None else mark).cast("timestamp_ntz")

        def marks_of(dataset: Dataset) -> DataFrame:
            by_series = dataset.read(table).groupBy(F.col(series).alias("series"))
            return by_series.agg(
                F.max(mark).alias("reached"), F.count("*").alias("n_rows")
            )

        marks = []
        if self.stored.parts(table):
            entries = self._entries_of(SERIES_WATERMARKS, table)
            marks.append(
                materialize(marks_of(self.stored)) if entries is None else entries
            )
            compared = rows.join(
                marks[0].withColumnRenamed("series", series), series, "left"
            )
            passed = (
                compared.filter(mark <= F.col("reached"))
                .groupBy(F.col(series).alias("source"), "n_rows")
                .count()
            )
            self.report(table.name, passed.filter("count > n_rows"), LATE_ROWS_MESSAGE)
            rows = compared.filter(
                F.col("reached").isNull() | (mark > F.col("reached"))
            ).select(*rows.columns)
        self.append(table, rows)
        if (written := self.staged().since(self.stored)).parts(table):
            totals = (
                union_with_schema_merge([*marks, marks_of(written)])
                .groupBy("series")
                .agg(F.max("reached"), F.sum("n_rows"))
            )
            entries = totals.toDF("series", "reached", "n_rows").withColumn(
                "target", F.lit(table.name)
            )
            self._entries[SERIES_WATERMARKS].append(entries)

    def _commit(self) -> None:
        for table, parts in self._entries.items():
            entries = union_with_schema_merge(parts)
            if table == REJECTED and table in self.stored:
                entries = unseen(entries, self.stored.read(table), table.key)
            if table in (LANDED_FILES, SERIES_WATERMARKS):
                self.upsert(table, entries)
            elif table not in self.stored or not self.shared(entries).isEmpty():
                self.append(table, entries.hint("rebalance"))
        super()._commit()


type Job = Callable[[Load], None]


def load_once(table: Table) -> Callable[[Job], Job]:
    """Mark a one-time load: it is skipped while ``table`` has rows, unless told to recreate."""

    def decorate(job: Job) -> Job:
        @wraps(job)
        def guarded(load: Load) -> None:
            if load.recreate or not load.stored.has_rows(table):
                job(load)
            else:
                log.info(
                    "Skipping %s: table %s already has rows.", job.__name__, table.name
                )

        return guarded

    return decorate


def run(
    landing: Landing,
    stored: Dataset,
    *jobs: Job,
    now: datetime | None = None,
    recreate: bool = False,
    times: TimeRange = UNBOUNDED_RANGE,
) -> Dataset:
    """Run jobs as one transaction and return the dataset's new version."""
    with Load(landing, stored, now, recreate, times) as load:
        for job in jobs:
            job(load)
    return load.result


def load_into(
    spark: SparkSession,
    landing_dir: str,
    target: str | None,
    *jobs: Job,
    now: datetime | None = None,
) -> Dataset:
    """Run jobs into the dataset at ``target``, going on from what it holds, or into a new scratch dataset."""
    return run(
        Landing(spark, landing_dir),
        Dataset.open_or_scratch(spark, target),
        *jobs,
        now=now,
    )
