"""Versioned datasets of Parquet tables with atomic commits.

Spark's append and overwrite modes can leave partial output when a job fails. Every write therefore
goes to a new folder, and a small version manifest then lists the folders that make up each table::

    DATASET/load_id=<id>/stored_table=physical_flow/period_start=2024-04-01/part-*.parquet
    DATASET/_versions/00000007.json

Files are never deleted or modified in place, and readers keep a consistent snapshot of the version
they opened. A dataset supports only one writer at a time.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattlake.files import Folder
from wattlake.functions.text import quoted
from wattlake.functions.times import day_of, moment
from wattlake.operators.keys import collect_few, join_null_safe, unseen
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.session import (
    run_in_parallel,
    new_scratch_path,
    create_literal_df,
    task_count_for_rows,
)

log = logging.getLogger(__name__)

ROWS_PER_FILE = 5_000_000
MAX_PARTS = 1_000_000
VERSIONS_FOLDER = "_versions"
LOAD_FOLDER_PREFIX = "load_id="
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Columns added by repartition_for_write when it assigns rows to writer tasks.
WRITER_TASK_COLUMN = "_writer_task"
WRITE_PARTITION_COLUMNS = ("period_start", WRITER_TASK_COLUMN)


@dataclass(frozen=True)
class Table:
    """Storage layout of a table.

    The table is partitioned on ``time`` at the given ``grain``: day, month or year. Files are sorted
    by ``lookup`` and time, so Parquet statistics allow data skipping. ``key`` is the primary key.
    A ``routed`` table is a group of member tables, with each row routed by its ``table_name``.
    """

    name: str
    time: str | None = None
    grain: str = "day"
    key: tuple[str, ...] = ()
    lookup: tuple[str, ...] = ()
    routed: bool = False

    @classmethod
    def from_json(cls, data: dict) -> "Table":
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in data.items()
            }
        )

    def member(self) -> Column:
        return F.col("table_name") if self.routed else F.lit(self.name)

    def period(self, time: Column | None = None) -> Column:
        """Return the partition start date for ``time``, which defaults to the table's time column."""
        if not self.time:
            return F.lit(None).cast("date")
        day = day_of(self.time if time is None else time)
        return day if self.grain == "day" else F.trunc(day, self.grain)

    def spanned_by(self, periods: Iterable[str | None]) -> Column:
        """Return a cheap range filter that excludes rows before the earliest or after the latest given period."""
        sorted_periods = sorted(filter(None, periods))
        return self.period().isNull() | (
            self.period().between(sorted_periods[0], sorted_periods[-1])
            if sorted_periods
            else False
        )

    def period_of(self, time: datetime) -> str:
        month = 1 if self.grain == "year" else time.month
        return date(
            time.year, month, time.day if self.grain == "day" else 1
        ).isoformat()


class Part(NamedTuple):
    """The partition folder created by a single write for one member table and period."""

    folder: str
    member: str
    period: str | None
    parts_in_write: int

    @property
    def write(self) -> str:
        return self.folder.partition("/")[0]


@dataclass(frozen=True)
class Segment:
    """The parts of a table that share a schema."""

    table: Table
    schema: StructType
    parts: tuple[Part, ...]

    def only(self, predicate: Callable[[Part], bool]) -> "Segment":
        return replace(self, parts=tuple(filter(predicate, self.parts)))

    def to_json(self) -> dict:
        return {
            "table": asdict(self.table),
            "schema": self.schema.jsonValue(),
            "parts": self.parts,
        }

    @classmethod
    def from_json(cls, data: dict) -> "Segment":
        parts = tuple(map(Part._make, data["parts"]))
        return cls(
            Table.from_json(data["table"]), StructType.fromJson(data["schema"]), parts
        )


@dataclass(frozen=True)
class Dataset:
    """A snapshot of a dataset at one version. ``batches`` holds each stream's last committed batch ID."""

    spark: SparkSession
    path: str
    version: int = 0
    segments: tuple[Segment, ...] = ()
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Dataset":
        """Open the latest version of the dataset at ``path``, or return an empty dataset if none exists."""
        folder = Folder(spark, path)
        versions = [
            name for name in folder.names(VERSIONS_FOLDER) if name.endswith(".json")
        ]
        if not versions:
            return cls(spark, folder.path)
        manifest = json.loads(folder.read_text(f"{VERSIONS_FOLDER}/{versions[-1]}"))
        segments = tuple(map(Segment.from_json, manifest["segments"]))
        return cls(
            spark, folder.path, manifest["version"], segments, manifest["batches"]
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Dataset":
        """Create an empty dataset in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "dataset"))

    @classmethod
    def open_or_scratch(cls, spark: SparkSession, path: str | None) -> "Dataset":
        return cls.open(spark, path) if path else cls.scratch(spark)

    @property
    def tables(self) -> dict[str, Table]:
        return {segment.table.name: segment.table for segment in self.segments}

    def __contains__(self, table: Table) -> bool:
        return table.name in self.tables

    def segments_of(self, table: Table) -> list[Segment]:
        return [
            segment for segment in self.segments if segment.table.name == table.name
        ]

    def parts(self, table: Table) -> list[Part]:
        return [part for segment in self.segments_of(table) for part in segment.parts]

    def members(self, table: Table) -> list[str]:
        """Return the member names of a routed table, or the table's own name if it is not routed."""
        return (
            sorted({part.member for part in self.parts(table)})
            if table.routed
            else [table.name]
        )

    def has_rows(self, table: Table) -> bool:
        return bool(self.parts(table)) and not self.read(table).isEmpty()

    def only(self, predicate: Callable[[Part], bool]) -> "Dataset":
        """Return a view containing only the parts that match ``predicate``."""
        return replace(
            self, segments=tuple(segment.only(predicate) for segment in self.segments)
        )

    def since(self, earlier: "Dataset") -> "Dataset":
        """Return a view of the parts written after the ``earlier`` snapshot."""
        previous_parts = {
            part for segment in earlier.segments for part in segment.parts
        }
        return self.only(lambda part: part not in previous_parts)

    def written_from(self, version: int) -> "Dataset":
        """Return a view of the parts written in ``version`` or later."""
        return self.only(lambda part: part.write >= _write_prefix(version))

    def touched_by(self, table: Table, df: DataFrame) -> "Dataset":
        """Return a view of the partitions of ``table`` affected by the rows in ``df``."""
        if not self.parts(table) or not (table.time or table.routed):
            return self
        in_range_df = df.filter(
            table.spanned_by(part.period for part in self.parts(table))
        )
        periods_df = in_range_df.select(
            table.member().alias("member"), table.period().alias("period")
        ).distinct()
        partition_keys_df = periods_df.selectExpr("member", "string(period)")
        affected_partitions = set(
            map(tuple, collect_few(partition_keys_df, MAX_PARTS, "periods"))
        )
        return self.only(lambda part: (part.member, part.period) in affected_partitions)

    def read(
        self,
        table: Table,
        member: str | None = None,
        between: tuple[datetime, datetime] | None = None,
    ) -> DataFrame:
        """Read a table, merging the schemas of all loads.

        ``member`` selects one member of a routed table. ``between`` is an inclusive time range;
        partitions outside it are pruned before file listing.
        """
        segments = self.segments_of(table)
        is_single_member = member is not None and table.routed
        if is_single_member:
            member_view = self.only(lambda part: part.member == member)
            segments = [
                segment for segment in member_view.segments_of(table) if segment.parts
            ]
        if not segments:
            raise LookupError(
                f"The dataset at {self.path} has no table {member or table.name}."
            )
        if between:
            first, last = map(table.period_of, between)
            pruned_view = replace(self, segments=segments).only(
                lambda part: first <= (part.period or "") <= last
            )
            df = union_with_schema_merge(map(self.scan, pruned_view.segments)).filter(
                F.col(table.time).between(*map(moment, between))
            )
        else:
            df = union_with_schema_merge(map(self.scan, segments))
        return df.drop("table_name") if is_single_member else df

    def scan(self, segment: Segment) -> DataFrame:
        # If all parts of a write are selected, list its load folder instead of each partition folder.
        part_counts = Counter(part.write for part in segment.parts)
        folders = {
            (
                part.write
                if part_counts[part.write] == part.parts_in_write
                else part.folder
            )
            for part in segment.parts
        }
        is_routed = segment.table.routed
        fields = [
            column
            for column in segment.schema
            if not (is_routed and column.name == "table_name")
        ]
        reader = self.spark.read.schema(
            StructType([*fields, StructField("stored_table", StringType())])
        )
        if folders:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in sorted(folders)))
        if is_routed:
            # Spark writes empty strings and nulls to the same default partition.
            df = df.withColumn("table_name", F.coalesce("stored_table", F.lit("")))
        return df.select(*map(quoted, segment.schema.names))

    def time_ranges(self, table: Table) -> dict[str, tuple[datetime, datetime]]:
        """Return each member's min and max timestamp, reading only its first and last partitions."""
        periods_by_member: dict[str, set[str]] = {}
        for part in self.parts(table):
            if part.period:
                periods_by_member.setdefault(part.member, set()).add(part.period)
        if not periods_by_member:
            return {}
        boundaries = {
            (member, agg(periods))
            for member, periods in periods_by_member.items()
            for agg in (min, max)
        }
        df = self.only(lambda part: (part.member, part.period) in boundaries).read(
            table
        )
        time_col = F.col(table.time).cast("timestamp_ntz")
        ranges_df = df.groupBy(table.member()).agg(F.min(time_col), F.max(time_col))
        return {
            member: (start, end)
            for member, start, end in collect_few(
                ranges_df, len(periods_by_member), "tables"
            )
        }


def list_datasets(spark: SparkSession, store: str) -> dict[str, Dataset]:
    """Return the datasets under a store's root folder, keyed by name."""
    datasets = {
        name: Dataset.open(spark, f"{store}/{name}")
        for name in Folder(spark, store).names()
    }
    return {name: dataset for name, dataset in datasets.items() if dataset.version}


class Transaction:
    """Context manager that commits changes to a dataset atomically.

    Writes are queued and run in parallel when the block exits; ``result`` then holds the new
    version. If the block or any write fails, the dataset is left unchanged.
    """

    def __init__(self, stored: Dataset):
        self.spark = stored.spark
        self.stored = stored
        self.result = stored
        self._next = stored
        self._writes: list[tuple[Table, DataFrame]] = []
        self._cached: list[DataFrame] = []

    def __enter__(self):
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._commit()
        finally:
            for df in reversed(self._cached):
                df.unpersist()

    def shared(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame for reuse until the transaction ends."""
        self._cached.append(df.persist())
        return df

    def append(self, table: Table, df: DataFrame) -> None:
        """Queue rows to append. Their schema may differ from that of the existing data."""
        self._writes.append((table, df))

    def declare(self, table: Table, schema: StructType) -> None:
        """Register a schema so that its columns can be read even if no stored row has them."""
        self._add(Segment(table, schema.toNullable(), ()))

    def clear(self, table: Table) -> None:
        other_segments = tuple(
            segment
            for segment in self._next.segments
            if segment.table.name != table.name
        )
        self._next = replace(self._next, segments=other_segments)

    def replace(self, table: Table, df: DataFrame) -> None:
        self.clear(table)
        self.append(table, df)

    def rewrite(
        self, table: Table, stale_parts: Collection[Part], df: DataFrame
    ) -> None:
        """Replace ``stale_parts`` with the rows in ``df``."""
        self._next = self._next.only(lambda part: part not in stale_parts)
        self.append(table, df)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``."""
        if self.stored.parts(table):
            df = self.shared(df)
        affected = self.stored.touched_by(table, df)
        stale_parts = set(affected.parts(table))
        self.rewrite(
            table,
            stale_parts,
            merge_fn(affected.read(table), df) if stale_parts else df,
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key."""
        self.merge(
            table,
            df,
            lambda old_df, new_df: union_with_schema_merge(
                [unseen(old_df, new_df, table.key), new_df]
            ),
        )

    def mark_batch(self, stream: str, batch_id: int) -> None:
        self._next = replace(
            self._next, batches=self._next.batches | {stream: batch_id}
        )

    def _add(self, new_segment: Segment) -> None:
        segments = list(self._next.segments)
        for index, segment in enumerate(segments):
            if (segment.table, segment.schema) == (
                new_segment.table,
                new_segment.schema,
            ):
                segments[index] = replace(
                    segment, parts=segment.parts + new_segment.parts
                )
                break
        else:
            segments.append(new_segment)
        self._next = replace(self._next, segments=tuple(segments))

    def staged(self) -> Dataset:
        """Flush the queued writes and return the uncommitted snapshot for use by downstream tables."""
        writes, self._writes = self._writes, []
        for segment in run_in_parallel(
            self.spark, lambda write: _write(self.stored, *write), writes
        ):
            self._add(segment)
        return self._next

    def _commit(self) -> None:
        if self.staged() == self.stored:
            return
        result = replace(self._next, version=self.stored.version + 1)
        segments = [segment.to_json() for segment in result.segments]
        manifest = {
            "version": result.version,
            "batches": result.batches,
            "segments": segments,
        }
        Folder(self.spark, result.path).create_text(
            f"{VERSIONS_FOLDER}/{result.version:08d}.json", json.dumps(manifest)
        )
        self.result = result
        log.info("Stored version %d of %s.", result.version, result.path)


def repartition_for_write(
    table: Table,
    df: DataFrame,
    hash_columns: Sequence[str],
    like: DataFrame | None = None,
    weight: Column | int = 1,
) -> DataFrame:
    """Repartition a time-partitioned table's rows into bounded-size tasks that write without another shuffle.

    Periods are mapped to cumulative row offsets, which are split into equal ranges. Small periods
    share a task and large ones span several, regardless of compression ratio. Rows with the same
    period and ``hash_columns`` values are co-located, so they can be grouped without a shuffle if
    ``WRITER_TASK_COLUMN`` is one of the grouping keys.

    Counting rows takes one pass over ``df``, or over ``like``, a cheaper proxy DataFrame. ``weight``
    is the number of rows that each counted row represents and must be at least 1.
    """
    partition_cols = {
        "_dealt_member": table.member(),
        "_dealt_day": F.unix_date(table.period()),
    }
    counts_df = (
        (df if like is None else like)
        .withColumns(partition_cols)
        .groupBy(*partition_cols)
        .agg(F.sum(F.lit(weight)))
    )
    period_counts = sorted(collect_few(counts_df, MAX_PARTS, "periods"), key=str)
    *offsets, total_rows = accumulate((count for *_, count in period_counts), initial=0)
    period_ranges = [(*row, offset) for row, offset in zip(period_counts, offsets)]
    schema = (
        "_dealt_member string, _dealt_day int, _dealt_size bigint, _dealt_start bigint"
    )
    periods_df = create_literal_df(df.sparkSession, period_ranges, schema)
    n_tasks = task_count_for_rows(df.sparkSession, total_rows)
    position = F.col("_dealt_start") + F.pmod(
        F.xxhash64(*map(quoted, hash_columns)), F.col("_dealt_size")
    )
    task_id = (position * n_tasks / max(total_rows, 1)).cast("int")
    joined_df = join_null_safe(
        df.withColumns(partition_cols),
        F.broadcast(periods_df),
        list(partition_cols),
        "left",
    )
    assigned_df = joined_df.withColumns(
        {"period_start": table.period(), WRITER_TASK_COLUMN: task_id}
    ).drop(*periods_df.columns)
    return assigned_df.repartitionById(n_tasks, F.col(WRITER_TASK_COLUMN))


def get_write_partition_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns to select and group by to preserve any partitioning from :func:`repartition_for_write`."""
    return WRITE_PARTITION_COLUMNS if WRITER_TASK_COLUMN in df.columns else ()


def _write_prefix(version: int) -> str:
    return f"{LOAD_FOLDER_PREFIX}v{version:08d}"


def _write(dataset: Dataset, table: Table, df: DataFrame) -> Segment:
    """Write rows to a new load folder, using one Spark job for all members and periods."""
    is_repartitioned = WRITER_TASK_COLUMN in df.columns
    schema = df.drop(*get_write_partition_columns(df)).schema.toNullable()
    load_folder = f"{_write_prefix(dataset.version + 1)}-{uuid.uuid4().hex[:12]}"
    target = f"{load_folder}/stored_table={table.name}"
    partition_cols = []
    if table.routed:
        target = load_folder
        partition_cols = ["stored_table"]
        df = df.withColumnRenamed("table_name", "stored_table")
    if table.time:
        partition_cols.append("period_start")
        df = (
            df.drop(WRITER_TASK_COLUMN)
            if is_repartitioned
            else df.withColumn("period_start", table.period())
        )
    if partition_cols and not is_repartitioned:
        # Unlike a repartition, a rebalance coalesces small partitions and splits large ones across tasks.
        df = df.hint("rebalance", *partition_cols)
    if sort_cols := [*partition_cols, *table.lookup, *filter(None, [table.time])]:
        df = df.sortWithinPartitions(*sort_cols)
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
        *partition_cols
    ).parquet(f"{dataset.path}/{target}")
    written_folders = list(
        _list_written_folders(Folder(dataset.spark, dataset.path), load_folder, table)
    )
    return Segment(
        table,
        schema,
        tuple(
            Part(*folder_info, len(written_folders)) for folder_info in written_folders
        ),
    )


def _list_written_folders(
    dataset: Folder, load_folder: str, table: Table
) -> Iterator[tuple[str, str, str | None]]:
    for member_folder in dataset.names(load_folder):
        if "=" not in member_folder:
            continue
        member = unquote(member_folder.partition("=")[2]).removeprefix(NULL_PARTITION)
        if not table.time:
            yield f"{load_folder}/{member_folder}", member, None
            continue
        for period_folder in dataset.names(f"{load_folder}/{member_folder}"):
            if period := period_folder.partition("=")[2]:
                yield f"{load_folder}/{member_folder}/{period_folder}", member, (
                    None if period == NULL_PARTITION else period
                )
