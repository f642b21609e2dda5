"""Time series operations: lag/lead values, forward and backward fills, running totals and consecutive runs.

A window over an entire series would put all of its rows in one task. Instead, windows are
partitioned by series and calendar chunk, and state is carried across chunks through a summary
with one row per chunk.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wattlake.functions.times import day_of, add_intervals
from wattlake.operators.reshape import explode_times


@dataclass(frozen=True)
class Series:
    """The key columns that identify a series and the column that orders it.

    ``time`` must be non-null and unique within a series. It may also be numeric, such as a line
    number or a price. ``chunk_size`` is in days, or in the units of a numeric ``time`` column.
    """

    keys: Sequence[str]
    time: str
    chunk_size: float = 32

    def chunk_of(self, time: Column) -> Column:
        return F.floor(F.unix_date(day_of(time)) / self.chunk_size)

    def chunked(self, df: DataFrame) -> DataFrame:
        time = F.col(self.time)
        is_numeric = isinstance(df.schema[self.time].dataType, NumericType)
        return df.withColumn(
            "_chunk",
            F.floor(time / self.chunk_size) if is_numeric else self.chunk_of(time),
        )

    def passed_chunks(self, ascending: bool = True) -> WindowSpec:
        order = F.asc("_chunk") if ascending else F.desc("_chunk")
        return (
            Window.partitionBy(*self.keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def passed_rows(self, ascending: bool = True) -> WindowSpec:
        """Return a window over a chunk's earlier (or later) rows. The carry-over row (null time) sorts first."""
        order = (
            F.asc_nulls_first(self.time) if ascending else F.desc_nulls_first(self.time)
        )
        return (
            Window.partitionBy(*self.keys, "_chunk")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def with_neighbours(
    df: DataFrame,
    series: Series,
    before: Mapping[str, str] | None = None,
    after: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the nearest non-null values strictly before and after each row, at any distance.

    ``before`` and ``after`` map output column names to source columns.
    """
    specs = [(name, source, True) for name, source in (before or {}).items()]
    specs += [(name, source, False) for name, source in (after or {}).items()]
    df = series.chunked(df).withColumns(
        {name: F.col(source) for name, source, _ in specs}
    )

    def boundary_value(name: str, ascending: bool) -> Column:
        observed_at = F.when(F.col(name).isNotNull(), F.col(series.time))
        return (F.max_by if ascending else F.min_by)(name, observed_at).alias(name)

    def last_non_null(window_func) -> dict[str, Column]:
        return {
            name: F.last(name, ignorenulls=True).over(window_func(ascending))
            for name, _, ascending in specs
        }

    chunk_boundaries = df.groupBy(*series.keys, "_chunk").agg(
        *(boundary_value(name, ascending) for name, _, ascending in specs)
    )
    carry_over = chunk_boundaries.withColumns(last_non_null(series.passed_chunks))
    result = df.unionByName(carry_over, allowMissingColumns=True).withColumns(
        last_non_null(series.passed_rows)
    )
    return result.filter(F.col(series.time).isNotNull()).drop("_chunk")


def fill_nulls(
    df: DataFrame, series: Series, columns: Sequence[str], *directions: str
) -> DataFrame:
    """Forward-fill (``before``) or backward-fill (``after``) nulls, trying ``directions`` in the given order."""
    neighbour_columns = {
        direction: {f"_{direction}_{name}": name for name in columns}
        for direction in directions
    }
    fill_exprs = {
        name: F.coalesce(name, *(f"_{direction}_{name}" for direction in directions))
        for name in columns
    }
    return (
        with_neighbours(df, series, **neighbour_columns)
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def fill_time_gaps(
    df: DataFrame, series: Series, step: timedelta, **neighbours: Mapping[str, str]
) -> DataFrame:
    """Insert missing time steps between each series' first and last row. Times must be aligned to ``step``.

    Each inserted row is a copy of the next existing row with ``is_filled`` set. ``neighbours`` is
    passed to :func:`with_neighbours` and evaluated relative to that existing row.
    """
    before = {"_previous": series.time, **neighbours.get("before", {})}
    time_type = df.schema[series.time].dataType
    row_time = F.col(series.time).cast("timestamp_ntz")
    gap_start = F.coalesce(F.col("_previous").cast("timestamp_ntz") + step, row_time)
    exploded = explode_times(
        with_neighbours(df, series, before, neighbours.get("after")),
        "_time",
        gap_start,
        row_time,
        step,
    )
    filled = exploded.withColumns(
        {
            "is_filled": F.col("_time") != row_time,
            series.time: F.col("_time").cast(time_type),
        }
    )
    return filled.drop("_previous", "_time")


def join_as_of(
    times: DataFrame,
    observations: DataFrame,
    series: Series,
    value_column: str,
    direction: str,
) -> DataFrame:
    """As-of join each distinct series and time in ``times`` to the value at that time, or the nearest in ``direction``."""
    join_key = [*series.keys, series.time]
    requested = times.select(*join_key, F.lit(True).alias("_asked"))
    merged = requested.unionByName(
        observations.select(*join_key, value_column), allowMissingColumns=True
    )
    timeline = merged.groupBy(*join_key).agg(
        F.max("_asked").alias("_asked"), F.max(value_column).alias(value_column)
    )
    return (
        fill_nulls(timeline, series, [value_column], direction)
        .filter("_asked")
        .drop("_asked")
    )


def with_running_totals(df: DataFrame, series: Series, *columns: str) -> DataFrame:
    """Add an inclusive running total (``NAME_so_far``) and series total (``NAME_overall``) for each non-null column."""
    df = series.chunked(df)
    chunk_totals = df.groupBy(*series.keys, "_chunk").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    carry_over, totals = {}, {}
    for name in columns:
        carry_over[name] = F.coalesce(
            F.sum(name).over(series.passed_chunks()), F.lit(0)
        )
        carry_over[f"{name}_overall"] = F.sum(name).over(
            Window.partitionBy(*series.keys)
        )
        totals[f"{name}_so_far"] = F.sum(name).over(series.passed_rows()) + F.col(name)
        totals[f"{name}_overall"] = F.max(f"{name}_overall").over(series.passed_rows())
    result = df.unionByName(
        chunk_totals.withColumns(carry_over), allowMissingColumns=True
    ).withColumns(totals)
    return result.filter(F.col(series.time).isNotNull()).drop("_chunk")


def with_position(
    df: DataFrame, series: Series, position_column: str, length_column: str
) -> DataFrame:
    """Add each row's one-based row number within its series, and the series length."""
    counted = with_running_totals(df.withColumn("_one", F.lit(1)), series, "_one")
    return counted.withColumnsRenamed(
        {"_one_so_far": position_column, "_one_overall": length_column}
    ).drop("_one")


def runs(
    df: DataFrame, series: Series, step: timedelta, value_column: str
) -> DataFrame:
    """Return one row per maximal run of consecutive steps in a series (gaps and islands).

    Each run has ``starts_at``, ``ends_at``, ``n_steps`` and its ``least`` and ``greatest`` value.
    Runs are computed per chunk; only those touching a chunk boundary (at most two per chunk) are merged.
    """
    chunk_window = Window.partitionBy(*series.keys, "_chunk").orderBy(series.time)
    anchor = add_intervals(F.col(series.time), -F.row_number().over(chunk_window), step)
    partial_runs = (
        series.chunked(df)
        .withColumn("_anchor", anchor)
        .groupBy(*series.keys, "_chunk", "_anchor")
        .agg(
            F.min(series.time).alias("starts_at"),
            F.max(series.time).alias("ends_at"),
            F.count("*").alias("n_steps"),
            F.min(value_column).alias("least"),
            F.max(value_column).alias("greatest"),
        )
    )
    chunk_before = series.chunk_of(F.col("starts_at") - step)
    chunk_after = series.chunk_of(F.col("ends_at") + step)
    partial_runs = partial_runs.withColumn(
        "_finished", F.when(chunk_before == chunk_after, F.col("starts_at"))
    )
    merge_window = Window.partitionBy(*series.keys, "_finished").orderBy("starts_at")
    anchor = add_intervals(F.col("ends_at"), -F.sum("n_steps").over(merge_window), step)
    merged_runs = (
        partial_runs.withColumn("_anchor", anchor)
        .groupBy(*series.keys, "_finished", "_anchor")
        .agg(
            F.min("starts_at").alias("starts_at"),
            F.max("ends_at").alias("ends_at"),
            F.sum("n_steps").alias("n_steps"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
    return merged_runs.drop("_finished", "_anchor")
