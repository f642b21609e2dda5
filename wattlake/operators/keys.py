"""Key-based operations: deduplication, anti-joins and uniqueness checks."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wattlake.functions.text import column, quoted, sql_text
from wattlake.session import materialize, task_count_for_rows

MAX_LISTED_VALUES = 2000


def repartition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition into bounded partitions before grouping by a nearly unique key. ``rows`` should be cheap to count.

    Map-side aggregation would barely reduce the shuffle, and would hold every key of an input split
    in memory. Duplicates of a key stream through a single task without using extra memory.
    """
    return rows.repartition(task_count_for_rows(rows.sparkSession, rows.count()), *key)


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], agg_func, order: str | Column
) -> DataFrame:
    agg_exprs = [
        agg_func(F.col(quoted(name)), column(order)).alias(name)
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs).select(*map(quoted, rows.columns))


def latest(rows: DataFrame, key: Sequence[str], version: str | Column) -> DataFrame:
    """Return the row with the highest ``version`` per key, preserving its nulls. Tied rows must be identical.

    Using an aggregate reduces duplicate keys before the shuffle and lets Spark prune columns that
    are not used downstream.
    """
    return _deduplicate_by_key(rows, key, F.max_by, version)


def latest_full_rows(
    rows: DataFrame, key: Sequence[str], version: str | Column
) -> DataFrame:
    """Like :func:`latest`, but faster if all columns of a wide table are needed. Also deduplicates map-side."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(column(version).desc()))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def earliest(rows: DataFrame, key: Sequence[str], position: str | Column) -> DataFrame:
    """Return the row with the lowest ``position`` per key; see :func:`latest`."""
    return _deduplicate_by_key(rows, key, F.min_by, position)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a left or inner join on identically named key columns using null-safe equality."""
    aliases = {name: f"_right_{index}" for index, name in enumerate(key)}
    condition = reduce(
        and_,
        (
            F.col(quoted(name)).eqNullSafe(F.col(alias))
            for name, alias in aliases.items()
        ),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def unseen(rows: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``existing``, using a null-safe anti-join."""
    return join_null_safe(rows, existing.select(*key).distinct(), key, "left_anti")


def exclude_values(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows that match the single column of ``exclusions``, which must hold non-null strings or integers.

    Intended for large rows, which a plain anti-join would start shuffling before Spark knows that
    the exclusion list is small. A short list becomes a filter instead, and a longer one is
    materialized first so that Spark knows its size.
    """
    (name,) = exclusions.columns
    values = exclusions.limit(MAX_LISTED_VALUES + 1).toArrow()[name].to_pylist()
    if len(values) > MAX_LISTED_VALUES:
        return rows.join(materialize(exclusions), name, "left_anti").select(
            *rows.columns
        )
    literals = ", ".join(
        sql_text(value) if isinstance(value, str) else str(value) for value in values
    )
    return rows.filter(f"{quoted(name)} not in ({literals})") if values else rows


def first_present(candidates: Sequence[str], column_names: str | Column) -> Column:
    """Return the first candidate key column found in the ``column_names`` array, or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.array_contains(column_names, candidate), candidate)
            for candidate in candidates
        )
    )


def count_rows_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count total rows (``n_rows``) and distinct rows (``n_variants``) per key, and flag null keys (``has_null``)."""
    variants = rows.groupBy(*map(quoted, rows.columns)).agg(
        F.count("*").alias("_copies")
    )
    counts = variants.groupBy(*key).agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants")
    )
    return counts.withColumn(
        "has_null", reduce(or_, (F.col(name).isNull() for name in key))
    )


def find_violating_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, for inspection."""
    return count_rows_per_key(rows, key).filter(
        F.col("has_null") | (F.col("n_rows") > 1)
    )


def collect_few(rows: DataFrame, at_most: int, what: str) -> list[Row]:
    """Collect a small result (e.g. table, column or period names). Raise rather than truncate above ``at_most``."""
    collected = rows.limit(at_most + 1).collect()
    if len(collected) > at_most:
        raise ValueError(f"More than {at_most} {what}.")
    return collected
