"""Merge and delete operations that rewrite only the partitions whose data changes."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.times import moment
from wattlake.operators.keys import join_null_safe, unseen
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.warehouse.store import Dataset, Part, Table, Transaction


def _in_partitions(table: Table, parts: Collection[Part]) -> Column:
    partition_key = F.concat(
        table.member(), F.lit("/"), F.coalesce(table.period().cast("string"), F.lit(""))
    )
    partition_keys = sorted({f"{part.member}/{part.period or ''}" for part in parts})
    return table.spanned_by(part.period for part in parts) & partition_key.isin(
        partition_keys
    )


def _in_stored_time_range(dataset: Dataset, table: Table) -> Column:
    """Return a predicate that excludes rows before the earliest or after the latest stored timestamp."""
    if not table.time:
        return F.lit(True)
    bounds = [bound for span in dataset.time_ranges(table).values() for bound in span]
    time_col = F.col(table.time)
    return time_col.isNull() | (
        time_col.between(moment(min(bounds)), moment(max(bounds))) if bounds else False
    )


def _union_with_stored(affected: Dataset, table: Table, new_df: DataFrame) -> DataFrame:
    return union_with_schema_merge(
        [affected.read(table).withColumn("is_new", F.lit(False)), new_df]
    )


def _rewrite_changed_partitions(
    transaction: Transaction,
    table: Table,
    affected: Dataset,
    merged_df: DataFrame,
    *extra_dfs: DataFrame,
) -> None:
    """Rewrite the partitions where ``merged_df`` has a new row, and append ``extra_dfs`` to other partitions."""
    stale_parts = set(
        affected.touched_by(table, merged_df.filter("is_new")).parts(table)
    )
    is_unchanged = _in_partitions(table, set(affected.parts(table)) - stale_parts)
    transaction.rewrite(
        table,
        stale_parts,
        union_with_schema_merge([merged_df.filter(~is_unchanged), *extra_dfs]).drop(
            "is_new"
        ),
    )


def merge_changes(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge incoming rows with the existing rows in their partitions, reading those partitions once.

    ``merge_fn`` receives both sets of rows, distinguished by ``is_new``. It must return the full
    contents of the partitions, with ``is_new`` set on inserted or updated rows. Rows for partitions
    that do not exist yet are merged separately and need no caching.
    """
    affected = transaction.stored.touched_by(table, df)
    new_df = df.withColumn("is_new", F.lit(True))
    if not affected.parts(table):
        transaction.append(table, merge_fn(new_df).drop("is_new"))
        return
    overlaps = _in_partitions(table, affected.parts(table))
    merged_df = transaction.shared(
        merge_fn(_union_with_stored(affected, table, new_df.filter(overlaps)))
    )
    _rewrite_changed_partitions(
        transaction, table, affected, merged_df, merge_fn(new_df.filter(~overlaps))
    )


def refresh(transaction: Transaction, table: Table, df: DataFrame) -> None:
    """Upsert rows, which must be unique by key, replacing existing rows whose values differ.

    The key includes the time column, so only rows within the stored time range are compared.
    """
    values = F.struct(*(name for name in df.columns if name not in table.key))

    def merge_by_key(combined_df: DataFrame) -> DataFrame:
        new_values = F.max(F.when(F.col("is_new"), values))
        old_values = F.max(F.when(~F.col("is_new"), values))
        is_changed = new_values.isNotNull() & ~new_values.eqNullSafe(old_values)
        resolved_df = combined_df.groupBy(*table.key).agg(
            F.coalesce(new_values, old_values).alias("chosen"),
            is_changed.alias("is_new"),
        )
        return resolved_df.select("*", "chosen.*").select(*df.columns, "is_new")

    if transaction.stored.parts(table):
        df = transaction.shared(df)
    affected = transaction.stored.touched_by(table, df)
    if not affected.parts(table):
        transaction.append(table, df)
        return
    new_df = df.withColumn("is_new", F.lit(True))
    overlaps = _in_stored_time_range(affected, table)
    merged_df = transaction.shared(
        merge_by_key(_union_with_stored(affected, table, new_df.filter(overlaps)))
    )
    _rewrite_changed_partitions(
        transaction,
        table,
        affected,
        union_with_schema_merge([merged_df, new_df.filter(~overlaps)]),
    )


def replace_series(
    transaction: Transaction, table: Table, df: DataFrame, series_df: DataFrame
) -> None:
    """Replace all rows of the given series with ``df``. Scans the full table, so best suited to small tables."""
    existing_df = transaction.stored.read(table).select(*df.columns)
    updated_df = transaction.shared(
        unseen(existing_df, series_df, series_df.columns).union(df)
    )
    diff_df = existing_df.exceptAll(updated_df).union(updated_df.exceptAll(existing_df))
    stale_parts = set(transaction.stored.touched_by(table, diff_df).parts(table))
    is_unchanged = _in_partitions(
        table, set(transaction.stored.parts(table)) - stale_parts
    )
    transaction.rewrite(table, stale_parts, updated_df.filter(~is_unchanged))


def delete_by_keys(
    transaction: Transaction, table: Table, keys_df: DataFrame, among: Dataset
) -> None:
    """Delete rows that match ``keys_df`` on all of its columns, searching only the dataset view ``among``."""
    if not among.parts(table):
        return
    matched_df = join_null_safe(
        among.read(table), keys_df, keys_df.columns, "left_semi"
    )
    for segment in among.touched_by(table, matched_df).segments_of(table):
        if segment.parts:
            transaction.rewrite(
                table,
                set(segment.parts),
                unseen(among.scan(segment), keys_df, keys_df.columns),
            )
