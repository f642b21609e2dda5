"""Wide tables with dynamic schemas: one column per series, country, label or field in the data."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wattlake.functions.text import (
    column,
    evaluate_once,
    quoted,
    sql_text,
    make_unique_name,
)
from wattlake.operators.keys import collect_few
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.warehouse.store import (
    WRITER_TASK_COLUMN,
    Dataset,
    Segment,
    Table,
    Transaction,
)

MAX_COLUMNS = 200_000
RESERVED_NAMES = {
    "load_id",
    "stored_table",
    "period_start",
    "null_cells",
    WRITER_TASK_COLUMN,
}
DUPLICATE_LABEL_SEPARATOR = "\x1f"


def disambiguate_duplicate_labels(labels: str | Column) -> Column:
    """Add suffixes to duplicate header labels so that each maps to a separate column."""

    def add_suffixes(labels: Column) -> Column:
        def count_previous(label: Column, index: Column) -> Column:
            return F.size(
                F.filter(F.slice(labels, 1, index), lambda previous: previous == label)
            )

        suffixes = F.transform(
            labels,
            lambda label, index: F.repeat(
                F.lit(DUPLICATE_LABEL_SEPARATOR), count_previous(label, index)
            ),
        )
        return F.zip_with(
            labels, suffixes, lambda label, suffix: F.concat(label, suffix)
        )

    return evaluate_once(column(labels), add_suffixes)


def label_of(stored: StructField) -> str | None:
    """Return the source label recorded in a stored column's metadata, if any."""
    return (
        stored.metadata["label"].rstrip(DUPLICATE_LABEL_SEPARATOR)
        if "label" in stored.metadata
        else None
    )


def _resolve_column_names(
    segments: Iterable[Segment], preferred_names: dict[str, str], fixed_cols: list[str]
) -> dict[str, str]:
    """Map each label to a column name, preserving existing names.

    Spark column names are case-insensitive, so names that collide ignoring case get a numeric suffix.
    """
    names = {
        field.metadata["label"]: field.name
        for segment in segments
        for field in segment.schema
        if "label" in field.metadata
    }
    used_names = {
        name.lower() for name in [*fixed_cols, *RESERVED_NAMES, *names.values()]
    }
    for label in sorted(preferred_names.keys() - names.keys()):
        names[label] = make_unique_name(
            preferred_names[label].rstrip(DUPLICATE_LABEL_SEPARATOR), used_names
        )
        used_names.add(names[label].lower())
    return names


def _group_members_by_columns(
    columns_by_member: dict[str, list[str]],
) -> dict[tuple[str, ...], list[str]]:
    """Group member tables with identical columns so that each group can be written in one job."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for member, names in columns_by_member.items():
        groups.setdefault(tuple(names), []).append(member)
    return groups


def append_wide(
    transaction: Transaction,
    table: Table,
    rows: DataFrame,
    headers: DataFrame | None = None,
    column_name: Callable[[Column], Column] = column,
    convert: Callable[[str, Column], Column] = lambda label, value: value,
) -> None:
    """Pivot the ``labels`` and ``cells`` arrays into one column per non-null label and append the result.

    Each member of a routed table gets only the labels in its own rows or, if given, in its
    ``headers``. Labels are stored in column metadata, and ``null_cells`` lists each row's labels
    with null values, so that :func:`read_cells` can distinguish null cells from absent ones.
    """
    fixed_cols = rows.drop("labels", "cells").columns
    if headers is None:
        # Sort before caching so that writing one member can skip the cached batches of the others.
        rows = headers = transaction.shared(
            rows.sortWithinPartitions("table_name") if table.routed else rows
        )
    labels_df = (
        headers.select(
            table.member().alias("member"), F.explode("labels").alias("label")
        )
        .dropna()
        .distinct()
    )
    label_info_df = labels_df.withColumns(
        {"name": column_name(F.col("label")), "code": F.xxhash64("label")}
    )
    label_rows = collect_few(label_info_df, MAX_COLUMNS, "columns")
    names = _resolve_column_names(
        transaction.stored.segments_of(table),
        {row.label: row.name for row in label_rows},
        fixed_cols,
    )
    labels_by_member: dict[str, list[str]] = {}
    for row in sorted(label_rows, key=lambda row: row.label):
        labels_by_member.setdefault(row.member, []).append(row.label)

    # Each column scans the row's labels. Compare hashes, as string comparisons are too slow for very wide tables.
    label_hashes = {row.label: row.code for row in label_rows}
    if len(set(label_hashes.values())) < len(label_hashes):
        raise ValueError(f"Two labels of table {table.name} have the same hash.")
    rows = rows.withColumn(
        "codes",
        F.transform(
            "labels", lambda label: F.when(label.isNotNull(), F.xxhash64(label))
        ),
    )

    def build_column(label: str) -> Column:
        cell = F.expr(
            f"get(cells, int(array_position(codes, {label_hashes[label]}L)) - 1)"
        )
        return convert(label, cell).alias(names[label], metadata={"label": label})

    null_cell_labels = F.filter(
        "labels",
        lambda label, index: label.isNotNull() & F.get("cells", index).isNull(),
    )
    null_cells = null_cell_labels.alias("null_cells")
    for group_labels, members in _group_members_by_columns(labels_by_member).items():
        group_df = rows.filter(table.member().isin(members))
        transaction.append(
            table,
            group_df.select(*fixed_cols, *map(build_column, group_labels), null_cells),
        )
    if not label_rows and table not in transaction.stored:
        transaction.declare(table, rows.select(*fixed_cols, null_cells).schema)


def append_filled_columns(
    transaction: Transaction, table: Table, rows: DataFrame
) -> None:
    """Append rows to a routed table, dropping each member's all-null columns."""
    optional_cols = [
        name
        for name in rows.columns
        if name not in ("table_name", table.time, *table.lookup)
    ]
    counts_df = rows.groupBy("table_name").agg(
        *(F.count(name).alias(name) for name in optional_cols)
    )
    null_cols_by_member = {
        row.table_name: [name for name in optional_cols if not row[name]]
        for row in collect_few(counts_df, MAX_COLUMNS, "tables")
    }
    transaction.declare(table, rows.schema)
    for null_cols, members in _group_members_by_columns(null_cols_by_member).items():
        transaction.append(
            table, rows.filter(F.col("table_name").isin(members)).drop(*null_cols)
        )


def read_cells(
    dataset: Dataset,
    table: Table,
    value_type: str = "double",
    keep_absent: bool = False,
) -> DataFrame:
    """Unpivot a wide table to long format: its fixed columns, ``label`` and ``value``.

    Returns one row per cell present in the source, or one per stored cell if ``keep_absent`` is set.
    """

    def unpivot_segment(segment: Segment) -> DataFrame:
        labels_by_column = {
            field.name: field.metadata["label"]
            for field in segment.schema
            if "label" in field.metadata
        }
        fixed_cols = [
            name
            for name in segment.schema.names
            if name not in labels_by_column and name != "null_cells"
        ]
        labels_sql = ", ".join(map(sql_text, labels_by_column.values()))
        values = F.array(
            *(F.col(quoted(name)).cast(value_type) for name in labels_by_column)
        )
        cells = F.arrays_zip(
            F.expr(f"array({labels_sql})").cast("array<string>").alias("label"),
            values.cast(f"array<{value_type}>").alias("value"),
        )
        df = dataset.scan(segment).select(*fixed_cols, "null_cells", F.inline(cells))
        if not keep_absent:
            df = df.filter("value is not null or array_contains(null_cells, label)")
        return df.select(
            *fixed_cols,
            F.substring_index("label", DUPLICATE_LABEL_SEPARATOR, 1).alias("label"),
            "value",
        )

    return union_with_schema_merge(map(unpivot_segment, dataset.segments_of(table)))
