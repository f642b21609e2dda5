"""Tests for transactions, time partitioning, schema evolution and wide tables."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, collect_rows
from wattlake.session import create_literal_df
from wattlake.warehouse import store
from wattlake.warehouse.store import Dataset, Table, Transaction
from wattlake.warehouse.upkeep import compact, find_unreferenced_folders
from wattlake.warehouse.wide import (
    append_filled_columns,
    append_wide,
    read_cells,
    disambiguate_duplicate_labels,
)

READINGS = Table("readings", time="ts", key=("meter", "ts"), lookup=("meter",))
ROUTED_TABLE = Table("family", routed=True)
JANUARY = at("2024-01-01 10:00")
FEBRUARY = at("2024-02-01 10:00")


@pytest.fixture
def empty(spark, tmp_path):
    return Dataset.open(spark, tmp_path / "a dataset")


@pytest.fixture
def readings(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "meter string, ts timestamp_ntz, kwh int"
    )


def changed(dataset, operation, *args):
    with Transaction(dataset) as transaction:
        operation(transaction, *args)
    assert Dataset.open(dataset.spark, dataset.path) == transaction.result
    return transaction.result


def test_time_range_read_prunes_partitions(empty, readings):
    df = readings(("a", JANUARY, 1), ("a", FEBRUARY, 2), ("a", None, 3))
    dataset = changed(empty, Transaction.append, READINGS, df)
    february_df = dataset.read(READINGS, between=(at("2024-01-02"), FEBRUARY))
    assert collect_rows(february_df) == [("a", FEBRUARY, 2)]
    assert [Path(path).parent.name for path in february_df.inputFiles()] == [
        "period_start=2024-02-01"
    ]
    assert dataset.read(READINGS).count() == 3
    assert dataset.time_ranges(READINGS) == {"readings": (JANUARY, FEBRUARY)}


def test_files_are_row_limited_and_sorted_by_lookup_key(empty, readings, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_FILE", 2)
    dataset = changed(
        empty,
        Transaction.append,
        READINGS,
        readings(*((meter, JANUARY, 1) for meter in "ebdac")),
    )
    rows = sorted(
        dataset.read(READINGS).select("_metadata.file_name", "meter").collect()
    )
    assert [meter for _, meter in rows] == list("abcde") and len(
        {file_name for file_name, _ in rows}
    ) == 3


def test_failed_write_aborts_entire_transaction(empty, readings):
    before = changed(empty, Transaction.append, READINGS, readings(("a", JANUARY, 1)))
    with pytest.raises(SparkRuntimeException), Transaction(before) as transaction:
        transaction.replace(READINGS, readings(("b", JANUARY, 2)))
        transaction.append(
            Table("other"),
            readings(("b", JANUARY, 2)).filter(F.raise_error("meter").isNull()),
        )
    after = Dataset.open(before.spark, before.path)
    assert after == before and collect_rows(after.read(READINGS)) == [("a", JANUARY, 1)]


def test_previous_snapshot_is_readable_after_replace(empty, readings):
    first = changed(empty, Transaction.replace, READINGS, readings(("a", JANUARY, 1)))
    second = changed(
        first,
        Transaction.replace,
        READINGS,
        first.read(READINGS).withColumn("kwh", F.lit(2)),
    )
    assert [
        collect_rows(snapshot.read(READINGS))[0][2] for snapshot in (first, second)
    ] == [1, 2]


def test_commit_from_stale_snapshot_fails(empty, readings):
    changed(empty, Transaction.append, READINGS, readings(("a", JANUARY, 1)))
    with pytest.raises(FileExistsError):
        changed(empty, Transaction.append, READINGS, readings(("b", JANUARY, 1)))


def test_upsert_rewrites_only_affected_partitions(empty, readings):
    df = readings(("a", JANUARY, 1), ("a", FEBRUARY, 2), ("b", FEBRUARY, 3))
    first = changed(empty, Transaction.upsert, READINGS, df)
    second = changed(
        first,
        Transaction.upsert,
        READINGS,
        readings(("a", FEBRUARY, None), ("c", FEBRUARY, 4)),
    )
    expected = [
        ("a", JANUARY, 1),
        ("a", FEBRUARY, None),
        ("b", FEBRUARY, 3),
        ("c", FEBRUARY, 4),
    ]
    assert_same_rows(collect_rows(second.read(READINGS)), expected)
    assert [part.period for part in second.since(first).parts(READINGS)] == [
        "2024-02-01"
    ]


def test_compaction_merges_fragmented_partitions_and_leaves_old_folders_unreferenced(
    empty, readings
):
    dataset = changed(
        empty,
        Transaction.append,
        READINGS,
        readings(("c", JANUARY, 1), ("a", FEBRUARY, 2)),
    )
    for meter in "ba":
        dataset = changed(
            dataset, Transaction.append, READINGS, readings((meter, JANUARY, None))
        )
    compacted = compact(dataset, max_loads=2)
    assert_same_rows(
        collect_rows(compacted.read(READINGS)), collect_rows(dataset.read(READINGS))
    )
    assert [part.period for part in compacted.since(dataset).parts(READINGS)] == [
        "2024-01-01"
    ]
    files = compacted.read(READINGS).inputFiles()
    orphans = find_unreferenced_folders(compacted)
    assert len(files) == len(orphans) == 2 and not any(
        Path(folder).name in path for folder in orphans for path in files
    )
    assert compact(compacted, max_loads=1) == compacted


def test_member_and_column_names_accept_arbitrary_strings(spark, empty):
    names = ["", "a/b=c%", "${java.home}", "it's \\", "007"]
    schema = "table_name string, labels array<string>, cells array<int>"
    dataset = changed(
        empty,
        append_wide,
        ROUTED_TABLE,
        create_literal_df(spark, [(name, [name], [1]) for name in names], schema),
    )
    assert dataset.members(ROUTED_TABLE) == sorted(names)
    assert_same_rows(
        collect_rows(read_cells(dataset, ROUTED_TABLE, "int")),
        [(name, name, 1) for name in names],
    )


def test_schema_evolution_adds_columns_and_widens_types(spark, empty):
    table = Table("plain")
    first = changed(
        empty, Transaction.append, table, spark.sql("select 1 as size, 2 as code")
    )
    second = changed(
        first,
        Transaction.append,
        table,
        spark.sql("select 1.5D as size, 'x' as code, true as new"),
    )
    assert_same_rows(
        collect_rows(second.read(table)), [(1.0, "2", None), (1.5, "x", True)]
    )


def test_empty_table_preserves_schema(empty, readings):
    dataset = changed(empty, Transaction.replace, READINGS, readings())
    assert dataset.read(READINGS).columns == [
        "meter",
        "ts",
        "kwh",
    ] and not dataset.has_rows(READINGS)
    with pytest.raises(LookupError, match="no table family"):
        dataset.read(ROUTED_TABLE)


def test_member_tables_omit_all_null_columns(spark, empty):
    df = create_literal_df(
        spark,
        [("x", 1, None, None), ("y", None, 2, None)],
        "table_name string, a int, b int, c int",
    )
    dataset = changed(empty, append_filled_columns, ROUTED_TABLE, df)
    assert [
        dataset.read(ROUTED_TABLE, member).columns
        for member in dataset.members(ROUTED_TABLE)
    ] == [["a"], ["b"]]
    assert_same_rows(collect_rows(dataset.read(ROUTED_TABLE)), collect_rows(df))


def test_wide_column_names_are_stable_across_loads(spark, empty):
    def make_df(member, *cells):
        df = create_literal_df(
            spark,
            [(member, *zip(*cells))],
            "table_name string, labels array<string>, cells array<int>",
        )
        return df.withColumn("labels", disambiguate_duplicate_labels("labels"))

    first = changed(
        empty,
        append_wide,
        ROUTED_TABLE,
        make_df("x", ("heat", 1), ("gas", None)).union(make_df("y", ("oil", 5))),
    )
    second = changed(
        first,
        append_wide,
        ROUTED_TABLE,
        make_df("x", ("Heat", 2), ("heat", 3), ("heat", 4)),
    )
    assert second.read(ROUTED_TABLE, "y").columns == ["oil", "null_cells"]
    assert_same_rows(
        collect_rows(second.read(ROUTED_TABLE, "x").select("heat", "Heat_2", "heat_3")),
        [(1, None, None), (3, 2, 4)],
    )
    expected = [
        ("heat", 1),
        ("gas", None),
        ("oil", 5),
        ("Heat", 2),
        ("heat", 3),
        ("heat", 4),
    ]
    assert_same_rows(
        collect_rows(read_cells(second, ROUTED_TABLE, "int").drop("table_name")),
        expected,
    )
