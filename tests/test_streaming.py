"""Tests that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_landing
from tests.support import assert_same_rows, collect_rows, write_landing
from wattlake.__main__ import STREAMS, main
from wattlake.files import Folder
from wattlake.sources.landing import Landing
from wattlake.streaming.gas import LATEST_VALUES, update_gauge
from wattlake.streaming.sink import run_available_now
from wattlake.warehouse.store import Dataset


def stored_rows(spark, path):
    dataset = Dataset.open(spark, path)
    (table,) = dataset.tables.values()
    return collect_rows(dataset.read(table))


def test_micro_batch_rewrites_gauges_only_for_affected_countries(spark, tmp_path):
    snapshots = []
    for operators in (["DE-1", "FR-1"], ["FR-2"]):
        rows = [
            awkward_landing.gas_row("2024-01-01", 1.0, "2024-01-02", operator=name)
            for name in operators
        ]
        landing = Landing(spark, write_landing(tmp_path / "landing", gas_flows=rows))
        run_available_now(
            update_gauge(landing.stream("gas_flows"), str(tmp_path / "gauge"))
        )
        snapshots.append(Dataset.open(spark, tmp_path / "gauge"))
    assert (
        snapshots[1].since(snapshots[0]).members(LATEST_VALUES) == ["gauge_fr"]
        and snapshots[1].read(LATEST_VALUES).count() == 3
    )


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    for operator in ("DE-1", "FR-1"):
        rows = [
            awkward_landing.gas_row("2024-01-01", 1.0, "2024-01-02", operator=operator)
        ]
        landing_dir = write_landing(tmp_path / "landing", gas_flows=rows)
    main(
        [
            "stream",
            "gas_gauge",
            "--batch-bytes",
            "1",
            "--landing",
            landing_dir,
            "--store",
            str(tmp_path / "store"),
        ]
    )
    gauge = Dataset.open(spark, tmp_path / "store" / "gas_gauge")
    assert (
        list(gauge.batches.values()) == [1] and gauge.read(LATEST_VALUES).count() == 2
    )


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_crash_recovery_match_single_batch(
    spark, tmp_path, monkeypatch, name
):
    table, writer = STREAMS[name]
    rows = getattr(awkward_landing, table)() * 2
    random.Random(1).shuffle(rows)
    landing = Landing(spark, write_landing(tmp_path / "landing", **{table: rows[0::3]}))

    def run_stream(path, **options):
        run_available_now(
            writer(landing.stream(table, **options), str(tmp_path / path))
        )

    run_stream("stepwise")
    assert stored_rows(spark, tmp_path / "stepwise")
    write_landing(tmp_path / "landing", **{table: rows[1::3]})
    write_landing(tmp_path / "landing", **{table: rows[2::3]})

    original_create_text = Folder.create_text

    def commit_and_crash(*args):
        original_create_text(*args)
        raise OSError("stopped before Spark saved its progress")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", commit_and_crash)
        run_stream("stepwise", maxFilesPerTrigger=1)
    run_stream("stepwise", maxFilesPerTrigger=1)
    run_stream("at_once")

    assert list(Dataset.open(spark, tmp_path / "stepwise").batches.values()) == [2]
    assert_same_rows(
        stored_rows(spark, tmp_path / "stepwise"),
        stored_rows(spark, tmp_path / "at_once"),
    )
