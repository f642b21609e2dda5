"""Scalability tests for task sizing, shuffles and write volume as tables grow."""

import gzip
import re
import struct

import pyarrow.parquet as pq
import pytest

from tests.awkward_landing import (
    area_shapes,
    gas_row,
    grib_hour,
    grib_message,
    power_row,
    weather_row,
)
from tests.support import assert_same_rows, at, collect_rows, write_landing
from wattlake import session
from wattlake.analytics.gas import gas_revision_profile
from wattlake.datasets import power, reserve, weather
from wattlake.datasets.gas import (
    READINGS,
    REVISED_READINGS,
    load_readings,
    load_revisions,
    merge_readings,
)
from wattlake.datasets.weather_files import (
    GRID_VALUES,
    VARIABLE_MEANS,
    grib_region_weather,
    load_region_weather,
)
from wattlake.functions.times import HOUR
from wattlake.plans.ledgers import DOWNLOADS
from wattlake.plans.loading import REJECTED, load_into, run
from wattlake.plans.successive import warehouse_range_update
from wattlake.plans.update import POWER_SERIES
from wattlake.sources.landing import Landing
from wattlake.streaming.gas import stream_gas_append
from wattlake.warehouse import store
from wattlake.warehouse.audit import key_violation_report, find_key_violations
from wattlake.warehouse.store import Dataset, Transaction
from wattlake.warehouse.transfer import TRANSFER_OPTIONS, round_trip_csv


@pytest.fixture
def flows(tmp_path, monkeypatch):
    """Land one day of 2,400 readings with two versions each, and target 600 rows per task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 600)
    rows = [
        gas_row(
            str(at("2024-01-01") + hour * HOUR),
            value,
            updated_at,
            operator=f"DE-{operator}",
        )
        for operator in range(100)
        for hour in range(24)
        for value, updated_at in ((1.0, "2024-01-02"), (3.0, "2024-01-03"))
    ]
    return write_landing(tmp_path / "landing", gas_flows=rows)


@pytest.fixture
def bundles(tmp_path, monkeypatch):
    """Land one day of synthetic GRIB messages (864 values), and target 216 rows per task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 216)
    files = [
        ("grib_bundle", f"{step}.grib", grib_hour(step, 0)) for step in range(6, 30)
    ]
    return write_landing(
        tmp_path / "landing", grib_files=files, area_shapes=area_shapes()
    )


@pytest.fixture
def appended(monkeypatch):
    """Capture the latest DataFrame passed to Transaction.append for each table."""
    dfs_by_table = {}
    original_append = Transaction.append

    def append_spy(transaction, table, df):
        dfs_by_table[table] = df
        original_append(transaction, table, df)

    monkeypatch.setattr(Transaction, "append", append_spy)
    return dfs_by_table


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def steps_before_shuffle(plan, n_partitions):
    """Return the plan fragment between the gas file scan and the shuffle into `n_partitions` partitions."""
    return re.search(
        rf"hashpartitioning\(indicator_name.*, {n_partitions}\)((?s:(?!Exchange).)*?)FileScan",
        plan,
    )[1]


def scanned_files(df):
    """Return a DataFrame's input files, listed once per scan. Cached data contributes no files."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return [path for scan in scans for path in scan.relation().inputFiles()]


def rows_per_file(df):
    return [pq.read_metadata(path).num_rows for path in df.inputFiles()]


@pytest.mark.parametrize("n_rows", [0, 1, 10**6, 10**8, 10**11])
def test_rows_per_task_are_bounded_for_any_row_count(spark, n_rows):
    assert (
        n_rows / session.task_count_for_rows(spark, n_rows) <= session.MAX_ROWS_PER_TASK
    )


def test_key_validation_uses_bounded_partitions(spark, flows, plan_of):
    write_landing(flows, meter_readings=[("a", "Std", None, "1")] * 2)
    write_landing(flows, meter_readings=[("a", "Std", None, "2")])
    report = key_violation_report(spark, flows)
    violations = find_key_violations(Landing(spark, flows), "gas_flows")
    assert not any(
        "Aggregate" in steps_before_shuffle(plan_of(df), 8)
        for df in (report, violations)
    )
    assert {
        ("gas_flows", 4800, 0, 2400, 2400, 2400),
        ("meter_readings", 3, 3, 0, 0, 0),
    } < set(collect_rows(report))
    assert violations.count() == 2400


def test_revision_profile_uses_bounded_partitions(spark, flows, plan_of):
    profile = gas_revision_profile(spark, flows)
    assert (
        "Aggregate" not in steps_before_shuffle(plan := plan_of(profile), 8)
        and "pointlabel" not in plan
    )
    assert (
        collect_rows(profile.drop("operatorkey"))
        == [("Physical Flow", 24, 24, 2.0, 12.5, 48.0)] * 100
    )


@pytest.mark.parametrize(
    ("job", "table"), [(load_readings, READINGS), (load_revisions, REVISED_READINGS)]
)
def test_daily_readings_are_split_by_row_count_regardless_of_compression(
    spark, flows, job, table
):
    stored_df = load_into(spark, flows, None, job).read(table)
    row_counts = rows_per_file(stored_df)
    assert len(row_counts) == 8 and max(row_counts) <= 600
    assert collect_rows(stored_df.groupBy("flow_value").count()) == [(3.0, 2400)]


def test_streaming_backlog_is_split_by_row_count_regardless_of_compression(
    spark, flows
):
    daily_totals = stream_gas_append(spark, flows)
    row_counts = rows_per_file(daily_totals)
    assert len(row_counts) == 8 and max(row_counts) <= 2 * 600
    assert collect_rows(daily_totals.select("n_rows", "total_value")) == [
        (4800, 9600.0)
    ]


def test_daily_grib_values_are_split_by_row_count_regardless_of_compression(
    spark, bundles
):
    row_counts = rows_per_file(
        load_into(spark, bundles, None, load_region_weather).read(GRID_VALUES)
    )
    assert (
        len(row_counts) == 4 and sum(row_counts) == 864 and max(row_counts) <= 2 * 216
    )


def test_grib_aggregation_uses_bounded_partitions(spark, bundles, appended, plan_of):
    load_into(spark, bundles, None, load_region_weather)
    plan = plan_of(appended[VARIABLE_MEANS].select("*"))
    assert not re.search(r"Exchange hashpartitioning.*\n.*Aggregate.*partial_", plan)
    assert (
        re.findall(r"Exchange hashpartitioning\(valid_time.*?, (\d+)\)", plan)
        == ["8"] * 3
    )


def test_region_means_ignore_duplicate_missing_and_empty_grib_values(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    # The messages and their corruption are synthetic: a zero-point grid on a separate day, and a truncated file.
    empty_grid = grib_message(167, step=99).replace(
        struct.pack(">BHH", 0, 3, 2), struct.pack(">BHH", 0, 0, 2), 1
    )
    files = [
        ("grib_bundle", "twice", 2 * grib_hour(7, 0)),
        (
            "grib_bundle",
            "without the first place",
            grib_message(167, bytes([0b01111100, 0]), west=9000, unit=0),
        ),
        ("grib_series", "twice", 2 * grib_message(167, west=9000, unit=0)),
        ("grib_series", "no points", empty_grid),
        ("grib_series", "cut off", grib_message(167)[:-9]),
        ("grib_series", "empty", b""),
    ]
    means = grib_region_weather(
        spark, write_landing(tmp_path, grib_files=files, area_shapes=area_shapes()[2:3])
    )
    counts = collect_rows(means.groupBy("feed", "nuts_id", "n_places").count())
    assert_same_rows(counts, [("grib_bundle", "DE", 3, 8), ("grib_series", "DE", 4, 1)])
    temperatures = collect_rows(
        means.filter("variable = 't2m'").select("feed", "mean_value")
    )
    assert_same_rows(
        temperatures,
        [
            ("grib_bundle", (-118.625 + 5 / 3) / 10),
            ("grib_series", (-118.625 + 2) / 10),
        ],
    )


def test_transfer_files_are_row_limited_compressed_and_have_headers(
    spark, flows, tmp_path, monkeypatch
):
    monkeypatch.setitem(TRANSFER_OPTIONS, "maxRecordsPerFile", 1000)
    df = Landing(spark, flows).table("gas_flows")
    assert_same_rows(
        collect_rows(round_trip_csv(df, str(tmp_path / "transfer"))), collect_rows(df)
    )
    files = [path.read_bytes() for path in (tmp_path / "transfer").glob("part-*")]
    texts = [gzip.decompress(content).decode() for content in files]
    assert [text.partition("\n")[0] for text in texts] == [",".join(df.columns)] * 5
    assert sum(map(len, files)) < sum(map(len, texts)) / 4


def test_backfill_appends_rows_without_rewriting_existing_parts(spark, flows):
    labels = [
        ("generation", "('Solar', 'Actual Aggregated')"),
        ("generation", "('Solar', 'Actual Consumption')"),
        ("load", "Actual Load"),
        ("crossborder_flows", "FR"),
        ("per_plant", "('North', 'Solar')"),
    ]
    cells = [
        power_row(
            dataset,
            "DE",
            label,
            f"2024-01-01 {hour}:00",
            value * len(label),
            updated_at,
        )
        for dataset, label in labels
        for hour in (10, 11, 12)
        for value, updated_at in ((1.0, "2024-01-02"), (3.0, "2024-01-03"))
    ]
    landing = Landing(spark, write_landing(flows, power_series=cells))
    jobs = (load_readings, *POWER_SERIES)
    initial = run(
        landing,
        Dataset.scratch(spark),
        *jobs,
        times=(at("2024-01-01 11:00"), at("2024-01-01 12:00")),
    )
    backfilled, full_load = (
        run(landing, target, *jobs) for target in (initial, Dataset.scratch(spark))
    )
    for table in (
        READINGS,
        power.NET_GENERATION,
        power.AREA_SERIES,
        power.BORDER_FLOWS,
        power.PLANT_GENERATION,
    ):
        assert set(initial.parts(table)) < set(backfilled.parts(table))
        assert_same_rows(
            collect_rows(backfilled.read(table)), collect_rows(full_load.read(table))
        )


def test_backfill_merges_with_manually_loaded_readings(spark, flows):
    landing = Landing(spark, flows)
    morning = (at("2024-01-01"), at("2024-01-01 12:00"))
    with Transaction(
        run(landing, Dataset.scratch(spark), load_readings, times=morning)
    ) as transaction:
        merge_readings(
            transaction,
            landing.table("gas_flows").filter(
                "hour(periodfrom) = 20 and flow_value = 1"
            ),
        )
    stored_df = run(landing, transaction.result, load_readings).read(READINGS)
    assert collect_rows(stored_df.groupBy("flow_value").count()) == [(3.0, 2400)]


def test_backfill_derives_names_and_sizes_from_single_source_count(
    spark, tmp_path, monkeypatch
):
    labels = {
        "generation": "Solar",
        "load": "Load",
        "crossborder_flows": "FR",
        "per_plant": "('North', 'Solar')",
    }
    cells = [
        power_row(name, "DE", labels[name], f"2024-0{month}-15", 1.0)
        for name in labels
        for month in (1, 2)
    ]
    landing = Landing(spark, write_landing(tmp_path, power_series=cells))
    january = run(
        landing,
        Dataset.scratch(spark),
        *POWER_SERIES,
        times=(at("2024-01-01"), at("2024-02-01")),
    )
    tables_scanning_source = set()
    collect_scans = []
    original_append = Transaction.append
    original_collect = store.collect_few

    def append_spy(transaction, table, df):
        tables_scanning_source.update(
            table for path in scanned_files(df) if "power_series.parquet" in path
        )
        original_append(transaction, table, df)

    def collect_spy(df, *args):
        collect_scans.extend(scanned_files(df))
        return original_collect(df, *args)

    monkeypatch.setattr(Transaction, "append", append_spy)
    monkeypatch.setattr(store, "collect_few", collect_spy)
    run(landing, january, *POWER_SERIES)
    assert (
        tables_scanning_source
        == {power.NET_GENERATION, power.BORDER_FLOWS, power.PLANT_GENERATION}
        and not collect_scans
    )


def test_backfill_handles_duplicate_unlabelled_and_unknown_cells(spark, tmp_path):
    headers = [
        ("generation", None, "Solar"),
        ("load", "DE", None),
        ("load", "DE", "Load"),
        ("crossborder_flows", "DE", None),
        ("per_plant", "DE", None),
        ("per_plant", None, "('North', 'Solar')"),
        (None, "FR", "Load"),
    ]
    cells = [
        power_row(*header, f"2024-0{month}-15", None)
        for header in headers
        for month in (1, 2)
    ]
    cells += [
        power_row(dataset, "AT", "", "2024-02-15", 1.0)
        for dataset in ("per_plant", "unheard of")
    ]
    landing = Landing(spark, write_landing(tmp_path, power_series=2 * cells))
    january = run(
        landing,
        Dataset.scratch(spark),
        *POWER_SERIES,
        times=(at("2024-01-01"), at("2024-02-01")),
    )
    backfilled = run(landing, january, *POWER_SERIES)
    assert january.read(power.OTHER_CELLS).isEmpty()
    for table in (
        power.NET_GENERATION,
        power.AREA_SERIES,
        power.BORDER_FLOWS,
        power.PLANT_GENERATION,
    ):
        assert_same_rows(
            collect_rows(backfilled.read(table).select("ts")),
            [(at("2024-01-15"),), (at("2024-02-15"),)],
        )
    assert_same_rows(
        collect_rows(backfilled.read(power.OTHER_CELLS)),
        [cell[:-1] for cell in cells[-2:]],
    )
    assert_same_rows(
        collect_rows(backfilled.read(power.AREAS)), [(None,), ("AT",), ("DE",), ("FR",)]
    )
    assert collect_rows(backfilled.read(power.PLANT_NAMES)) == [
        (None, "North", "Solar")
    ]
    reasons = collect_rows(backfilled.read(REJECTED).select("source", "reason"))
    assert_same_rows(reasons, [("", "not a plant"), ("unheard of", "unknown dataset")])


@pytest.mark.parametrize(
    "first_times",
    [("2024-01-01", "2024-01-01 12:00"), ("2024-01-01 12:00", "2024-01-02")],
)
def test_adjacent_weather_lookup_is_limited_to_loaded_time_ranges(
    spark, tmp_path, monkeypatch, first_times
):
    grid = [
        weather_row(f"2024-01-01 {hour}:00", 50.0, 8.0, 2.0 * hour) for hour in (11, 12)
    ]
    landing = Landing(spark, write_landing(tmp_path, weather_grid=grid))
    lookups = []
    materialize = weather.materialize
    initial = run(
        landing,
        Dataset.scratch(spark),
        weather.load_hourly_grid,
        times=tuple(map(at, first_times)),
    )
    monkeypatch.setattr(
        weather, "materialize", lambda df: lookups.append(df) or materialize(df)
    )
    backfilled_df = run(landing, initial, weather.load_hourly_grid).read(
        weather.HOURLY_GRID
    )
    assert len(lookups) == 1 and sorted(collect_rows(backfilled_df.select("ghi"))) == [
        (0.0,),
        (2.0,),
    ]


def test_incremental_update_metrics_scan_each_stored_file_once(spark, tmp_path):
    times = ["2024-03-31 06:00", "2024-03-31 18:00", "2024-04-15 06:00"]
    readings = [
        gas_row(time, value, "2024-05-01")
        for time, value in zip(times, (1.0, None, 4.0))
    ]
    grid = [
        weather_row(time, 50.0, 8.0, ssr)
        for time, ssr in zip(times, (10.0, 30.0, 70.0))
    ]
    metrics = warehouse_range_update(
        spark, write_landing(tmp_path, gas_flows=2 * readings, weather_grid=2 * grid)
    )
    expected = {
        "gas": [(1, 0.0), (2, 1.0), (3, 5.0), (3, 5.0)],
        "power": [(0, 0.0)] * 4,
        "weather": [(1, 0.0), (2, 20.0), (3, 60.0), (3, 60.0)],
    }
    assert_same_rows(
        collect_rows(metrics.drop("first_ts", "last_ts")),
        [
            (run_no, name, *row)
            for name, rows in expected.items()
            for run_no, row in enumerate(rows, 1)
        ],
    )
    assert len(files := scanned_files(metrics)) == len(set(files))


def test_sheets_and_ledger_share_one_scan_per_feed(spark, tmp_path, monkeypatch):
    landing_dir = write_landing(
        tmp_path, text_files=[("reserve_fcr", "f/1.csv", "A\n1")]
    )
    files = []
    original_shared = Transaction.shared
    original_append = Transaction.append

    def track_scans(method):
        return lambda *args: files.extend(
            scanned_files(args[-1].select("*"))
        ) or method(*args)

    monkeypatch.setattr(Transaction, "shared", track_scans(original_shared))
    monkeypatch.setattr(Transaction, "append", track_scans(original_append))
    load_into(spark, landing_dir, None, reserve.load_sheets)
    assert len(files) == len(reserve.FEEDS)


def test_ledger_records_duplicate_failed_and_missing_sheets(spark, tmp_path):
    # The sheets and their failed downloads are synthetic.
    payloads = [
        ("1", "A,B\n1,2"),
        ("1", "A,B\n1,2"),
        ("2", "C\n3"),
        ("2", ""),
        ("3", None),
        ("4", "A"),
    ]
    landing_dir = write_landing(
        tmp_path,
        text_files=[("reserve_fcr", f"f/{name}", text) for name, text in payloads],
    )
    dataset = load_into(spark, landing_dir, None, reserve.load_sheets)
    entries = collect_rows(dataset.read(DOWNLOADS).select("source", "failed"))
    assert_same_rows(
        entries, [("f/1", False), ("f/2", True), ("f/3", None), ("f/4", False)]
    )
    assert collect_rows(dataset.read(REJECTED)) == [
        ("reserve_fcr", "f/2", None, "failed download")
    ]
    assert collect_rows(dataset.read(reserve.SHEETS).select("file_path", "a", "b")) == [
        ("f/1", "1", "2")
    ]
    changes = collect_rows(reserve.detect_schema_drift(dataset).drop("table_name"))
    assert_same_rows(
        changes, [("f/1", "a", "added"), ("f/1", "b", "added"), ("f/4", "b", "missing")]
    )
